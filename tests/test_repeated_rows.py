"""Results that must hold when tables repeat rows, come in many files or hold several focus nodes."""

from dataclasses import replace

from aulagraph.operators import analytics, graphs
from aulagraph.plans import catalog_jobs, crawl_jobs
from aulagraph.sources import catalog


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_repeated_competence_counts_once(spark, sf001):
    stored = catalog.read_catalog(spark, sf001)
    doubled = replace(stored, subject_competence=stored.subject_competence.unionByName(stored.subject_competence))
    assert rows(graphs.subject_links(stored, "TG2000")) == rows(graphs.subject_links(doubled, "TG2000"))


def test_neighbours_belong_to_their_focus(spark):
    # a chain 01-02-03 with both ends in focus; the codes keep their leading zeros
    nodes = spark.createDataFrame([("d", "01"), ("d", "02"), ("d", "03")], "degree_code string, id string")
    links = spark.createDataFrame([("d", "01", "02", 5), ("d", "02", "03", 7)], "degree_code string, source string, target string, strength long")
    graph = graphs.Graph(nodes, links, ("degree_code",))
    focus = spark.createDataFrame([("d", "01"), ("d", "03")], "degree_code string, focus_id string")
    found = {(r.focus_id, r.id): (r.role, r.focus_strength) for r in analytics.ego_network(graph, focus).collect()}
    assert found == {
        ("01", "01"): ("self", None), ("01", "02"): ("neighbour", 5), ("01", "03"): ("other", None),
        ("03", "03"): ("self", None), ("03", "02"): ("neighbour", 7), ("03", "01"): ("other", None),
    }
    hops = {(r.focus_id, r.id): r.hops for r in analytics.hop_distance(graph, focus).collect()}
    assert hops == {("01", "01"): 0, ("01", "02"): 1, ("01", "03"): 2, ("03", "03"): 0, ("03", "02"): 1, ("03", "01"): 2}
    assert analytics.focus_nodes(graph).first().focus_id == "02"


def test_a_log_of_many_files_streams_like_one_file(spark, sf001, scratch):
    log = catalog.read_raw_pages(spark, sf001)
    log.repartition(5).write.parquet(f"{scratch}/raw_pages.parquet")
    assert rows(crawl_jobs.crawl_status_stream(spark, scratch)) == rows(crawl_jobs.crawl_status_stream(spark, sf001))


def test_graph_lines_hold_the_documents(spark, sf001):
    lines = catalog_jobs.professor_graph_jsonl_export(spark, sf001)
    nodes, links = (lines.where(f"kind = '{kind}'").count() for kind in ("node", "link"))
    written = catalog_jobs.professor_graph_export(spark, sf001).selectExpr(
        "json_array_length(get_json_object(document, '$.nodes')) as n", "json_array_length(get_json_object(document, '$.links')) as l").groupBy().sum().first()
    assert (nodes, links) == tuple(written)
