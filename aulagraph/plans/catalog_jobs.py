"""Jobs over the stored catalogue: scans, checks, reports, graphs, analytics, exports.

Each job takes `(spark, location)`, where `location` holds the tables as
`<table>.parquet`, and returns a DataFrame.  Jobs that write (validation
results, exported documents) write into a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.operators import analytics, graphs, load, reports
from aulagraph.operators.graphs import Graph
from aulagraph.session import new_work_dir
from aulagraph.sources import documents
from aulagraph.sources.catalog import catalogue_scan as scan_tables
from aulagraph.sources.catalog import read_catalog

# The year range of the per-degree professor graph reports.
REPORT_YEARS = (2014, 2018)


def _professor_graph(spark: SparkSession, location: str, years=REPORT_YEARS, pair: bool = True) -> Graph:
    return graphs.build_graph(read_catalog(spark, location), "professors", None, *years, by_degree=True, pair=pair)


def _subject_graph(spark: SparkSession, location: str, k: int = 1, pair: bool = True) -> Graph:
    return graphs.build_graph(read_catalog(spark, location), "subjects", k=k, by_degree=True, pair=pair)


# -- scans and checks --------------------------------------------------------

def catalogue_scan(spark: SparkSession, location: str) -> DataFrame:
    """Row count and declared schema of each catalogue table, read with type checks."""
    return scan_tables(read_catalog(spark, location))


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Key, not-null and reference violations of the stored catalogue."""
    return load.check_constraints(read_catalog(spark, location))


def catalogue_validate(spark: SparkSession, location: str) -> DataFrame:
    """Typed read, all constraint checks, violations written, per-table summary."""
    cat = read_catalog(spark, location)
    path = new_work_dir(spark, "violations")
    load.check_constraints(cat).write.mode("overwrite").parquet(path)
    return load.validate(cat, spark.read.parquet(path))


# -- reports -----------------------------------------------------------------

def list_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Degrees in code order with the picker's label and position."""
    return reports.list_degrees(read_catalog(spark, location))


def curriculum(spark: SparkSession, location: str) -> DataFrame:
    """Each degree's subjects with their type, name and credits."""
    return reports.curriculum(read_catalog(spark, location))


def teaching_roster(spark: SparkSession, location: str) -> DataFrame:
    """Who teaches which group of which subject."""
    return reports.teaching_roster(read_catalog(spark, location))


def competences_by_prefix(spark: SparkSession, location: str) -> DataFrame:
    """Competences whose id starts with '7FC', once per year of their subject."""
    return reports.competences_by_prefix(read_catalog(spark, location), "7FC")


def same_group_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of professors assigned to the same class group, with names."""
    return reports.same_group_pairs(read_catalog(spark, location))


def same_group_pairs_by_term(spark: SparkSession, location: str) -> DataFrame:
    """Same-group professor pairs with the group's subject, year and semester."""
    return reports.same_group_pairs_by_term(read_catalog(spark, location))


def same_term_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of assignments by two professors in the same subject term."""
    return reports.same_term_pairs(read_catalog(spark, location))


def missing_plans(spark: SparkSession, location: str) -> DataFrame:
    """Per degree and year, offered subjects without a stored teaching plan."""
    return reports.missing_plans(read_catalog(spark, location))


def subject_competence_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per degree, how many of its subjects hold each competence."""
    return reports.subject_competence_profile(read_catalog(spark, location))


def degree_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Degree pairs sharing subjects, with the shared count and Jaccard ratio."""
    return reports.degree_overlap(read_catalog(spark, location))


def professor_teaching_load(spark: SparkSession, location: str) -> DataFrame:
    """Per professor and term, groups, subjects and exam groups taught."""
    return reports.professor_teaching_load(read_catalog(spark, location))


def curriculum_credits(spark: SparkSession, location: str) -> DataFrame:
    """Per degree and subject type, subjects and summed credits."""
    return reports.curriculum_credits(read_catalog(spark, location))


def subject_plan_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per subject, stored years and the years whose teaching plan is missing."""
    return reports.subject_plan_coverage(read_catalog(spark, location))


def approx_professors_by_degree_year(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct professors per degree and year (HyperLogLog)."""
    return reports.approx_professors_by_degree_year(read_catalog(spark, location))


# -- graphs ------------------------------------------------------------------

def professor_nodes_by_degree(spark: SparkSession, location: str) -> DataFrame:
    """Professor nodes of every degree's co-teaching graph, 2014–2018."""
    return _professor_graph(spark, location).nodes


def professor_links_by_degree(spark: SparkSession, location: str) -> DataFrame:
    """Co-teaching links of every degree, 2014–2018, strength summed over shared terms."""
    return _professor_graph(spark, location).links


def professor_nodes_all_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Professor nodes over the whole catalogue, all years."""
    return graphs.professor_nodes(read_catalog(spark, location))


def professor_links_all_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Co-teaching links over the whole catalogue, weighted by degree listings."""
    return graphs.professor_links(read_catalog(spark, location))


def subject_nodes_by_degree(spark: SparkSession, location: str) -> DataFrame:
    """Subject nodes of every degree's competence graph with their descriptions."""
    return _subject_graph(spark, location).nodes


def subject_nodes_all_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Subject nodes grouped by subject and type over all degrees."""
    return graphs.subject_nodes(read_catalog(spark, location))


def subject_links_by_degree(spark: SparkSession, location: str) -> DataFrame:
    """Subject links of every degree sharing at least two competences."""
    return _subject_graph(spark, location).links


def subject_links_min_shared(spark: SparkSession, location: str, degree_code: str = "TG2000", k: int = 4) -> DataFrame:
    """Subject links of one degree sharing at least k competences."""
    return graphs.subject_links(read_catalog(spark, location), degree_code, k)


def subject_links_all_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Subject links over all degrees: shared competences times shared degrees."""
    return graphs.subject_links(read_catalog(spark, location))


def build_graph_by_degree(spark: SparkSession, location: str) -> DataFrame:
    """Each degree's professor graph as sorted node ids and sorted links."""
    return graphs.graph_by_degree_summary(_professor_graph(spark, location))


# -- analytics ---------------------------------------------------------------

def connected_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Professors with at least one co-teaching link, per degree."""
    return analytics.connected_nodes(_professor_graph(spark, location, pair=False)).select("degree_code", "id", "name")


def node_weights(spark: SparkSession, location: str) -> DataFrame:
    """Link counts of connected professors, scaled by each degree's largest count."""
    return analytics.node_weights(_professor_graph(spark, location))


def scale_link_strength(spark: SparkSession, location: str) -> DataFrame:
    """Display scores of subject links on a power scale, per degree."""
    return analytics.scale_link_strength(_subject_graph(spark, location), 4, 0.4, 1.0)


def neighbour_names(spark: SparkSession, location: str) -> DataFrame:
    """Sorted distinct neighbour names of each connected subject, per degree."""
    return analytics.neighbour_names(_subject_graph(spark, location))


def ego_network(spark: SparkSession, location: str) -> DataFrame:
    """Each connected professor's role relative to the degree's best-connected professor."""
    return analytics.ego_network(_professor_graph(spark, location))


def search_nodes(spark: SparkSession, location: str, text: str = " Arnau ") -> DataFrame:
    """Connected professors whose name contains the search text, ranked by name."""
    return analytics.search_nodes(_professor_graph(spark, location, pair=False), text)


def department_index(spark: SparkSession, location: str) -> DataFrame:
    """Departments of connected professors with rank, position and label, per degree."""
    return analytics.department_index(_professor_graph(spark, location, pair=False))


def label_subject_types(spark: SparkSession, location: str) -> DataFrame:
    """Type index and long label of each connected subject, per degree."""
    return analytics.label_subject_types(_subject_graph(spark, location, pair=False))


def node_details(spark: SparkSession, location: str) -> DataFrame:
    """Detail lines of each connected professor: name, department and items."""
    return analytics.node_details(_professor_graph(spark, location, pair=False))


def top_coteaching_pairs(spark: SparkSession, location: str) -> DataFrame:
    """The ten strongest co-teaching pairs of each degree, with names."""
    cat = read_catalog(spark, location)
    g = graphs.build_graph(cat, "professors", None, *REPORT_YEARS, by_degree=True)
    names = cat.professor.select("code", "name")
    return (
        analytics.top_links(g, 10)
        .join(names.select(F.col("code").alias("source"), F.col("name").alias("source_name")), "source")
        .join(names.select(F.col("code").alias("target"), F.col("name").alias("target_name")), "target")
        .select("degree_code", F.col("rank").cast("int"), "source", "target", "strength", "source_name", "target_name")
    )


def link_strength_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of link strength per degree."""
    return reports.link_strength_quantiles(_professor_graph(spark, location).links)


def graph_size_by_degree(spark: SparkSession, location: str) -> DataFrame:
    """Node, connected-node and link counts of both graphs for every degree."""
    cat = read_catalog(spark, location)
    pg = graphs.build_graph(cat, "professors", None, *REPORT_YEARS, by_degree=True)
    sg = graphs.build_graph(cat, "subjects", k=1, by_degree=True)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("degree_code").agg(F.count(F.lit(1)).alias(name))

    out = cat.degree.select(F.col("code").alias("degree_code"))
    for df, name in [
        (pg.nodes, "professor_nodes"),
        (analytics.connected_nodes(pg), "connected_professors"),
        (pg.links, "professor_links"),
        (sg.nodes, "subject_nodes"),
        (sg.links, "subject_links"),
    ]:
        out = out.join(count(df, name), "degree_code", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return out


def professor_graph_components(spark: SparkSession, location: str) -> DataFrame:
    """Connected groups of professors in each degree's co-teaching graph."""
    return analytics.connected_components(_professor_graph(spark, location, pair=False))


def subject_graph_components(spark: SparkSession, location: str) -> DataFrame:
    """Connected groups of subjects in each degree's competence graph."""
    return analytics.connected_components(_subject_graph(spark, location, pair=False))


def professor_hop_distance(spark: SparkSession, location: str) -> DataFrame:
    """Hops from each degree's best-connected professor to everyone reachable."""
    return analytics.hop_distance(_professor_graph(spark, location))


# -- exports -----------------------------------------------------------------

def professor_graph_export(spark: SparkSession, location: str) -> DataFrame:
    """Write one professor-graph document per degree (all years); return the documents as written."""
    g = _professor_graph(spark, location, graphs.ALL_YEARS)
    path = new_work_dir(spark, "professor-graphs")
    documents.write_documents(documents.graph_documents(g, documents.PROFESSOR_NODE, documents.PROFESSOR_LINK), path)
    return documents.read_documents(spark, path)


def professor_graph_jsonl_export(spark: SparkSession, location: str) -> DataFrame:
    """Write every degree's professor graph (all years) line by line; return the lines as read back."""
    path = new_work_dir(spark, "professor-graph-lines")
    documents.write_graph_lines(_professor_graph(spark, location, graphs.ALL_YEARS), path)
    g = documents.read_graph_lines(spark, path, documents.PROFESSOR_NODE, documents.PROFESSOR_LINK)
    lines = g.nodes.withColumn("kind", F.lit("node")).unionByName(g.links.withColumn("kind", F.lit("link")), allowMissingColumns=True)
    return lines.select("degree_code", "kind", "id", "source", "target", "name", "department",
                        F.sort_array("extra_list").alias("extra_list"), F.col("strength").cast("bigint").alias("strength"))


def subject_graph_export(spark: SparkSession, location: str) -> DataFrame:
    """Write one subject-graph document per degree; return the documents as written."""
    g = _subject_graph(spark, location)
    path = new_work_dir(spark, "subject-graphs")
    documents.write_documents(documents.graph_documents(g, documents.SUBJECT_NODE, documents.SUBJECT_LINK), path)
    return documents.read_documents(spark, path)


def degree_list_export(spark: SparkSession, location: str) -> DataFrame:
    """Write the degree list as one JSON array; return it with the number of degrees."""
    cat = read_catalog(spark, location)
    doc = documents.degree_list_document(cat.degree)
    path = new_work_dir(spark, "degree-list")
    documents.write_degree_list(doc, path)
    return spark.read.text(path).select(
        F.col("value").alias("document"), F.json_array_length("value").cast("bigint").alias("n")
    )


def snapshot_graph_load(spark: SparkSession, location: str) -> DataFrame:
    """Export the professor graphs and the degree list, then read both back as the viewer's snapshot mode does."""
    g = _professor_graph(spark, location, graphs.ALL_YEARS)
    root = new_work_dir(spark, "snapshot")
    documents.write_documents(
        documents.graph_documents(g, documents.PROFESSOR_NODE, documents.PROFESSOR_LINK), f"{root}/graphs"
    )
    documents.write_degree_list(documents.degree_list_document(read_catalog(spark, location).degree), f"{root}/degrees")
    back = documents.read_graph_documents(spark, f"{root}/graphs", documents.PROFESSOR_NODE, documents.PROFESSOR_LINK)
    return back.nodes.select("degree_code", "id", "name", "department", "extra_list")
