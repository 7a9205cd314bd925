"""Physical plans: no Cartesian products where pairs are built, Python only in page
extraction, and filters and column lists pushed into the Parquet scans."""

import contextlib
import io

import pytest

from aulagraph.plans import catalog_jobs as cj
from aulagraph.plans import crawl_jobs as kj

PAIR_QUERIES = [
    cj.same_group_pairs, cj.same_group_pairs_by_term, cj.same_term_pairs, cj.professor_links_by_degree,
    cj.professor_links_all_degrees, cj.subject_links_by_degree, cj.subject_links_all_degrees, cj.degree_overlap,
]
JVM_ONLY = [
    cj.curriculum, cj.teaching_roster, cj.professor_nodes_by_degree, cj.professor_links_by_degree,
    cj.subject_nodes_by_degree, cj.subject_links_by_degree, cj.node_weights, cj.neighbour_names, cj.ego_network,
    cj.department_index, cj.top_coteaching_pairs, cj.check_constraints, kj.resolve_fetch_outcomes,
    kj.crawl_status_summary, kj.page_change_report, kj.crawl_retry_queue,
]
PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "InPandas")


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", PAIR_QUERIES, ids=lambda f: f.__name__)
def test_pairs_without_cartesian_products(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_outside_extraction(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_extraction_uses_arrow_batches(spark, sf001):
    assert "MapInArrow" in plan(kj.extract_class_groups(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from aulagraph.operators import graphs
    from aulagraph.sources.catalog import read_catalog

    # the input that co-teaching pairs are built from
    text = plan(graphs.term_counts(read_catalog(spark, sf001), 2014, 2018))
    assert "GreaterThanOrEqual(year,2014)" in text and "LessThanOrEqual(year,2018)" in text
    assert "Not(In(group, [1r parc,Final,G1,Reaval]))" in text
    assert "ReadSchema: struct<id:bigint,subject_code:string,year:int,semester:string,group:string>" in text
    outcomes = plan(kj.crawl_status_summary(spark, sf001))
    assert "body" not in outcomes.split("ReadSchema:")[1].split("\n")[0]


def test_top_pairs_limit_before_shuffle(spark, sf001):
    text = plan(cj.top_coteaching_pairs(spark, sf001), "simple")
    assert text.count("WindowGroupLimit") >= 2
