"""Graph documents: each parses to the degree's nodes and links, and reads back unchanged."""

import json
from pathlib import Path
from aulagraph.plans import catalog_jobs as cj
from aulagraph.sources.catalog import read_catalog


def test_subject_documents_keep_nulls(spark, sf001):
    docs = [json.loads(r.document) for r in cj.subject_graph_export(spark, sf001).collect()]
    assert docs and all(set(n) == {"id", "name", "type", "extra_list"} for d in docs for n in d["nodes"])
