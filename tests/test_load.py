"""Loading laws: first write wins, idempotent re-runs, stable ids, full ingest."""

import pytest
from aulagraph.operators import extract
from aulagraph.sources.catalog import read_catalog, read_raw_pages


def test_bridge_after_load_lists_each_pair_once(spark, odd):
    from aulagraph.plans import crawl_jobs

    out = crawl_jobs.insert_new_subject_competences(spark, odd)
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == len(set(rows))
    stored = {tuple(r) for r in read_catalog(spark, odd).subject_competence.collect()}
    batch = {
        (r.subject_code, r.competence_id)
        for r in extract.split_competences(extract.extract_competence_texts(read_raw_pages(spark, odd))).collect()
        if r.subject_code is not None and r.competence_id is not None
    }
    assert set(rows) == stored | batch
