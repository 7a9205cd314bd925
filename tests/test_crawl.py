"""Frontier, fixed point and implied requests against plain Python over the collected log."""

from aulagraph.operators import crawl
from aulagraph.plans import crawl_jobs as kj
from aulagraph.sources.catalog import read_raw_pages

K = crawl.K


def keyset(df):
    return {tuple(r[c] for c in K) for r in df.collect()}


def test_frontier_and_fixpoint(spark, odd):
    raw = read_raw_pages(spark, odd)
    logged = keyset(raw.select(*K))
    seeds = keyset(kj.seed_requests(spark, odd))
    implied = keyset(kj.expand_requests(spark, odd))
    frontier = keyset(kj.crawl_frontier(spark, odd))
    assert frontier == (seeds | implied) - logged
    outcomes = {tuple(r[c] for c in K): r.outcome for r in crawl.resolve_fetch_outcomes(raw).collect()}
    rows = kj.crawl_frontier_fixpoint(spark, odd).collect()
    got = {tuple(r[c] for c in K): (r.depth, r.outcome) for r in rows}
    assert len(got) == len(rows)
    assert {k for k, v in got.items() if v[0] == 0} == seeds
    assert all(v[1] == outcomes.get(k, "unfetched") for k, v in got.items())
    kinds = {k[0]: {v[0] for kk, v in got.items() if kk[0] == k[0]} for k in got}
    assert kinds.get("subject_list") == {0}
    assert kinds.get("plan", {1}) == {1} and kinds.get("schedule", {1}) == {1} and kinds.get("profile", {2}) == {2}
    assert set(got) <= seeds | implied


def test_retry_queue_is_unsettled(spark, odd):
    raw = read_raw_pages(spark, odd)
    queue = keyset(kj.crawl_retry_queue(spark, odd))
    outcomes = {tuple(r[c] for c in K): r.outcome for r in crawl.resolve_fetch_outcomes(raw).collect()}
    assert queue == {k for k, v in outcomes.items() if v == "retry"}
