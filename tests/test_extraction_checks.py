"""Extraction outputs against independent brute-force readings of the same pages."""

import os
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from aulagraph.operators import crawl, extract
from aulagraph.plans import crawl_jobs as kj
from aulagraph.schemas import L, struct
from aulagraph.sources.catalog import read_raw_pages


def deciding_ok_bodies(spark, location, kind):
    raw = read_raw_pages(spark, location)
    return {r.seq: r.body for r in crawl.resolve_fetch_outcomes(raw.where(raw.kind == kind)).collect() if r.outcome == "ok"}


def test_merged_refs_brute_force(spark, sf001):
    profs = extract.extract_professors(extract.read_profiles(read_raw_pages(spark, sf001))).collect()
    refs = defaultdict(set)
    for r in profs:
        refs[r.name].add(r.professor_ref)
    want = {n: sorted(v) for n, v in refs.items() if len(v) >= 2}
    got = {r.name: list(r.refs) for r in kj.merged_professor_refs(spark, sf001).collect()}
    assert got == want


def test_selected_elements_count_class_attributes(spark, odd):
    bodies = deciding_ok_bodies(spark, odd, "subject_list")
    per_page = defaultdict(int)
    for r in kj.html_select_elements(spark, odd).collect():
        per_page[r.seq] += 1
        assert r.outer_html.startswith("<td") and r.outer_html.endswith("</td>")
    # every td start tag whose class list holds the class, counted with a regular expression
    pattern = re.compile(r"<td\b[^>]*\bclass\s*=\s*\"[^\"]*\bioAssigDesc\b[^\"]*\"", re.I)
    want = {seq: len(pattern.findall(b or "")) for seq, b in bodies.items()}
    assert {k: v for k, v in want.items() if v} == dict(per_page)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_no_title_rejects_brute_force(spark, folder):
    location = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    bodies = deciding_ok_bodies(spark, location, "subject_list")
    want = {seq for seq, b in bodies.items() if "titol_pagina" not in (b or "")}
    got = {r.seq for r in kj.ingest_rejects(spark, location).collect() if r.reason == "no_title"}
    assert got == want
    if folder == "sf0.1":
        assert want


def test_subject_years_from_log(spark, odd):
    con = duckdb.connect()
    n = con.sql(
        f"SELECT count(*) FROM (SELECT subject_code, year FROM read_parquet('{odd}/raw_pages.parquet') "
        "WHERE kind = 'plan' GROUP BY ALL HAVING count(*) FILTER (WHERE status IN (200, 404)) > 0)"
    ).fetchall()[0][0]
    assert kj.build_subject_years(spark, odd).count() == n


def test_implied_requests_brute_force(spark, odd):
    lists = deciding_ok_bodies(spark, odd, "subject_list")
    schedules = deciding_ok_bodies(spark, odd, "schedule")
    keys = {
        r.seq: r for r in read_raw_pages(spark, odd).select("seq", "degree_code", "year").distinct().collect()
    }
    # a subject row: the code cell, then name and credits cells before the row ends
    code = re.compile(r'<td class="ioAssigCodi">(.*?)</td>(.*?)</tr>', re.S)
    ref = re.compile(r"fitxaProf\('(\d+)'\)")
    want = set()
    for seq, body in lists.items():
        k = keys[seq]
        for c, rest in code.findall(body or ""):
            if "ioAssigDesc" not in rest or "ioAssigCredits" not in rest:
                continue
            c = c.strip()
            want.add(("plan", None, k.year, None, c, None, None))
            for sem in ("1", "2"):
                want.add(("schedule", k.degree_code, k.year, None, c, sem, None))
    for seq, body in schedules.items():
        k = keys[seq]
        for cell in re.findall(r'<td class="cPlanif_Prof_M1">(.*?)</td>', body or "", re.S):
            for a in re.findall(r"<a\b[^>]*>", cell):
                m = ref.search(a)
                if m:
                    want.add(("profile", k.degree_code, k.year, None, None, None, m.group(1)))
    got = {tuple(r) for r in kj.expand_requests(spark, odd).collect()}
    assert got == want


def test_bad_href_rejects_brute_force(spark):
    location = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    schedules = deciding_ok_bodies(spark, location, "schedule")
    ref = re.compile(r"fitxaProf\('(\d+)'\)")
    want = 0
    for body in schedules.values():
        for block in re.split(r'<div class="faGrup">', body or "")[1:]:
            if 'class="faPlanifGrup"' not in block:
                continue
            cell = re.search(r'<td class="cPlanif_Prof_M1">(.*?)</td>', block, re.S)
            if cell:
                want += sum(1 for a in re.findall(r"<a\b[^>]*>", cell.group(1)) if not ref.search(a))
    got = [r for r in kj.ingest_rejects(spark, location).collect() if r.reason == "bad_href"]
    assert want > 0 and len(got) == want


def test_pages_of_a_large_batch_are_read_a_few_at_a_time():
    class Pages:
        def mapInArrow(self, run, schema):
            return run

    read = []

    def reader(row):
        read.append(row["seq"])
        return [{"seq": row["seq"]}] * (row["seq"] % 3)

    run = extract.map_pages(Pages(), reader, struct(seq=L))
    found = run(iter([pa.RecordBatch.from_pydict({"seq": list(range(1000))})]))
    first = next(found)
    assert len(read) < 200
    assert [row["seq"] for part in (first, *found) for row in part.to_pylist()] == [i for i in range(1000) for _ in range(i % 3)]
    assert read == list(range(1000))
