"""The reference behind each assignment: planted namesakes, and plain Python over the test tables."""

import pytest

from aulagraph.operators import extract, namesakes
from aulagraph.sources.catalog import read_catalog, read_raw_pages
from tests.made_up_log import log, profile_page, schedule_page
from tests.test_tiny_catalog import cat as cat


def records(raw):
    blocks = extract.read_schedules(raw)
    return extract.extract_class_groups(blocks), extract.extract_professor_refs(blocks)[0], extract.extract_professors(extract.read_profiles(raw))


def test_planted_namesakes(spark, cat):
    def link(ref):
        return f"javascript:fitxaProf('{ref}')"

    profiles = [("11", "Anna Puig"), ("12", "ANNA PUIG"), ("13", "Anna Puig"), ("21", "Biel Roca"), ("31", "Carla Vidal"), ("32", "Carla Vidal")]
    raw = log(spark, [
        *[{"kind": "profile", "degree_code": "D1", "year": 2019, "professor_ref": ref, "body": profile_page(name, None, None)} for ref, name in profiles],
        {"kind": "schedule", "degree_code": "D1", "subject_code": "10", "year": 2019, "semester": "1", "body": schedule_page([
            ("M1", [], "", [link(11)]), ("T1", [], "", [link(12)]), (None, [], "", [link(31)])])},
        {"kind": "schedule", "degree_code": "D1", "subject_code": "20", "year": 2018, "semester": "1", "body": schedule_page([("M9", [], "", [link(11), link(12)])])},
    ])
    found = namesakes.assignment_references(cat, *records(raw))
    got = {(r.class_group_id, r.professor_code): (r.professor_ref, r.evidence, r.candidates) for r in found.collect()}
    assert got == {
        (1, 1): ("11", "group", 1), (2, 1): ("12", "group", 1),  # two people called Anna Puig
        (1, 2): ("21", "name", 1), (2, 3): ("31", "subject", 1), (3, 4): (None, None, 0), (4, 1): (None, "subject", 2), (4, 2): ("21", "name", 1),
        (5, 2): ("21", "name", 1), (5, 3): (None, "name", 2), (6, 1): (None, "subject", 2),
    }
    assert [tuple(r) for r in namesakes.shared_professors(found).collect()] == [(1, ["11", "12"])]
