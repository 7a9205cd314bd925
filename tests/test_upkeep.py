"""Corrections, histories, timetables and publishing, on planted rows and against plain Python."""
from dataclasses import replace
from pathlib import Path

import pytest
from aulagraph.operators import extract, history, refresh, timetable
from aulagraph.sources.catalog import read_catalog, read_raw_pages
from tests.made_up_log import list_page, log, plan_page, profile_page
from tests.test_tiny_catalog import cat as cat


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# -- timetables ----------------------------------------------------------------

def idh(*slots):
    return '<table class="idh">' + "".join(f'<tr><td class="dia x"> {d}\n</td><td class="hora">{h}</td></tr>' for d, h in slots) + "<tr><td>no slot</td></tr></table>"


def test_double_bookings_by_hand(spark):
    groups = spark.createDataFrame([
        (1, "10", 2019, "1", "M1", idh(("Dl", "08:00 - 10:00"), ("Dl", "09:00 - 11:00")), "Aula 1", None),
        (9, "10", 2019, "1", "M1", idh(("Dl", "10:30 - 11:30")), "Aula 2", None),  # the same group again
        (2, "20", 2019, "1", "M1", idh(("Dl", "10:00 - 12:00"), ("Dt", "10:00 - 12:00")), "Aula 1", None),
        (3, "30", 2019, "1", "M1", idh(("Dl", "9:00 - 10:00"), ("Dl", "10:00 - 10:00"), ("Dl", "24:00 - 25:00"), ("Dl", "")), "Aula 1", None),
        (4, "40", 2019, "1", "M1", None, "Aula 1", None),
        (5, "50", 2019, "1", "M1", idh(("Dl", "08:00 - 23:59")), "", None),
    ], "id long, subject_code string, year int, semester string, group string, schedule string, room string, language string")
    taught = spark.createDataFrame([(1, 7), (9, 7), (2, 7), (5, 8), (77, 7)], "class_group_id long, professor_code long")
    slots = timetable.read_slots(groups)
    assert rows(timetable.unreadable_slots(slots)) == sorted([(3, "Dl", h) for h in ("9:00 - 10:00", "10:00 - 10:00", "24:00 - 25:00", "")], key=repr)
    found = {(r.kind, r.holder, r.weekday): (r.groups, r.busy_minutes, r.clash_minutes, r.peak)
             for r in timetable.double_bookings(timetable.bookings(slots, groups, taught)).collect()}
    assert found == {
        ("room", "Aula 1", "Dl"): (2, 240, 60, 2), ("room", "Aula 1", "Dt"): (1, 120, 0, 1), ("room", "Aula 2", "Dl"): (1, 60, 0, 1),
        ("professor", "7", "Dl"): (2, 240, 90, 2), ("professor", "7", "Dt"): (1, 120, 0, 1), ("professor", "8", "Dl"): (1, 959, 0, 1),
    }


# -- corrections ----------------------------------------------------------------

def test_newest_page_replaces_stored_values(spark, cat):
    raw = log(spark, [
        {"kind": "subject_list", "degree_code": "D1", "year": 2020, "type": "OB", "body": list_page("Mathematics", [("10", "Algebra", ""), ("10", "Algebra I", "6")])},
        {"kind": "subject_list", "degree_code": "D1", "year": 2019, "type": "OT", "body": list_page("Old maths", [("10", "Older", "9"), ("99", "New", "3")])},
        {"kind": "subject_list", "degree_code": "D3", "year": 2019, "type": "OT", "body": list_page("Arts", [])},
        {"kind": "profile", "degree_code": "D1", "year": 2019, "professor_ref": "5", "body": profile_page("ANNA PUIG", "", None)},
        {"kind": "profile", "degree_code": "D2", "year": 2019, "professor_ref": "6", "body": profile_page("Carla  Vidal", None, "c@x.cat")},
    ])
    lists = extract.read_subject_lists(raw)
    records = extract.extract_degrees(lists)[0], extract.extract_subjects(lists), extract.extract_professors(extract.read_profiles(raw))
    tables, changes = refresh.refresh(cat, *records)
    assert rows(changes) == sorted([
        ("degree", "D1", "name", "Maths", "Mathematics", 0), ("degree", "D3", "name", None, "Arts", 2),
        ("subject", "10", "name", "Algebra", "Algebra I", 0), ("degree_subject", "D1|10", "type", "FB", "OB", 0),
        ("professor", "1", "department", "Maths", "", 3), ("professor", "3", "email", None, "c@x.cat", 4),
    ], key=repr)
    after = replace(cat, **tables)
    assert refresh.refresh(after, *records)[1].isEmpty()
    assert {t: df.count() for t, df in after.tables().items()} == {t: df.count() for t, df in cat.tables().items()}


# -- histories -------------------------------------------------------------------

def test_curriculum_periods_by_hand(spark):
    def page(year, subjects, degree="D1"):
        return {"kind": "subject_list", "degree_code": degree, "year": year, "type": "OB", "body": list_page("T", subjects)}

    a, b = ("10", "Algebra", "6"), ("20", "Logic", "6")
    raw = log(spark, [page(2014, [a, b]), page(2016, [a]), page(2017, []), page(2018, [a]), page(2019, [("10", "Algebra", "9"), a]), page(2020, [("10", "Algebra", "")]), page(2018, [b], None)])
    assert rows(history.curriculum_history(extract.read_subject_lists(raw))) == [
        ("D1", "10", 2014, 2016, "OB", "Algebra", "6"), ("D1", "10", 2018, 2019, "OB", "Algebra", "6"), ("D1", "10", 2020, 2020, "OB", "Algebra", ""),
        ("D1", "20", 2014, 2014, "OB", "Logic", "6"),
    ]


def test_competences_by_year_by_hand(spark):
    plans = spark.createDataFrame([
        ("10", 2014, plan_page(["CB1. Write", "CB1. Write again", "no id"])), ("10", 2016, plan_page(["CB2. Read"])), ("10", 2015, None),
        ("10", 2017, plan_page(["CB1. Write well", "CB1. Write"])), ("20", 2014, plan_page([])),
    ], "subject_code string, year int, pla_docent string")
    found = {r.competence_id: tuple(r)[2:] for r in history.competence_history(plans).collect()}
    assert found.pop("CB1") == ([2014, 2017], [2016], "Write well", 3)
    assert found.pop("CB2") == ([2016], [2014, 2017], "Read", 1)
    assert list(found.values()) == [([2014], [2016, 2017], "no id", 1)]


# -- publishing ------------------------------------------------------------------
