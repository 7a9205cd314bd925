"""One planted row for every rule of the load: reasons for rejects, missing values, outcomes of requests, assignments."""

from dataclasses import replace

from aulagraph.operators import crawl, extract
from tests.made_up_log import log, profile_page, schedule_page

PROF = "javascript:fitxaProf('{}')"


def test_first_definite_answer_settles_a_request(spark):
    def tries(subject, *statuses):
        return [{"kind": "plan", "subject_code": subject, "year": 2019, "status": s, "body": "page" if s == 200 else None} for s in statuses]

    raw = log(spark, [*tries("late", 503, None, 200, 200), *tries("gone", 500, 404, 200), *tries("found", 200, 404), *tries("open", 403, None)])
    got = {r.subject_code: (r.outcome, r.seq, r.body) for r in crawl.resolve_fetch_outcomes(raw.unionByName(raw)).collect()}
    assert {k: v for k, v in got.items() if k != "open"} == {"late": ("ok", 2, "page"), "gone": ("missing", 5, None), "found": ("ok", 7, "page")}
    assert got["open"][0] == "retry"


def test_last_link_decides_and_bad_links_void_a_block(spark):
    def block(*refs):
        return [PROF.format(r) if r else "#" for r in refs]

    raw = log(spark, [
        *[{"kind": "profile", "degree_code": "D1", "year": 2019, "professor_ref": str(r), "body": profile_page(name, None, None)} for r, name in ((1, "Anna"), (2, "Biel"))],
        {"kind": "schedule", "degree_code": "D1", "subject_code": "10", "year": 2019, "semester": "1", "body": schedule_page([
            ("last counts", [], "", block(1, 2)), ("last unknown", [], "", block(1, 9)), ("bad link", [], "", block(1, None, 2)), ("none", [], "", [])])},
    ])
    blocks = extract.read_schedules(raw)
    refs, bad = extract.extract_professor_refs(blocks)
    people = extract.extract_professors(extract.read_profiles(raw))

    def linked(keep):
        return {(r.group, r.professor_name) for r in extract.resolve_assignments(extract.extract_class_groups(blocks), refs, bad, people, keep).collect()}

    assert linked("last") == {("last counts", "Biel")}
    assert linked("all") == {("last counts", "Anna"), ("last counts", "Biel"), ("last unknown", "Anna")}
