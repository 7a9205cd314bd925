"""Hand-worked results on a tiny catalogue (values worked out by hand)."""

import pytest

from aulagraph.operators import analytics, graphs, reports
from aulagraph.sources.catalog import catalog_from

S, I, L = "string", "int", "bigint"


@pytest.fixture(scope="module")
def cat(spark):
    # a made-up catalogue: degrees, subjects and people are invented for the test
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return catalog_from({
        "degree": df([("D1", "Maths"), ("D2", "Computing"), ("D3", None)], "code string, name string"),
        "subject": df([("10", "Algebra", "6"), ("20", "Calculus", "4,5"), ("9", "Logic", "6"), ("40", "Thesis", "18")],
                      "code string, name string, credits string"),
        "degree_subject": df(
            [("D1", "10", "FB", None), ("D1", "20", "OB", None), ("D1", "9", "OT", None), ("D1", "40", "TR", None),
             ("D2", "10", "FB", None), ("D2", "20", "OT", None)],
            "degree_code string, subject_code string, type string, mention string"),
        "competence": df([("7FC1", "Reason"), ("7FC2", "Model"), ("CB1", "Write"), ("CB2", None)],
                         "id string, description string"),
        "subject_competence": df(
            [("10", "7FC1"), ("10", "7FC2"), ("10", "CB1"), ("10", "CB2"), ("20", "7FC1"), ("20", "7FC2"),
             ("9", "7FC2"), ("9", "CB1"), ("9", "CB2")], "subject_code string, competence_id string"),
        "subject_year": df([("10", 2018, "2018-2019", None), ("10", 2019, "2019-2020", None),
                            ("20", 2019, "2019-2020", None), ("9", 2019, "2019-2020", None)],
                           "subject_code string, year int, year_alias string, pla_docent string"),
        "professor": df([(1, "Anna Puig", "Maths", None), (2, "Biel Roca", "", None), (3, "Carla Vidal", None, None),
                         (4, "Dani Soler", "Maths", None), (5, "Eva Mas", "Logic", None)],
                        "code bigint, name string, department string, email string"),
        "class_group": df([(1, "10", 2019, "1", "M1"), (2, "10", 2019, "1", "T1"), (3, "10", 2019, "1", "Final"),
                           (4, "10", 2018, "1", "M1"), (5, "20", 2019, "2", "M1"), (6, "20", 2019, "1", "M1")],
                          "id bigint, subject_code string, year int, semester string, group string")
        .selectExpr("*", "cast(null as string) schedule", "cast(null as string) room", "cast(null as string) language"),
        "class_group_professor": df([(1, 1), (1, 2), (2, 1), (2, 3), (3, 4), (4, 1), (4, 2), (5, 2), (5, 3), (6, 1)],
                                    "class_group_id bigint, professor_code bigint"),
    })


def edges(df):
    return sorted((r.source, r.target, r.strength) for r in df.collect())


def test_report_sizes(cat):
    sizes = [reports.curriculum(cat), reports.teaching_roster(cat), reports.competences_by_prefix(cat),
             reports.same_group_pairs(cat), reports.same_group_pairs_by_term(cat), reports.same_term_pairs(cat)]
    assert [d.count() for d in sizes] == [6, 10, 7, 4, 4, 11]


def test_professor_graph(cat):
    assert edges(graphs.professor_links(cat, "D1")) == [(1, 2, 3), (1, 3, 2), (2, 3, 2)]
    assert edges(graphs.professor_links(cat, "D1", 2019, 2019)) == [(1, 2, 2), (1, 3, 2), (2, 3, 2)]
    assert edges(graphs.professor_links(cat)) == [(1, 2, 6), (1, 3, 4), (2, 3, 4)]
    nodes = {r.id: r.extra_list for r in graphs.professor_nodes(cat, "D1").collect()}
    assert nodes[1] == nodes[2] == ["2018 Algebra", "2019 Algebra", "2019 Calculus"]
    assert nodes[3] == ["2019 Algebra", "2019 Calculus"] and nodes[4] == ["2019 Algebra"]


def test_subject_graph(cat):
    assert edges(graphs.subject_links(cat, "D1")) == [("10", "20", 2), ("10", "9", 3)]
    assert edges(graphs.subject_links(cat, "D1", k=2)) == edges(graphs.subject_links(cat, "D1", k=1))
    assert edges(graphs.subject_links(cat, "D1", k=3)) == [("10", "9", 3)]
    assert edges(graphs.subject_links(cat)) == [("10", "20", 4), ("10", "9", 3)]
    nodes = {r.id: r.extra_list for r in graphs.subject_nodes(cat, "D1").collect()}
    assert nodes == {"10": ["Model", "Reason", "Write", None], "20": ["Model", "Reason"], "9": ["Model", "Write", None]}
    everywhere = graphs.subject_nodes(cat).collect()
    assert len(everywhere) == 4
    assert len(next(r for r in everywhere if r.id == "10").extra_list) == 8
    assert sorted(r.type for r in everywhere if r.id == "20") == ["OB", "OT"]


def test_empty_graph(cat):
    g = graphs.build_graph(cat, "professors", "D3")
    assert g.nodes.count() == 0 and g.links.count() == 0
    assert analytics.node_weights(g).count() == 0


def test_analytics(cat):
    pg = graphs.build_graph(cat, "professors", "D1")
    assert sorted(r.id for r in analytics.connected_nodes(pg).collect()) == [1, 2, 3]
    sg = graphs.build_graph(cat, "subjects", "D1")
    assert {r.id: r.weight for r in analytics.node_weights(sg).collect()} == {"10": 2, "20": 1, "9": 1}
    scores = {(r.source, r.target): round(r.score, 6) for r in analytics.scale_link_strength(sg).collect()}
    assert scores == {("10", "9"): 1.0, ("10", "20"): 0.518519}
    names = {r.id: r.names for r in analytics.neighbour_names(sg).collect()}
    assert names["10"] == ["Calculus", "Logic"]
    assert [r.name for r in analytics.search_nodes(pg, " AN ").collect()] == ["Anna Puig"]
    depts = [(r.rank, r.department, r.label, r.position) for r in analytics.department_index(pg).orderBy("rank").collect()]
    assert depts == [(1, "", "(buit)", 1 / 3), (2, "Maths", "Maths", 2 / 3), (3, None, "N/D", None)]
