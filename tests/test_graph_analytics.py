"""Graph analytics on the test tables against brute-force Python over the collected graph."""

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from aulagraph.operators import analytics, graphs
from aulagraph.plans import catalog_jobs as cj
from aulagraph.sources.catalog import read_catalog


@pytest.fixture(scope="module")
def pgraph(spark, sf001):
    g = graphs.build_graph(read_catalog(spark, sf001), "professors", None, 2014, 2018, by_degree=True)
    nodes = {(r.degree_code, r.id): r for r in g.nodes.collect()}
    links = [(r.degree_code, r.source, r.target, r.strength) for r in g.links.collect()]
    return g, nodes, links


def adjacency(links):
    adj = defaultdict(set)
    for d, a, b, _ in links:
        adj[(d, a)].add(b)
        adj[(d, b)].add(a)
    return adj


def focus_of(nodes, adj):
    best = {}
    for (d, i) in nodes:
        w = len(adj.get((d, i), ()))
        if w and (d not in best or (w, -i) > best[d]):
            best[d] = (w, -i)
    return {d: -v[1] for d, v in best.items()}


def test_links_are_ordered_and_endpoints_are_nodes(pgraph):
    _, nodes, links = pgraph
    assert all(a < b and (d, a) in nodes and (d, b) in nodes for d, a, b, _ in links)


def test_weights_sum_to_twice_links(pgraph):
    g, _, links = pgraph
    per = defaultdict(int)
    for r in analytics.node_weights(g).collect():
        per[r.degree_code] += r.weight
    assert dict(per) == {d: 2 * sum(1 for x in links if x[0] == d) for d in per}


def test_components(pgraph):
    g, nodes, links = pgraph
    adj = adjacency(links)
    want = {}
    for key in nodes:
        if key in want:
            continue
        seen, todo = {key}, [key]
        while todo:
            d, i = todo.pop()
            for j in adj.get((d, i), ()):
                if (d, j) not in seen:
                    seen.add((d, j))
                    todo.append((d, j))
        comp = min(i for _, i in seen)
        for k in seen:
            want[k] = (comp, len(seen))
    got = {(r.degree_code, r.id): (r.component, r.size) for r in analytics.connected_components(g).collect()}
    assert got == want


def test_hop_distance_and_ego(pgraph):
    g, nodes, links = pgraph
    adj = adjacency(links)
    focus = focus_of(nodes, adj)
    want = {}
    for d, f in focus.items():
        dist = {f: 0}
        q = deque([f])
        while q:
            i = q.popleft()
            for j in adj[(d, i)]:
                if j not in dist:
                    dist[j] = dist[i] + 1
                    q.append(j)
        want.update({(d, i): (f, h) for i, h in dist.items()})
    got = {(r.degree_code, r.id): (r.focus_id, r.hops) for r in analytics.hop_distance(g).collect()}
    assert got == want
    strength = {(d, a, b): s for d, a, b, s in links}
    for r in analytics.ego_network(g).collect():
        f = focus[r.degree_code]
        if r.id == f:
            assert r.role == "self" and r.focus_strength is None
        elif r.id in adj[(r.degree_code, f)]:
            assert r.role == "neighbour"
            assert r.focus_strength == strength[(r.degree_code, min(r.id, f), max(r.id, f))]
        else:
            assert r.role == "other" and r.focus_strength is None


def test_node_details_and_search(pgraph, spark, sf001):
    g, nodes, links = pgraph
    adj = adjacency(links)
    connected = [k for k in nodes if adj.get(k)]
    rows = analytics.node_details(g).collect()
    assert len(rows) == sum(max(1, len(nodes[k].extra_list)) for k in connected)
    hits = cj.search_nodes(spark, sf001).collect()
    want = sorted((k[0], nodes[k].name, k[1]) for k in connected if "arnau" in nodes[k].name.lower())
    assert sorted((r.degree_code, r.name, r.id) for r in hits) == want
    for d in {r.degree_code for r in hits}:
        mine = sorted((r.rank, r.name, r.id) for r in hits if r.degree_code == d)
        assert [(x[1], x[2]) for x in mine] == [(n, i) for dd, n, i in want if dd == d]
        assert [x[0] for x in mine] == list(range(1, len(mine) + 1))


def test_estimates_within_bounds(spark, sf001):
    cat = read_catalog(spark, sf001)
    exact = (
        cat.class_group_professor.join(cat.class_group.withColumnRenamed("id", "class_group_id"), "class_group_id")
        .join(cat.subject.withColumnRenamed("code", "subject_code").select("subject_code"), "subject_code")
        .join(cat.degree_subject.select("degree_code", "subject_code"), "subject_code")
        .groupBy("degree_code", "year").agg(F.countDistinct("professor_code").alias("n"))
    )
    want = {(r.degree_code, r.year): r.n for r in exact.collect()}
    got = {(r.degree_code, r.year): r.professors_est for r in cj.approx_professors_by_degree_year(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    links = cj.professor_links_by_degree(spark, sf001).collect()
    by = defaultdict(list)
    for r in links:
        by[r.degree_code].append(r.strength)
    for r in cj.link_strength_quantiles(spark, sf001).collect():
        values = sorted(by[r.degree_code])
        n = len(values)
        assert r.n == n
        for q, got_v in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert ranks and min(abs(x - exact_rank) for x in ranks) <= 0.01 * n + 1


def test_graph_summaries(spark, sf001, pgraph):
    _, nodes, links = pgraph
    rows = {r.degree_code: r for r in cj.build_graph_by_degree(spark, sf001).collect()}
    for d, r in rows.items():
        assert r.node_ids == sorted(i for dd, i in nodes if dd == d)
        assert [tuple(x) for x in r.links] == sorted((a, b, s) for dd, a, b, s in links if dd == d)
    sizes = {r.degree_code: r for r in cj.graph_size_by_degree(spark, sf001).collect()}
    for d, r in sizes.items():
        assert r.professor_nodes == sum(1 for dd, _ in nodes if dd == d)
        assert r.professor_links == sum(1 for x in links if x[0] == d)
