"""Graph analytics over node and link tables.

Every function takes a `Graph`; when the graph carries grouping columns
(`degree_code` for graphs built `by_degree`), results are computed per group
in one job.  Per-group maxima are aggregated (partial, map-side) and joined
back rather than computed in group-wide windows, so a large degree never has
to fit in one task.  Iterative algorithms checkpoint every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulagraph.functions.ranking import with_group_position
from aulagraph.operators import graphs
from aulagraph.operators.graphs import Graph
from aulagraph.session import materialize

# Subject type codes in index order (index 1 = FB) and their long labels.
SUBJECT_TYPES = ["FB", "OB", "OT", "PR", "TR"]
SUBJECT_TYPE_LABELS = {
    "FB": "Formació Bàsica",
    "OB": "Obligatòria",
    "OT": "Optativa",
    "PR": "Pràctiques",
    "TR": "Treball Final de Grau",
}


def _endpoints(g: Graph) -> DataFrame:
    """One row per (link, endpoint): the group columns and `id`."""
    return g.links.select(*g.by, F.explode(F.array("source", "target")).alias("id"))


def symmetric_links(g: Graph) -> DataFrame:
    """Each link in both directions as (`id`, `other`, `strength`)."""
    fwd = g.links.select(*g.by, F.col("source").alias("id"), F.col("target").alias("other"), "strength")
    back = g.links.select(*g.by, F.col("target").alias("id"), F.col("source").alias("other"), "strength")
    return fwd.unionByName(back)


def _hubs(g: Graph, cliques: DataFrame) -> DataFrame:
    """Smallest member, `hub`, of every clique that has at least two."""
    ends = cliques.groupBy(*g.by, "clique").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    return ends.where(F.col("hub") < F.col("last")).drop("last")


def connected_nodes(g: Graph) -> DataFrame:
    """Nodes that are an endpoint of at least one link.

    If the graph knows its cliques, these are the members of a clique of two or more, and no links are built.
    """
    if g.cliques is None:
        return g.nodes.join(_endpoints(g), [*g.by, "id"], "left_semi")
    members = g.cliques.join(_hubs(g, g.cliques), [*g.by, "clique"], "left_semi")
    return g.nodes.join(members, [*g.by, "id"], "left_semi")


def _group_max(df: DataFrame, by: tuple[str, ...], col: str, name: str) -> DataFrame:
    if by:
        return df.join(df.groupBy(*by).agg(F.max(col).alias(name)), list(by))
    return df.crossJoin(F.broadcast(df.agg(F.max(col).alias(name))))


def node_weights(g: Graph) -> DataFrame:
    """`weight`: links touching the node (strength ignored); `score = weight / max_weight`."""
    weights = _endpoints(g).groupBy(*g.by, "id").agg(F.count(F.lit(1)).alias("weight"))
    w = weights.join(g.nodes.select(*g.by, "id"), [*g.by, "id"], "left_semi")
    return _group_max(w, g.by, "weight", "max_weight").select(
        *g.by, "id", "weight", "max_weight", (F.col("weight") / F.col("max_weight")).alias("score")
    )


def scale_link_strength(g: Graph, exponent: float = 4, lo: float = 0.4, hi: float = 1.0) -> DataFrame:
    """Display score `lo + (hi - lo) * (strength / max_strength) ** exponent`."""
    links = g.links.select(*g.by, "source", "target", "strength")
    return _group_max(links, g.by, "strength", "max_strength").select(
        *g.by,
        "source",
        "target",
        "strength",
        "max_strength",
        (
            F.lit(lo)
            + F.lit(hi - lo) * F.pow(F.col("strength") / F.col("max_strength"), F.lit(float(exponent)))
        ).alias("score"),
    )


def _only(df: DataFrame, g: Graph, ids: DataFrame | None) -> DataFrame:
    """Restrict to the nodes listed in `ids` (group columns and `id`), if given."""
    return df if ids is None else df.join(ids.select(*g.by, "id"), [*g.by, "id"], "left_semi")


def neighbour_names(g: Graph, ids: DataFrame | None = None) -> DataFrame:
    """Sorted distinct names of each connected node's neighbours (either direction).

    Link endpoints that are not nodes are skipped.  `ids` restricts the
    nodes described.
    """
    names = g.nodes.select(*g.by, F.col("id").alias("other"), F.col("name").alias("other_name"))
    per_node = (
        symmetric_links(g)
        .join(names, [*g.by, "other"])
        .groupBy(*g.by, "id")
        .agg(F.sort_array(F.collect_set("other_name")).alias("names"))
    )
    return (
        _only(connected_nodes(g).select(*g.by, "id"), g, ids)
        .join(per_node, [*g.by, "id"], "left")
        .select(*g.by, "id", F.coalesce("names", F.array().cast("array<string>")).alias("names"))
    )


def focus_nodes(g: Graph) -> DataFrame:
    """Per group, the connected node with the most links; ties go to the smallest id."""
    w = node_weights(g)
    best = w.groupBy(*g.by).agg(F.min(F.struct((-F.col("weight")).alias("rank"), "id")).alias("b"))
    return best.select(*g.by, F.col("b.id").alias("focus_id"))


def ego_network(g: Graph, focus: DataFrame | None = None) -> DataFrame:
    """Label each connected node `self`, `neighbour` (one hop from the focus) or `other`, for every focus of its group."""
    focus = focus if focus is not None else focus_nodes(g)
    near = symmetric_links(g).join(
        focus.withColumn("other", F.col("focus_id")), [*g.by, "other"]
    ).groupBy(*g.by, "id", "focus_id").agg(F.max("strength").alias("focus_strength"))
    nodes = connected_nodes(g).select(*g.by, "id").join(focus, list(g.by)) if g.by else (
        connected_nodes(g).select("id").crossJoin(focus)
    )
    labelled = nodes.join(near, [*g.by, "id", "focus_id"], "left")
    role = (
        F.when(F.col("id") == F.col("focus_id"), "self")
        .when(F.col("focus_strength").isNotNull(), "neighbour")
        .otherwise("other")
    )
    return labelled.select(
        *g.by,
        "id",
        "focus_id",
        role.alias("role"),
        F.when(role == "neighbour", F.col("focus_strength")).cast("bigint").alias("focus_strength"),
    )


def search_nodes(g: Graph, text: str) -> DataFrame:
    """Connected nodes whose lower-cased name contains the lower-cased, trimmed text.

    `rank` orders matches by name (code-point order), then id, per group.
    Blank text matches nothing.
    """
    needle = (text or "").lower().strip()
    nodes = connected_nodes(g).select(*g.by, "id", "name")
    if not needle:
        return nodes.where(F.lit(False)).withColumn("rank", F.lit(None).cast("bigint"))
    hits = nodes.where(F.lower("name").contains(needle))
    return with_group_position(hits, g.by, ["name", "id"], "rank").select(
        *g.by, "id", "name", F.col("rank").cast("bigint")
    )


def department_index(g: Graph) -> DataFrame:
    """Distinct departments of connected nodes with rank, position and a 40-character label.

    NULL is one value, sorting as the text 'null'; it has no position and is labelled 'N/D'.
    """
    depts = connected_nodes(g).select(*g.by, "department").distinct()
    order = [F.coalesce(F.col("department"), F.lit("null")), F.col("department").isNull()]
    w = Window.partitionBy(*g.by).orderBy(*order) if g.by else Window.orderBy(*order)
    ranked = depts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    counted = ranked.join(depts.groupBy(*g.by).agg(F.count(F.lit(1)).alias("n")), list(g.by)) if g.by else (
        ranked.crossJoin(F.broadcast(depts.agg(F.count(F.lit(1)).alias("n"))))
    )
    label = (
        F.when(F.col("department").isNull(), "N/D")
        .when(F.col("department") == "", "(buit)")
        .otherwise(F.substring("department", 1, 40))
    )
    return counted.select(
        *g.by,
        "rank",
        "department",
        "n",
        F.when(F.col("department").isNotNull(), F.col("rank") / F.col("n")).alias("position"),
        label.alias("label"),
    )


def type_index(col: str = "type"):
    """1 for FB … 5 for TR, 0 for anything else or NULL."""
    return F.coalesce(F.array_position(F.array(*[F.lit(t) for t in SUBJECT_TYPES]), F.col(col)), F.lit(0)).cast("int")


def type_label(col: str = "type"):
    """The long label of a known type, else NULL."""
    labels = F.create_map(*[x for t in SUBJECT_TYPES for x in (F.lit(t), F.lit(SUBJECT_TYPE_LABELS[t]))])
    return F.when(type_index(col) > 0, F.element_at(labels, F.col(col)))


def label_subject_types(g: Graph) -> DataFrame:
    """Type index and long label of each connected subject node."""
    return connected_nodes(g).select(
        *g.by,
        "id",
        "type",
        type_index("type").alias("type_index"),
        type_label("type").alias("type_label"),
    )


def department_label(col: str = "department"):
    return F.when(F.col(col).isNull(), "N/D").when(F.col(col) == "", "(buit)").otherwise(F.col(col))


def node_details(g: Graph, ids: DataFrame | None = None) -> DataFrame:
    """One row per `extra_list` item of each connected node (pos NULL for an empty list)."""
    return _only(connected_nodes(g), g, ids).select(
        *g.by,
        "id",
        F.posexplode_outer("extra_list").alias("pos", "item"),
        "name",
        department_label("department").alias("department_label"),
    )


def selection_panels(g: Graph, label: Column) -> DataFrame:
    """What a viewer shows on selecting a node: its label and items, its neighbours' names and the links that touch it.

    One row per node with a link; ids are text.  Links to something that isn't a node are left out.  `links` keeps the
    graph's own direction and lists every link that has the node at either end, but none between two neighbours.
    """
    ids = g.nodes.select(*g.by, "id")
    links = g.links.select(*g.by, "source", "target", "strength")
    for end in ("source", "target"):
        links = links.join(ids.withColumnRenamed("id", end), [*g.by, end], "left_semi")
    link = F.struct(F.col("source").cast("string").alias("source"), F.col("target").cast("string").alias("target"), F.col("strength").cast("bigint").alias("strength"))
    ends = F.inline(F.array(F.struct(F.col("source").alias("id"), F.col("target").alias("other")), F.struct(F.col("target").alias("id"), F.col("source").alias("other"))))
    names = g.nodes.select(*g.by, F.col("id").alias("other"), F.col("name").alias("other_name"))
    touching = links.select(*g.by, link.alias("link"), ends).join(names, [*g.by, "other"]).groupBy(*g.by, "id").agg(
        F.sort_array(F.collect_set("other_name")).alias("neighbours"), F.sort_array(F.collect_list("link")).alias("links")
    )
    return g.nodes.withColumn("label", label).join(touching, [*g.by, "id"]).select(
        *g.by, F.col("id").cast("string").alias("id"), "name", "label", F.col("extra_list").alias("items"), "neighbours", "links"
    )


def top_links(g: Graph, k: int = 10) -> DataFrame:
    """The k strongest links per group: strength descending, then source, then target.

    The rank filter lets Spark keep a per-partition top-k before the shuffle,
    so a large group sends at most k rows per map task.
    """
    w = Window.partitionBy(*g.by).orderBy(F.col("strength").desc(), "source", "target")
    return g.links.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _undirected(g: Graph) -> DataFrame:
    ids = g.nodes.select(*g.by, "id")
    edges = symmetric_links(g).select(*g.by, "id", "other")
    edges = edges.join(ids, [*g.by, "id"], "left_semi").join(
        ids.withColumnRenamed("id", "other"), [*g.by, "other"], "left_semi"
    )
    return materialize(edges.distinct())


def _spokes(g: Graph) -> DataFrame:
    """Each clique's nodes linked with its smallest one only, in both directions: the same components with fewer links."""
    members = materialize(g.cliques.join(g.nodes, [*g.by, "id"], "left_semi"))
    spokes = members.join(_hubs(g, members), [*g.by, "clique"]).where("id != hub").select(*g.by, "id", "hub").distinct()
    both = F.explode(F.array(F.struct("id", F.col("hub").alias("other")), F.struct(F.col("hub").alias("id"), F.col("id").alias("other"))))
    return materialize(spokes.select(*g.by, both.alias("link")).select(*g.by, "link.*"))


def connected_components(g: Graph) -> DataFrame:
    """`component`: smallest node id reachable from each node; `size`: nodes in it.

    Min-label propagation with pointer jumping: each round every node takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Rounds stop when no label changes; each round is checkpointed.
    """
    by = list(g.by)
    edges = _undirected(g) if g.cliques is None else _spokes(g)
    labels = materialize(g.nodes.select(*by, "id", F.col("id").alias("component")).distinct())
    while True:
        pulled = (
            edges.join(labels.withColumnRenamed("id", "other").withColumnRenamed("component", "c"), [*by, "other"])
            .groupBy(*by, "id")
            .agg(F.min("c").alias("c"))
        )
        step = labels.join(pulled, [*by, "id"], "left").select(
            *by, "id", F.col("component").alias("old"), F.least("component", F.coalesce("c", "component")).alias("component")
        )
        jumped = step.join(
            step.select(*by, F.col("id").alias("component"), F.col("component").alias("c2")), [*by, "component"], "left"
        ).select(*by, "id", "old", F.least("component", F.coalesce("c2", "component")).alias("component"))
        new = materialize(jumped.withColumn("changed", F.col("component") != F.col("old")).drop("old"))
        labels = new.drop("changed")
        if new.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy(*by, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [*by, "component"]).select(*by, "id", "component", "size")


def hop_distance(g: Graph, focus: DataFrame | None = None) -> DataFrame:
    """Breadth-first hops from each group's focus node to every node it reaches."""
    by = list(g.by)
    focus = focus if focus is not None else focus_nodes(g)
    edges = _undirected(g)
    frontier = materialize(focus.select(*by, F.col("focus_id").alias("id"), "focus_id", F.lit(0).alias("hops")))
    reached = frontier
    for depth in count(1):
        step = (
            frontier.join(edges, [*by, "id"])
            .select(*by, F.col("other").alias("id"), "focus_id")
            .distinct()
            .join(reached.select(*by, "id", "focus_id"), [*by, "id", "focus_id"], "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = materialize(step)
        if frontier.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(frontier))
    return reached.select(*by, "id", "focus_id", F.col("hops").cast("int"))


# -- reference SQL (DuckDB) over the per-degree graphs ------------------------

def _with_graph(nodes_sql: str, links_sql: str, body: str) -> str:
    return f"WITH nodes AS ({nodes_sql}), links AS ({links_sql}),\n{body}"


def _import_graph_sql():
    from aulagraph.operators import graphs as g

    return (
        g.PROFESSOR_NODES_BY_DEGREE_SQL,
        g.PROFESSOR_LINKS_BY_DEGREE_SQL,
        g.SUBJECT_NODES_BY_DEGREE_SQL,
        g.SUBJECT_LINKS_BY_DEGREE_SQL,
    )


_PN, _PL, _SN, _SL = _import_graph_sql()

_CONNECTED = """ends AS (SELECT degree_code, source AS id FROM links UNION ALL SELECT degree_code, target FROM links),
conn AS (SELECT * FROM nodes n WHERE EXISTS (SELECT 1 FROM ends e WHERE e.degree_code = n.degree_code AND e.id = n.id))"""

CONNECTED_NODES_SQL = _with_graph(_PN, _PL, _CONNECTED + "\nSELECT degree_code, id, name FROM conn")

NODE_WEIGHTS_SQL = _with_graph(
    _PN,
    _PL,
    _CONNECTED
    + """,
w AS (SELECT c.degree_code, c.id, (SELECT count(*) FROM ends e WHERE e.degree_code = c.degree_code AND e.id = c.id) AS weight FROM conn c)
SELECT degree_code, id, weight, max(weight) OVER (PARTITION BY degree_code) AS max_weight,
       weight / max(weight) OVER (PARTITION BY degree_code) AS score FROM w""",
)

SCALE_LINK_STRENGTH_SQL = _with_graph(
    _SN,
    _SL,
    """m AS (SELECT degree_code, max(strength) AS max_strength FROM links GROUP BY degree_code)
SELECT l.degree_code, l.source, l.target, l.strength, m.max_strength,
       0.4 + 0.6 * pow(l.strength / m.max_strength, 4) AS score
FROM links l JOIN m ON m.degree_code = l.degree_code""",
)

LABEL_SUBJECT_TYPES_SQL = _with_graph(
    _SN,
    _SL,
    _CONNECTED
    + """
SELECT degree_code, id, type,
  CAST(CASE type WHEN 'FB' THEN 1 WHEN 'OB' THEN 2 WHEN 'OT' THEN 3 WHEN 'PR' THEN 4 WHEN 'TR' THEN 5 ELSE 0 END AS INTEGER) AS type_index,
  CASE type WHEN 'FB' THEN 'Formació Bàsica' WHEN 'OB' THEN 'Obligatòria' WHEN 'OT' THEN 'Optativa'
            WHEN 'PR' THEN 'Pràctiques' WHEN 'TR' THEN 'Treball Final de Grau' END AS type_label
FROM conn""",
)

TOP_COTEACHING_PAIRS_SQL = _with_graph(
    _PN,
    _PL,
    """r AS (SELECT *, row_number() OVER (PARTITION BY degree_code ORDER BY strength DESC, source, target) AS rank FROM links)
SELECT r.degree_code, CAST(r.rank AS INTEGER) AS rank, r.source, r.target, r.strength,
       ps.name AS source_name, pt.name AS target_name
FROM r JOIN professor ps ON ps.code = r.source JOIN professor pt ON pt.code = r.target WHERE r.rank <= 10""",
)

_SYM = """sym AS (SELECT degree_code, source AS id, target AS other, strength FROM links
         UNION ALL SELECT degree_code, target, source, strength FROM links)"""

NEIGHBOUR_NAMES_SQL = _with_graph(
    _SN,
    _SL,
    _CONNECTED
    + ",\n"
    + _SYM
    + """
SELECT c.degree_code, c.id,
       coalesce(list_sort(list(DISTINCT n.name) FILTER (WHERE n.name IS NOT NULL)), []) AS names
FROM conn c LEFT JOIN sym s ON s.degree_code = c.degree_code AND s.id = c.id
LEFT JOIN nodes n ON n.degree_code = s.degree_code AND n.id = s.other
GROUP BY c.degree_code, c.id""",
)

_FOCUS = """w AS (SELECT degree_code, id, count(*) AS weight FROM ends GROUP BY degree_code, id),
f AS (SELECT degree_code, id AS focus_id FROM (
        SELECT w.*, row_number() OVER (PARTITION BY w.degree_code ORDER BY weight DESC, id) AS rn
        FROM w JOIN conn USING (degree_code, id)) WHERE rn = 1)"""

EGO_NETWORK_SQL = _with_graph(
    _PN,
    _PL,
    _CONNECTED
    + ",\n"
    + _FOCUS
    + ",\n"
    + _SYM
    + """
SELECT c.degree_code, c.id, f.focus_id,
       CASE WHEN c.id = f.focus_id THEN 'self' WHEN s.strength IS NOT NULL THEN 'neighbour' ELSE 'other' END AS role,
       CASE WHEN c.id <> f.focus_id THEN s.strength END AS focus_strength
FROM conn c JOIN f ON f.degree_code = c.degree_code
LEFT JOIN sym s ON s.degree_code = c.degree_code AND s.id = c.id AND s.other = f.focus_id""",
)

SEARCH_NODES_SQL = _with_graph(
    _PN,
    _PL,
    _CONNECTED
    + """
SELECT degree_code, id, name, row_number() OVER (PARTITION BY degree_code ORDER BY name, id) AS rank
FROM conn WHERE contains(lower(name), 'arnau')""",
)

DEPARTMENT_INDEX_SQL = _with_graph(
    _PN,
    _PL,
    _CONNECTED
    + """,
d AS (SELECT DISTINCT degree_code, department FROM conn),
r AS (SELECT degree_code, department,
             row_number() OVER (PARTITION BY degree_code ORDER BY coalesce(department, 'null'), department IS NULL) AS rank,
             count(*) OVER (PARTITION BY degree_code) AS n FROM d)
SELECT degree_code, rank, department, n, CASE WHEN department IS NOT NULL THEN rank / n END AS position,
       CASE WHEN department IS NULL THEN 'N/D' WHEN department = '' THEN '(buit)' ELSE substring(department, 1, 40) END AS label
FROM r""",
)

NODE_DETAILS_SQL = _with_graph(
    _PN,
    _PL,
    _CONNECTED
    + """,
l AS (SELECT *, CASE WHEN department IS NULL THEN 'N/D' WHEN department = '' THEN '(buit)' ELSE department END AS department_label
      FROM conn),
e AS (SELECT degree_code, id, name, department_label, extra_list, unnest(range(0, len(extra_list))) AS p FROM l)
SELECT degree_code, id, CAST(p AS INTEGER) AS pos, extra_list[p + 1] AS item, name, department_label FROM e
UNION ALL
SELECT degree_code, id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), name, department_label FROM l WHERE len(extra_list) = 0""",
)

GRAPH_SIZE_BY_DEGREE_SQL = f"""
WITH pn AS ({_PN}), pl AS ({_PL}), sn AS ({_SN}), sl AS ({_SL}),
pe AS (SELECT degree_code, source AS id FROM pl UNION SELECT degree_code, target FROM pl)
SELECT d.code AS degree_code,
  (SELECT count(*) FROM pn WHERE pn.degree_code = d.code) AS professor_nodes,
  (SELECT count(*) FROM pn WHERE pn.degree_code = d.code
     AND EXISTS (SELECT 1 FROM pe WHERE pe.degree_code = pn.degree_code AND pe.id = pn.id)) AS connected_professors,
  (SELECT count(*) FROM pl WHERE pl.degree_code = d.code) AS professor_links,
  (SELECT count(*) FROM sn WHERE sn.degree_code = d.code) AS subject_nodes,
  (SELECT count(*) FROM sl WHERE sl.degree_code = d.code) AS subject_links
FROM degree d
"""


def _components_sql(nodes_sql: str, links_sql: str) -> str:
    return f"""WITH RECURSIVE nodes AS ({nodes_sql}), links AS ({links_sql}),
e AS (SELECT l.degree_code, l.source AS id, l.target AS other FROM links l
      UNION SELECT degree_code, target, source FROM links),
en AS (SELECT * FROM e WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.degree_code = e.degree_code AND n.id = e.id)
                         AND EXISTS (SELECT 1 FROM nodes n WHERE n.degree_code = e.degree_code AND n.id = e.other)),
reach(degree_code, id, other) AS (
  SELECT degree_code, id, id FROM nodes
  UNION
  SELECT r.degree_code, r.id, en.other FROM reach r JOIN en ON en.degree_code = r.degree_code AND en.id = r.other),
c AS (SELECT degree_code, id, min(other) AS component FROM reach GROUP BY degree_code, id)
SELECT degree_code, id, component, count(*) OVER (PARTITION BY degree_code, component) AS size FROM c
"""


PROFESSOR_GRAPH_COMPONENTS_SQL = _components_sql(_PN, _PL)
SUBJECT_GRAPH_COMPONENTS_SQL = _components_sql(_SN, _SL)

PROFESSOR_HOP_DISTANCE_SQL = f"""WITH RECURSIVE nodes AS ({_PN}), links AS ({_PL}),
{_CONNECTED},
{_FOCUS},
e AS (SELECT degree_code, source AS id, target AS other FROM links UNION SELECT degree_code, target, source FROM links),
size AS (SELECT degree_code, count(*) AS n FROM nodes GROUP BY degree_code),
walk(degree_code, id, hops) AS (
  SELECT degree_code, focus_id, 0 FROM f
  UNION
  SELECT w.degree_code, e.other, w.hops + 1 FROM walk w
  JOIN e ON e.degree_code = w.degree_code AND e.id = w.id
  JOIN size s ON s.degree_code = w.degree_code
  WHERE w.hops < s.n)
SELECT w.degree_code, w.id, f.focus_id, CAST(min(w.hops) AS INTEGER) AS hops
FROM walk w JOIN f ON f.degree_code = w.degree_code GROUP BY w.degree_code, w.id, f.focus_id
"""


def _panels_sql(dataset: str, nodes: str, links: str, label: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, n.degree_code, CAST(n.id AS VARCHAR) AS id, any_value(n.name) AS name, any_value({label}) AS label,
       any_value(n.extra_list) AS items, list_sort(list(DISTINCT o.name)) AS neighbours,
       list_sort(list({{'source': CAST(source AS VARCHAR), 'target': CAST(target AS VARCHAR), 'strength': strength}})) AS links
FROM ({nodes}) n JOIN ({links}) l ON l.degree_code = n.degree_code AND n.id IN (l.source, l.target)
JOIN ({nodes}) o ON o.degree_code = n.degree_code AND o.id = CASE WHEN n.id = l.source THEN l.target ELSE l.source END
GROUP BY n.degree_code, n.id
"""


NODE_SELECTION_PANELS_SQL = (
    _panels_sql("professors", graphs.PROFESSOR_NODES_ALL_YEARS_BY_DEGREE_SQL, graphs.PROFESSOR_LINKS_ALL_YEARS_BY_DEGREE_SQL, "n.department")
    + "UNION ALL"
    + _panels_sql(
        "subjects", _SN, _SL,
        "CASE n.type WHEN 'FB' THEN 'Formació Bàsica' WHEN 'OB' THEN 'Obligatòria' WHEN 'OT' THEN 'Optativa' "
        "WHEN 'PR' THEN 'Pràctiques' WHEN 'TR' THEN 'Treball Final de Grau' END",
    )
)
