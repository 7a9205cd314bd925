"""The two catalogue graphs, as node and link DataFrames.

Professor graph: professors are nodes; two professors are linked when they
teach groups of the same subject term (subject, year, semester).  Subject
graph: subjects of a degree are linked when they share competences.

Both are built "aggregate first, then pair": assignments are counted per
(term, professor) or listed per (degree, competence) before any pair is
formed, the degree is part of the pairing key, and hot keys are spread over
tasks by `pairs_within`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.functions.pairs import pairs_within
from aulagraph.sources.catalog import Catalog

# Exam pseudo-groups left out of co-teaching edges (exact, case-sensitive).
EXAM_GROUPS = ("Final", "Reaval", "1r parc", "G1")
# The year range used when the caller gives none.
ALL_YEARS = (0, 10000)


@dataclass(frozen=True)
class Graph:
    """Nodes (`id`, …) and links (`source`, `target`, `strength`, …).

    With `by_degree`, both carry `degree_code` and hold one graph per degree.

    `cliques` (`clique`, `id`), if known, lists groups of ids that are all linked
    with each other and together make up all links.  It grows with the nodes, not with
    their pairs, and suffices to tell what is connected; `links` may then be left out.
    """

    nodes: DataFrame
    links: DataFrame | None
    by: tuple[str, ...] = ()
    cliques: DataFrame | None = None


def _groups_in_range(cat: Catalog, from_year: int, to_year: int, exclude: Sequence[str] = ()) -> DataFrame:
    cg = cat.class_group.where(F.col("year").between(from_year, to_year))
    if exclude:
        cg = cg.where(~F.col("group").isin(list(exclude)))
    return cg.select(F.col("id").alias("class_group_id"), "subject_code", "year", "semester")


def _degree_rows(cat: Catalog, degree_code: str | None) -> DataFrame:
    ds = cat.degree_subject.select("degree_code", "subject_code", "type")
    if degree_code is not None:
        ds = ds.where(F.col("degree_code") == degree_code)
    return ds


def professor_nodes(
    cat: Catalog,
    degree_code: str | None = None,
    from_year: int = ALL_YEARS[0],
    to_year: int = ALL_YEARS[1],
    by_degree: bool = False,
) -> DataFrame:
    """Professors with an assignment in range on a subject of the degree.

    `extra_list` is the sorted set of "<year> <subject name>" items.  Exam
    groups count.  With neither a degree nor `by_degree`, every subject that
    some degree lists counts, once.
    """
    groups = _groups_in_range(cat, from_year, to_year)
    taught = (
        cat.class_group_professor.select("class_group_id", F.col("professor_code").alias("id"))
        .join(groups, "class_group_id")
        .select("id", "subject_code", "year")
        .distinct()
    )
    subjects = cat.subject.select(F.col("code").alias("subject_code"), F.col("name").alias("subject_name"))
    ds = _degree_rows(cat, degree_code)
    keyed = by_degree or degree_code is not None
    if keyed:
        taught = taught.join(ds.select("degree_code", "subject_code"), "subject_code")
    else:
        taught = taught.join(ds.select("subject_code"), "subject_code", "left_semi")
    by = ["degree_code"] if keyed else []
    items = (
        taught.join(subjects, "subject_code")
        .groupBy(*by, "id")
        .agg(F.sort_array(F.collect_set(F.concat_ws(" ", F.col("year").cast("string"), "subject_name"))).alias("extra_list"))
    )
    prof = cat.professor.select(F.col("code").alias("id"), "name", "department")
    out = items.join(prof, "id").select(*by, "id", "name", "department", "extra_list")
    if degree_code is not None and not by_degree:
        out = out.drop("degree_code")
    return out


def term_counts(cat: Catalog, from_year: int, to_year: int, exclude: Sequence[str] = EXAM_GROUPS) -> DataFrame:
    """Assignments per (term, professor) on non-excluded groups; both professor and subject exist."""
    groups = _groups_in_range(cat, from_year, to_year, exclude)
    counts = (
        cat.class_group_professor.select("class_group_id", "professor_code")
        .join(groups, "class_group_id")
        .groupBy("subject_code", "year", "semester", "professor_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = counts.join(
        cat.professor.select(F.col("code").alias("professor_code")), "professor_code", "left_semi"
    )
    return counts.join(cat.subject.select(F.col("code").alias("subject_code")), "subject_code", "left_semi")


def professor_links(
    cat: Catalog,
    degree_code: str | None = None,
    from_year: int = ALL_YEARS[0],
    to_year: int = ALL_YEARS[1],
    exclude_groups: Sequence[str] = EXAM_GROUPS,
    by_degree: bool = False,
) -> DataFrame:
    """Co-teaching links.  For professors a < b, strength is the sum over shared
    terms of n_a × n_b, the two professors' assignment counts in the term.

    Without a degree (and not `by_degree`), each term is also multiplied by
    the number of degrees that list its subject, so subjects in no degree
    drop out.
    """
    counts = term_counts(cat, from_year, to_year, exclude_groups)
    term = ["subject_code", "year", "semester"]
    keyed = by_degree or degree_code is not None
    if keyed:
        ds = _degree_rows(cat, degree_code).select("degree_code", "subject_code")
        per_degree = counts.join(ds, "subject_code")
        pairs = pairs_within(per_degree, ["degree_code", *term], "professor_code", ["n"])
        out = pairs.groupBy("degree_code", "source", "target").agg(
            F.sum(F.col("n_l") * F.col("n_r")).alias("strength")
        )
        if not by_degree:
            out = out.drop("degree_code")
        return out
    listings = cat.degree_subject.groupBy("subject_code").agg(F.count(F.lit(1)).alias("m"))
    # joined to the counts: the pairs are by far the larger table
    pairs = pairs_within(counts.join(listings, "subject_code"), term, "professor_code", ["n", "m"])
    return pairs.groupBy("source", "target").agg(F.sum(F.col("n_l") * F.col("n_r") * F.col("m_l")).alias("strength"))


def competence_lists(cat: Catalog) -> DataFrame:
    """Per subject, the descriptions of its competences (one per link row), sorted, NULLs last."""
    desc = cat.subject_competence.select("subject_code", F.col("competence_id").alias("id")).join(
        cat.competence.select("id", "description"), "id"
    )
    return desc.groupBy("subject_code").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct(F.col("description").isNull().alias("k"), F.col("description").alias("d")))
            ),
            lambda x: x["d"],
        ).alias("extra_list")
    )


def subject_nodes(cat: Catalog, degree_code: str | None = None, by_degree: bool = False) -> DataFrame:
    """One node per (degree, subject) row whose subject has competences.

    Without a degree and not `by_degree`, nodes are grouped by (subject,
    type) over all degrees, so each description repeats once per degree
    listing the subject with that type.
    """
    lists = competence_lists(cat)
    subjects = cat.subject.select(F.col("code").alias("subject_code"), "name")
    keyed = by_degree or degree_code is not None
    if keyed:
        ds = _degree_rows(cat, degree_code)
        out = (
            ds.join(subjects, "subject_code")
            .join(lists, "subject_code")
            .select("degree_code", F.col("subject_code").alias("id"), "name", "type", "extra_list")
        )
        return out if by_degree else out.drop("degree_code")
    per_type = (
        cat.degree_subject.join(subjects.select("subject_code"), "subject_code", "left_semi")
        .groupBy("subject_code", "type")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_type.join(subjects, "subject_code")
        .join(lists, "subject_code")
        .select(
            F.col("subject_code").alias("id"),
            "type",
            "name",
            F.flatten(F.transform("extra_list", lambda x: F.array_repeat(x, F.col("c").cast("int")))).alias("extra_list"),
        )
    )


def shared_competences(cat: Catalog, degree_code: str | None = None) -> DataFrame:
    """Per degree and subject pair a < b (text order), the competence ids both hold."""
    held = (
        _degree_rows(cat, degree_code)
        .select("degree_code", "subject_code")
        .join(cat.subject.select(F.col("code").alias("subject_code")), "subject_code", "left_semi")
        .join(cat.subject_competence.select("subject_code", "competence_id"), "subject_code")
        .distinct()
    )
    pairs = pairs_within(held, ["degree_code", "competence_id"], "subject_code")
    return pairs.groupBy("degree_code", "source", "target").agg(F.count(F.lit(1)).alias("strength"))


def _with_names(links: DataFrame, cat: Catalog) -> DataFrame:
    names = cat.subject.select("code", "name")
    return links.join(names.select(F.col("code").alias("source"), F.col("name").alias("source_name")), "source").join(
        names.select(F.col("code").alias("target"), F.col("name").alias("target_name")), "target"
    )


def subject_links(cat: Catalog, degree_code: str | None = None, k: int = 1, by_degree: bool = False) -> DataFrame:
    """Links between subjects of one degree sharing at least max(2, k) competences.

    Without a degree (and not `by_degree`), strength is shared competences
    times shared degrees — the per-degree counts summed — and the threshold
    applies to that total.
    """
    threshold = max(2, max(1, int(k)))
    shared = shared_competences(cat, degree_code)
    keyed = by_degree or degree_code is not None
    if keyed:
        out = _with_names(shared.where(F.col("strength") >= threshold), cat).select(
            "degree_code", "source", "target", "source_name", "target_name", "strength"
        )
        return out if by_degree else out.drop("degree_code")
    total = shared.groupBy("source", "target").agg(F.sum("strength").alias("strength"))
    return _with_names(total.where(F.col("strength") >= threshold), cat).select(
        "source", "target", "source_name", "target_name", "strength"
    )


def teaching_cliques(cat: Catalog, from_year: int, to_year: int) -> DataFrame:
    """Professors by degree and term: those of one term are all linked with each other."""
    term = F.struct("subject_code", "year", "semester")
    taught = term_counts(cat, from_year, to_year).dropna(subset=["subject_code", "year", "semester"])
    return taught.join(_degree_rows(cat, None).select("degree_code", "subject_code"), "subject_code").select(
        "degree_code", term.alias("clique"), F.col("professor_code").alias("id")
    )


def competence_cliques(cat: Catalog) -> DataFrame:
    """Subjects by degree and pair of competences: those that hold both are all linked with each other."""
    held = cat.subject_competence.groupBy("subject_code").agg(F.array_sort(F.collect_set("competence_id")).alias("ids"))
    pairs = held.select("subject_code", F.explode("ids").alias("first"), "ids").select(
        "subject_code", "first", F.explode(F.filter("ids", lambda other: other > F.col("first"))).alias("second")
    )
    subjects = _degree_rows(cat, None).select("degree_code", "subject_code").join(
        cat.subject.select(F.col("code").alias("subject_code")), "subject_code", "left_semi"
    )
    return subjects.join(pairs, "subject_code").select(
        "degree_code", F.struct("first", "second").alias("clique"), F.col("subject_code").alias("id")
    )


def build_graph(
    cat: Catalog,
    dataset: str,
    degree_code: str | None = None,
    from_year: int = ALL_YEARS[0],
    to_year: int = ALL_YEARS[1],
    k: int = 1,
    by_degree: bool = False,
    pair: bool = True,
) -> Graph:
    """The viewer's entry point: `"professors"` or `"subjects"` graph.

    Subject graphs ignore years and professor graphs ignore `k`.  Subject
    nodes need a degree or `by_degree` for ids to be unique.  `pair=False`, for
    graphs by degree with `k` up to 2, leaves out the links and keeps the cliques.
    """
    by = ("degree_code",) if by_degree else ()
    if not pair and (not by_degree or k > 2):
        raise ValueError("a graph without links needs by_degree=True and k up to 2")
    if dataset == "professors":
        return Graph(
            professor_nodes(cat, degree_code, from_year, to_year, by_degree),
            professor_links(cat, degree_code, from_year, to_year, EXAM_GROUPS, by_degree) if pair else None,
            by,
            teaching_cliques(cat, from_year, to_year) if by_degree else None,
        )
    if dataset == "subjects":
        if degree_code is None and not by_degree:
            raise ValueError("the subject graph needs a degree or by_degree=True")
        return Graph(
            subject_nodes(cat, degree_code, by_degree),
            subject_links(cat, degree_code, k, by_degree) if pair else None,
            by,
            competence_cliques(cat) if by_degree and k <= 2 else None,
        )
    raise ValueError(f"unknown dataset {dataset!r}")


def graph_by_degree_summary(g: Graph) -> DataFrame:
    """Per degree: sorted node ids and the links as sorted (source, target, strength) structs."""
    ids = g.nodes.groupBy("degree_code").agg(F.sort_array(F.collect_list("id")).alias("node_ids"))
    links = g.links.groupBy("degree_code").agg(
        F.sort_array(F.collect_list(F.struct("source", "target", "strength"))).alias("links")
    )
    return ids.join(links, "degree_code", "left").select(
        "degree_code",
        "node_ids",
        F.coalesce(
            "links", F.array().cast("array<struct<source:bigint,target:bigint,strength:bigint>>")
        ).alias("links"),
    )


# -- reference SQL (DuckDB), written as plain pair enumeration ----------------

_ASSIGNED_SQL = """
  SELECT ds.degree_code, cg.subject_code, cg.year, cg.semester, cg."group" AS grp, cgp.professor_code AS p,
         s.name AS subject_name
  FROM class_group_professor cgp JOIN class_group cg ON cg.id = cgp.class_group_id
  JOIN subject s ON s.code = cg.subject_code JOIN degree_subject ds ON ds.subject_code = s.code
  JOIN professor pr ON pr.code = cgp.professor_code
"""

PROFESSOR_NODES_BY_DEGREE_SQL = f"""
WITH a AS ({_ASSIGNED_SQL})
SELECT a.degree_code, p.code AS id, p.name, p.department,
       list_sort(array_agg(DISTINCT CAST(a.year AS VARCHAR) || ' ' || a.subject_name)) AS extra_list
FROM a JOIN professor p ON p.code = a.p
WHERE a.year BETWEEN 2014 AND 2018
GROUP BY a.degree_code, p.code, p.name, p.department
"""

PROFESSOR_LINKS_BY_DEGREE_SQL = f"""
WITH a AS ({_ASSIGNED_SQL})
SELECT l.degree_code, l.p AS source, r.p AS target, count(*) AS strength
FROM a l JOIN a r ON l.degree_code = r.degree_code AND l.subject_code = r.subject_code
 AND l.year = r.year AND l.semester = r.semester AND l.p < r.p
WHERE l.year BETWEEN 2014 AND 2018
  AND l.grp NOT IN ('Final', 'Reaval', '1r parc', 'G1') AND r.grp NOT IN ('Final', 'Reaval', '1r parc', 'G1')
GROUP BY 1, 2, 3
"""

PROFESSOR_NODES_ALL_DEGREES_SQL = """
SELECT p.code AS id, p.name, p.department,
       list_sort(array_agg(DISTINCT CAST(cg.year AS VARCHAR) || ' ' || s.name)) AS extra_list
FROM class_group_professor cgp JOIN class_group cg ON cg.id = cgp.class_group_id
JOIN subject s ON s.code = cg.subject_code JOIN professor p ON p.code = cgp.professor_code
WHERE s.code IN (SELECT subject_code FROM degree_subject)
GROUP BY p.code, p.name, p.department
"""

PROFESSOR_LINKS_ALL_DEGREES_SQL = """
WITH a AS (
  SELECT cg.subject_code, cg.year, cg.semester, cgp.professor_code AS p
  FROM class_group_professor cgp JOIN class_group cg ON cg.id = cgp.class_group_id
  JOIN subject s ON s.code = cg.subject_code JOIN professor pr ON pr.code = cgp.professor_code
  WHERE cg."group" NOT IN ('Final', 'Reaval', '1r parc', 'G1'))
SELECT l.p AS source, r.p AS target, count(*) AS strength
FROM a l JOIN a r ON l.subject_code = r.subject_code AND l.year = r.year AND l.semester = r.semester AND l.p < r.p
JOIN degree_subject ds ON ds.subject_code = l.subject_code
GROUP BY 1, 2
"""

SUBJECT_NODES_BY_DEGREE_SQL = """
SELECT ds.degree_code, s.code AS id, s.name, ds.type,
       list_sort(array_agg(c.description), 'ASC', 'NULLS LAST') AS extra_list
FROM degree_subject ds JOIN subject s ON s.code = ds.subject_code
JOIN subject_competence sc ON sc.subject_code = s.code JOIN competence c ON c.id = sc.competence_id
GROUP BY ds.degree_code, s.code, s.name, ds.type
"""

SUBJECT_NODES_ALL_DEGREES_SQL = """
SELECT s.code AS id, ds.type, s.name,
       list_sort(array_agg(c.description), 'ASC', 'NULLS LAST') AS extra_list
FROM degree_subject ds JOIN subject s ON s.code = ds.subject_code
JOIN subject_competence sc ON sc.subject_code = s.code JOIN competence c ON c.id = sc.competence_id
GROUP BY s.code, ds.type, s.name
"""

_HELD_SQL = """
  SELECT DISTINCT ds.degree_code, ds.subject_code, sc.competence_id
  FROM degree_subject ds JOIN subject s ON s.code = ds.subject_code
  JOIN subject_competence sc ON sc.subject_code = ds.subject_code
"""

SUBJECT_LINKS_BY_DEGREE_SQL = f"""
WITH h AS ({_HELD_SQL})
SELECT l.degree_code, l.subject_code AS source, r.subject_code AS target,
       sl.name AS source_name, sr.name AS target_name, count(*) AS strength
FROM h l JOIN h r ON l.degree_code = r.degree_code AND l.competence_id = r.competence_id
 AND l.subject_code < r.subject_code
JOIN subject sl ON sl.code = l.subject_code JOIN subject sr ON sr.code = r.subject_code
GROUP BY ALL HAVING count(*) >= 2
"""

SUBJECT_LINKS_MIN_SHARED_SQL = f"""
WITH h AS ({_HELD_SQL} WHERE ds.degree_code = 'TG2000')
SELECT l.subject_code AS source, r.subject_code AS target,
       sl.name AS source_name, sr.name AS target_name, count(*) AS strength
FROM h l JOIN h r ON l.competence_id = r.competence_id AND l.subject_code < r.subject_code
JOIN subject sl ON sl.code = l.subject_code JOIN subject sr ON sr.code = r.subject_code
GROUP BY ALL HAVING count(*) >= 4
"""

SUBJECT_LINKS_ALL_DEGREES_SQL = f"""
WITH h AS ({_HELD_SQL})
SELECT l.subject_code AS source, r.subject_code AS target,
       sl.name AS source_name, sr.name AS target_name, count(*) AS strength
FROM h l JOIN h r ON l.degree_code = r.degree_code AND l.competence_id = r.competence_id
 AND l.subject_code < r.subject_code
JOIN subject sl ON sl.code = l.subject_code JOIN subject sr ON sr.code = r.subject_code
GROUP BY ALL HAVING count(*) >= 2
"""

BUILD_GRAPH_BY_DEGREE_SQL = f"""
WITH nodes AS ({PROFESSOR_NODES_BY_DEGREE_SQL}), links AS ({PROFESSOR_LINKS_BY_DEGREE_SQL}),
n AS (SELECT degree_code, list_sort(list(id)) AS node_ids FROM nodes GROUP BY degree_code),
l AS (SELECT degree_code, list_sort(list({{'source': source, 'target': target, 'strength': strength}})) AS links
      FROM links GROUP BY degree_code)
SELECT n.degree_code, n.node_ids, coalesce(l.links, []) AS links FROM n LEFT JOIN l ON l.degree_code = n.degree_code
"""

# Exported documents read back: the per-degree professor nodes over all years.
PROFESSOR_NODES_ALL_YEARS_BY_DEGREE_SQL = PROFESSOR_NODES_BY_DEGREE_SQL.replace(
    "WHERE a.year BETWEEN 2014 AND 2018\n", ""
)
PROFESSOR_LINKS_ALL_YEARS_BY_DEGREE_SQL = PROFESSOR_LINKS_BY_DEGREE_SQL.replace("WHERE l.year BETWEEN 2014 AND 2018\n  AND", "WHERE")
