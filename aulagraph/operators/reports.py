"""Curriculum and teaching reports over the catalogue.

All joins are inner equi-joins and duplicate input rows stay duplicated.
Each report that SQL can state exactly has its DuckDB/ANSI text beside it
(`*_SQL`), over the nine tables registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.functions.pairs import pairs_within
from aulagraph.functions.ranking import with_global_position
from aulagraph.operators.graphs import EXAM_GROUPS
from aulagraph.sources.catalog import Catalog


def list_degrees(cat: Catalog) -> DataFrame:
    """Degrees for the picker: `label` is code, a space and name ('null' for a NULL name)."""
    d = cat.degree.select(
        "code", "name", F.concat_ws(" ", "code", F.coalesce("name", F.lit("null"))).alias("label")
    )
    return with_global_position(d, ["code", "name", "label"]).select("code", "name", "label", "position")


LIST_DEGREES_SQL = """
SELECT code, name, code || ' ' || coalesce(name, 'null') AS label,
       row_number() OVER (ORDER BY code, name) AS position
FROM degree
"""


def curriculum(cat: Catalog) -> DataFrame:
    """Each degree's subjects with type, name and credits."""
    d = cat.degree.select(F.col("code").alias("degree_code"), F.col("name").alias("degree_name"))
    s = cat.subject.select(F.col("code").alias("subject_code"), F.col("name").alias("subject_name"), "credits")
    return (
        cat.degree_subject.select("degree_code", "subject_code", F.col("type").alias("subject_type"))
        .join(d, "degree_code")
        .join(s, "subject_code")
        .select("degree_code", "degree_name", "subject_code", "subject_type", "subject_name", "credits")
    )


CURRICULUM_SQL = """
SELECT ds.degree_code, d.name AS degree_name, ds.subject_code, ds.type AS subject_type,
       s.name AS subject_name, s.credits
FROM degree_subject ds JOIN degree d ON d.code = ds.degree_code JOIN subject s ON s.code = ds.subject_code
"""


def teaching_roster(cat: Catalog) -> DataFrame:
    """Who teaches which group of which subject."""
    cg = cat.class_group.select(F.col("id").alias("class_group_id"), "subject_code", "group")
    s = cat.subject.select(F.col("code").alias("subject_code"), F.col("name").alias("subject_name"))
    p = cat.professor.select(F.col("code").alias("professor_code"), F.col("name").alias("professor_name"))
    return (
        cat.class_group_professor.join(cg, "class_group_id")
        .join(s, "subject_code")
        .join(p, "professor_code")
        .select("class_group_id", "professor_code", "subject_name", "group", "professor_name")
    )


TEACHING_ROSTER_SQL = """
SELECT cgp.class_group_id, cgp.professor_code, s.name AS subject_name, cg."group" AS "group",
       p.name AS professor_name
FROM class_group_professor cgp JOIN class_group cg ON cg.id = cgp.class_group_id
JOIN subject s ON s.code = cg.subject_code JOIN professor p ON p.code = cgp.professor_code
"""


def competences_by_prefix(cat: Catalog, prefix: str = "7FC") -> DataFrame:
    """Competences whose id starts with `prefix`, once per year of their subject."""
    sc = cat.subject_competence.where(F.col("competence_id").startswith(prefix))
    return (
        sc.join(cat.subject.select(F.col("code").alias("subject_code"), F.col("name").alias("subject_name")), "subject_code")
        .join(cat.competence.select(F.col("id").alias("competence_id"), "description"), "competence_id")
        .join(cat.subject_year.select("subject_code", "year", "year_alias"), "subject_code")
        .select(F.col("subject_code").alias("code"), "competence_id", "year", "subject_name", "description", "year_alias")
    )


COMPETENCES_BY_PREFIX_SQL = """
SELECT s.code, sc.competence_id, sy.year, s.name AS subject_name, c.description, sy.year_alias
FROM subject_competence sc JOIN subject s ON s.code = sc.subject_code
JOIN competence c ON c.id = sc.competence_id JOIN subject_year sy ON sy.subject_code = s.code
WHERE starts_with(sc.competence_id, '7FC')
"""


def _professor_pairs(cat: Catalog) -> DataFrame:
    assigned = cat.class_group_professor.join(
        cat.professor.select(F.col("code").alias("professor_code")), "professor_code", "left_semi"
    )
    return pairs_within(assigned, ["class_group_id"], "professor_code")


def same_group_pairs(cat: Catalog) -> DataFrame:
    """Pairs of professors (lower code first) assigned to one class group."""
    names = cat.professor.select("code", "name")
    return (
        _professor_pairs(cat)
        .join(names.select(F.col("code").alias("source"), F.col("name").alias("professor1_name")), "source")
        .join(names.select(F.col("code").alias("target"), F.col("name").alias("professor2_name")), "target")
        .select(
            "class_group_id",
            F.col("source").alias("professor1_code"),
            F.col("target").alias("professor2_code"),
            "professor1_name",
            "professor2_name",
        )
    )


SAME_GROUP_PAIRS_SQL = """
SELECT a.class_group_id, a.professor_code AS professor1_code, b.professor_code AS professor2_code,
       pa.name AS professor1_name, pb.name AS professor2_name
FROM class_group_professor a JOIN class_group_professor b
  ON a.class_group_id = b.class_group_id AND a.professor_code < b.professor_code
JOIN professor pa ON pa.code = a.professor_code JOIN professor pb ON pb.code = b.professor_code
"""


def same_group_pairs_by_term(cat: Catalog) -> DataFrame:
    """Same-group pairs with the group's subject, year and semester; duplicates kept."""
    cg = cat.class_group.select(F.col("id").alias("class_group_id"), "subject_code", "year", "semester")
    return _professor_pairs(cat).join(cg, "class_group_id").select("source", "target", "subject_code", "year", "semester")


SAME_GROUP_PAIRS_BY_TERM_SQL = """
SELECT a.professor_code AS source, b.professor_code AS target, cg.subject_code, cg.year, cg.semester
FROM class_group_professor a JOIN class_group_professor b
  ON a.class_group_id = b.class_group_id AND a.professor_code < b.professor_code
JOIN professor pa ON pa.code = a.professor_code JOIN professor pb ON pb.code = b.professor_code
JOIN class_group cg ON cg.id = a.class_group_id
"""


def same_term_pairs(cat: Catalog) -> DataFrame:
    """Every pair of assignments by two professors in one term; k × m rows for k and m groups."""
    assigned = (
        cat.class_group_professor.join(
            cat.professor.select(F.col("code").alias("professor_code")), "professor_code", "left_semi"
        )
        .join(
            cat.class_group.select(F.col("id").alias("class_group_id"), "subject_code", "year", "semester"),
            "class_group_id",
        )
    )
    return pairs_within(assigned, ["subject_code", "year", "semester"], "professor_code").select(
        "source", "target", "subject_code", "year", "semester"
    )


SAME_TERM_PAIRS_SQL = """
WITH a AS (
  SELECT cgp.professor_code, cg.subject_code, cg.year, cg.semester
  FROM class_group_professor cgp JOIN class_group cg ON cg.id = cgp.class_group_id
  JOIN professor p ON p.code = cgp.professor_code)
SELECT l.professor_code AS source, r.professor_code AS target, l.subject_code, l.year, l.semester
FROM a l JOIN a r ON l.subject_code = r.subject_code AND l.year = r.year AND l.semester = r.semester
 AND l.professor_code < r.professor_code
"""


def missing_plans(cat: Catalog) -> DataFrame:
    """Per degree and year: offered subjects, those without a stored plan, and the share."""
    offered = cat.degree_subject.select("degree_code", "subject_code").distinct().join(
        cat.subject_year.select("subject_code", "year", F.col("pla_docent").isNull().alias("no_plan")).distinct(),
        "subject_code",
    )
    per_subject = offered.groupBy("degree_code", "year", "subject_code").agg(F.max("no_plan").alias("no_plan"))
    return per_subject.groupBy("degree_code", "year").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum(F.col("no_plan").cast("long")).alias("missing"),
    ).withColumn("share", F.col("missing") / F.col("subjects"))


MISSING_PLANS_SQL = """
WITH o AS (
  SELECT ds.degree_code, sy.year, ds.subject_code, max(CASE WHEN sy.pla_docent IS NULL THEN 1 ELSE 0 END) AS m
  FROM (SELECT DISTINCT degree_code, subject_code FROM degree_subject) ds
  JOIN subject_year sy ON sy.subject_code = ds.subject_code GROUP BY ALL)
SELECT degree_code, year, count(*) AS subjects, CAST(sum(m) AS BIGINT) AS missing, sum(m) / count(*) AS share
FROM o GROUP BY degree_code, year
"""


def subject_competence_profile(cat: Catalog) -> DataFrame:
    """Per degree and competence: how many of the degree's subjects hold it, and the share."""
    held = cat.degree_subject.select("degree_code", "subject_code").distinct().join(
        cat.subject_competence.select("subject_code", "competence_id").distinct(), "subject_code"
    )
    per = held.groupBy("degree_code", "competence_id").agg(F.count(F.lit(1)).alias("subjects"))
    totals = (
        held.select("degree_code", "subject_code")
        .distinct()
        .groupBy("degree_code")
        .agg(F.count(F.lit(1)).alias("t"))
    )
    return per.join(totals, "degree_code").select(
        "degree_code", "competence_id", "subjects", (F.col("subjects") / F.col("t")).alias("share")
    )


SUBJECT_COMPETENCE_PROFILE_SQL = """
WITH h AS (
  SELECT DISTINCT ds.degree_code, ds.subject_code, sc.competence_id
  FROM degree_subject ds JOIN subject_competence sc ON sc.subject_code = ds.subject_code),
t AS (SELECT degree_code, count(DISTINCT subject_code) AS t FROM h GROUP BY degree_code)
SELECT h.degree_code, h.competence_id, count(*) AS subjects, count(*) / max(t.t) AS share
FROM h JOIN t ON t.degree_code = h.degree_code GROUP BY h.degree_code, h.competence_id
"""


def degree_overlap(cat: Catalog) -> DataFrame:
    """Pairs of degrees sharing subjects: count shared and Jaccard ratio."""
    member = cat.degree_subject.select("degree_code", "subject_code").distinct()
    sizes = member.groupBy("degree_code").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        pairs_within(member, ["subject_code"], "degree_code", left="degree_a", right="degree_b")
        .groupBy("degree_a", "degree_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return (
        shared.join(sizes.select(F.col("degree_code").alias("degree_a"), F.col("n").alias("na")), "degree_a")
        .join(sizes.select(F.col("degree_code").alias("degree_b"), F.col("n").alias("nb")), "degree_b")
        .select(
            "degree_a",
            "degree_b",
            "shared",
            (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
        )
    )


DEGREE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT degree_code, subject_code FROM degree_subject),
n AS (SELECT degree_code, count(*) AS n FROM m GROUP BY degree_code),
s AS (SELECT a.degree_code AS degree_a, b.degree_code AS degree_b, count(*) AS shared
      FROM m a JOIN m b ON a.subject_code = b.subject_code AND a.degree_code < b.degree_code GROUP BY 1, 2)
SELECT s.degree_a, s.degree_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.degree_code = s.degree_a JOIN n nb ON nb.degree_code = s.degree_b
"""


def professor_teaching_load(cat: Catalog) -> DataFrame:
    """Per professor and term: distinct groups, subjects and exam groups taught.

    Two plain aggregations (per subject, then per term) replace three
    distinct counts, so no row expansion is needed.
    """
    groups = cat.class_group.select(
        F.col("id").alias("class_group_id"), "subject_code", "year", "semester", F.col("group").isin(list(EXAM_GROUPS)).alias("exam")
    )
    assigned = (
        cat.class_group_professor.select("class_group_id", F.col("professor_code").alias("code"))
        .join(cat.professor.select("code"), "code", "left_semi")
        .join(groups, "class_group_id")
        .select("code", "year", "semester", "subject_code", "class_group_id", "exam")
        .distinct()
    )
    per_subject = assigned.groupBy("code", "year", "semester", "subject_code").agg(
        F.count(F.lit(1)).alias("g"), F.sum(F.col("exam").cast("long")).alias("e")
    )
    per_term = per_subject.groupBy("code", "year", "semester").agg(
        F.sum("g").alias("groups"), F.count(F.lit(1)).alias("subjects"), F.sum("e").alias("exam_groups")
    )
    return per_term.join(cat.professor.select("code", "name"), "code").select(
        "code", "year", "semester", "name", "groups", "subjects", "exam_groups"
    )


PROFESSOR_TEACHING_LOAD_SQL = """
SELECT p.code, cg.year, cg.semester, p.name, count(DISTINCT cg.id) AS groups,
       count(DISTINCT cg.subject_code) AS subjects,
       count(DISTINCT CASE WHEN cg."group" IN ('Final', 'Reaval', '1r parc', 'G1') THEN cg.id END) AS exam_groups
FROM class_group_professor cgp JOIN class_group cg ON cg.id = cgp.class_group_id
JOIN professor p ON p.code = cgp.professor_code
GROUP BY p.code, cg.year, cg.semester, p.name
"""


def approx_professors_by_degree_year(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """Distinct professors per degree and year, estimated with HyperLogLog++ (relative error `rsd`)."""
    groups = cat.class_group.select(F.col("id").alias("class_group_id"), "subject_code", "year")
    return (
        cat.class_group_professor.join(groups, "class_group_id")
        .join(cat.subject.select(F.col("code").alias("subject_code")), "subject_code", "left_semi")
        .join(cat.degree_subject.select("degree_code", "subject_code"), "subject_code")
        .groupBy("degree_code", "year")
        .agg(F.approx_count_distinct("professor_code", rsd).cast("double").alias("professors_est"))
    )


def link_strength_quantiles(links: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per degree: link count and approximate median and 90th percentile of strength.

    `percentile_approx` merges per-partition sketches, so a large degree is
    summarised without sorting its links in one task; the rank error is at
    most n / accuracy.
    """
    return links.groupBy("degree_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("strength", [0.5, 0.9], accuracy).alias("q"),
    ).select("degree_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def credits_value(col: str = "credits"):
    """Credits text as a number: '4,5' → 4.5; empty, NULL or unreadable → NULL."""
    return F.regexp_replace(F.col(col), ",", ".").try_cast("double")


def curriculum_credits(cat: Catalog) -> DataFrame:
    """Per degree and subject type: subjects, the sum of their credits, and subjects whose
    credits text is missing or unreadable (those add nothing to the sum)."""
    listed = cat.degree_subject.select("degree_code", "subject_code", "type").join(
        cat.subject.select(F.col("code").alias("subject_code"), credits_value().alias("c")), "subject_code"
    )
    return listed.groupBy("degree_code", "type").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum("c").alias("credits"),
        F.count(F.when(F.col("c").isNull(), 1)).alias("unreadable"),
    )


CURRICULUM_CREDITS_SQL = """
SELECT ds.degree_code, ds.type, count(*) AS subjects,
       sum(TRY_CAST(replace(s.credits, ',', '.') AS DOUBLE)) AS credits,
       count(*) - count(TRY_CAST(replace(s.credits, ',', '.') AS DOUBLE)) AS unreadable
FROM degree_subject ds JOIN subject s ON s.code = ds.subject_code
GROUP BY ds.degree_code, ds.type
"""


def subject_plan_coverage(cat: Catalog) -> DataFrame:
    """Per subject with stored years: years stored, years with a plan, first and last
    year, and the sorted years whose plan is missing (to fetch again)."""
    sy = cat.subject_year.select("subject_code", "year", F.col("pla_docent").isNotNull().alias("has_plan"))
    return sy.groupBy("subject_code").agg(
        F.count(F.lit(1)).alias("years"),
        F.count(F.when(F.col("has_plan"), 1)).alias("with_plan"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sort_array(F.collect_list(F.when(~F.col("has_plan"), F.col("year")))).alias("missing_years"),
    )


SUBJECT_PLAN_COVERAGE_SQL = """
SELECT subject_code, count(*) AS years, count(pla_docent) AS with_plan, min(year) AS first_year,
       max(year) AS last_year,
       coalesce(list_sort(list(year) FILTER (WHERE pla_docent IS NULL)), []) AS missing_years
FROM subject_year GROUP BY subject_code
"""
