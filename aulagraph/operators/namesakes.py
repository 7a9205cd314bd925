"""Telling apart people whom the catalogue keeps as one professor, because they share a name.

The site knows each person by a reference, which isn't stored.  Profile pages tell
which references bear a name, and schedule pages tell which references teach a group
or a subject.  For each stored assignment the closest evidence decides who is meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.operators.timetable import GROUP_KEY
from aulagraph.sources.catalog import Catalog

ASSIGNMENT = ["class_group_id", "professor_code"]
# From the closest evidence to the weakest: listed with the group, listed with the subject, same name only.
EVIDENCE = ("group", "subject", "name")


def assignment_references(cat: Catalog, class_groups: DataFrame, professor_refs: DataFrame, professors: DataFrame) -> DataFrame:
    """Per assignment the reference behind it, the kind of evidence that decided and how many references it leaves.

    `professor_ref` is NULL unless just one is left.  An assignment stored twice is one.  The last three tables are records of crawled pages.
    """
    assignments = cat.class_group_professor.distinct()
    bearers = professors.where("professor_ref is not null").select("name", "professor_ref").distinct()
    candidates = cat.professor.select(F.col("code").alias("professor_code"), "name").join(bearers, "name").drop("name")
    with_group = professor_refs.select("seq", "block", "professor_ref").join(class_groups.select("seq", "block", *GROUP_KEY), ["seq", "block"])
    with_group = with_group.select(*GROUP_KEY, "professor_ref", F.lit(True).alias("group_lists")).distinct()
    with_subject = professor_refs.select("subject_code", "professor_ref", F.lit(True).alias("subject_lists")).distinct()
    found = (
        assignments.join(cat.class_group.select(F.col("id").alias("class_group_id"), *GROUP_KEY), "class_group_id")
        .join(candidates, "professor_code")
        .join(with_group, [*GROUP_KEY, "professor_ref"], "left")
        .join(with_subject, ["subject_code", "professor_ref"], "left")
    )
    chosen = {"group": F.col("group_lists"), "subject": F.col("subject_lists"), "name": F.lit(True)}
    per_kind = [F.struct(F.lit(kind).alias("evidence"), F.count(F.when(chosen[kind], 1)).alias("candidates"),
                         F.max(F.when(chosen[kind], F.col("professor_ref"))).alias("professor_ref")) for kind in EVIDENCE]
    closest = F.filter(F.array(*per_kind), lambda kind: kind["candidates"] > 0)[0]
    decided = found.groupBy(*ASSIGNMENT).agg(closest.alias("d"))
    return assignments.join(decided, ASSIGNMENT, "left").select(
        *ASSIGNMENT, F.when(F.col("d.candidates") == 1, F.col("d.professor_ref")).alias("professor_ref"), "d.evidence",
        F.coalesce("d.candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def shared_professors(assignments: DataFrame) -> DataFrame:
    """Professors whose assignments belong to more than one reference, with these references."""
    refs = assignments.where("professor_ref is not null").select("professor_code", "professor_ref").distinct()
    return refs.groupBy("professor_code").agg(F.sort_array(F.collect_list("professor_ref")).alias("professor_refs")).where(F.size("professor_refs") > 1)
