"""Merging professors and class groups that are stored under several keys.

Names of professors, and subject, year, semester and group of class groups, are meant
to be unique, but nothing enforces it.  Of each set of equal rows the one with the
smallest key stays, and assignments are pointed to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.operators.load import LOADER_KEYS, first_per_key
from aulagraph.session import materialize


def key_map(table: DataFrame, equal: Sequence[str], key: str) -> DataFrame:
    """`removed` and `remaining` keys of rows that are equal in `equal`.  A NULL there makes a row unlike all others."""
    known = table.select(key, *equal).dropna(subset=list(equal))
    remaining = known.groupBy(*equal).agg(F.min(key).alias("remaining"), F.max(key).alias("last")).where("remaining < last")
    return known.join(remaining, list(equal)).where(F.col(key) > F.col("remaining")).select(F.col(key).alias("removed"), "remaining").distinct()


def without_duplicates(table: DataFrame, equal: Sequence[str], key: str) -> DataFrame:
    """Each set's row with the smallest key, unchanged."""
    known = table.dropna(subset=list(equal))
    unknown = table.where(reduce(or_, [F.col(c).isNull() for c in equal]))
    return first_per_key(known, equal, [key], table.columns).select(*table.columns).unionByName(unknown)


def merge_duplicates(professor: DataFrame, class_group: DataFrame, class_group_professor: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """(merged tables, maps from removed to remaining keys, assignments with `merged_rows`).

    Assignments that become equal are one; `merged_rows` tells how many rows it was.  Keys that aren't stored stay.
    """
    people = materialize(key_map(professor, LOADER_KEYS["professor"], "code"))
    groups = materialize(key_map(class_group, LOADER_KEYS["class_group"], "id"))
    pointed = class_group_professor
    for column, moved in (("class_group_id", groups), ("professor_code", people)):
        moved = moved.withColumnRenamed("removed", column)
        pointed = pointed.join(moved, column, "left").withColumn(column, F.coalesce("remaining", column)).drop("remaining")
    assignments = materialize(pointed.groupBy("class_group_id", "professor_code").agg(F.count(F.lit(1)).alias("merged_rows")))
    tables = {
        "professor": without_duplicates(professor, LOADER_KEYS["professor"], "code"),
        "class_group": without_duplicates(class_group, LOADER_KEYS["class_group"], "id"),
        "class_group_professor": assignments.drop("merged_rows"),
    }
    return tables, {"professor": people, "class_group": groups}, assignments


MERGE_DUPLICATE_KEYS_SQL = """
WITH p AS (SELECT code, min(code) OVER (PARTITION BY name) AS kept FROM professor),
g AS (SELECT id, min(id) OVER (PARTITION BY subject_code, year, semester, "group") AS kept FROM class_group)
SELECT coalesce(g.kept, class_group_id) AS class_group_id, coalesce(p.kept, professor_code) AS professor_code, count(*) AS merged_rows
FROM class_group_professor LEFT JOIN p ON p.code = professor_code LEFT JOIN g ON g.id = class_group_id
GROUP BY 1, 2
"""
