"""Bringing stored values up to date with the newest crawled pages.

The load writes a row once and never changes it.  Names, credits, types, departments
and e-mail addresses do change on the site.  `refresh` compares each stored value with
the newest page that shows it, and returns the changed tables and the list of changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.session import materialize
from aulagraph.sources.catalog import Catalog

# Per table: what identifies a crawled row, the stored key that a change is reported under, and the values kept up to date.
REFRESHED = {
    "degree": (["code"], ["code"], ["name"]),
    "subject": (["code"], ["code"], ["name", "credits"]),
    "degree_subject": (["degree_code", "subject_code"], ["degree_code", "subject_code"], ["type"]),
    "professor": (["name"], ["code"], ["department", "email"]),
}


def newest_per_key(crawled: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the `values` and `seq` of the row with the largest year, then seq, then pos."""
    row = F.struct("year", "seq", "pos", *[F.col(v).alias(f"new_{v}") for v in values])
    newest = crawled.groupBy(*keys).agg(F.max(row).alias("r"))
    return newest.select(*keys, *[f"r.new_{v}" for v in values], "r.seq")


def refresh(cat: Catalog, degrees: DataFrame, subjects: DataFrame, professors: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(updated tables, changes) from the records of crawled pages.

    A crawled NULL changes nothing; any other value that differs from the stored one replaces it.  Stored rows that
    weren't crawled stay, and crawled keys that aren't stored are left to the load.
    """
    crawled = {
        "degree": degrees.withColumn("pos", F.lit(0)),
        "subject": subjects.withColumn("code", F.col("subject_code")),
        "degree_subject": subjects,
        "professor": professors.withColumn("pos", F.lit(0)),
    }
    updated, changes = {}, []
    for table, (keys, reported, values) in REFRESHED.items():
        stored = getattr(cat, table)
        newest = materialize(newest_per_key(crawled[table], keys, values))
        both = stored.join(newest, keys, "left")
        updated[table] = both.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in values else c for c in stored.columns])
        fields = F.inline(F.array(*[F.struct(F.lit(v).alias("field"), F.col(v).alias("old_value"), F.col(f"new_{v}").alias("new_value")) for v in values]))
        changes.append(
            both.select(F.lit(table).alias("table_name"), F.concat_ws("|", *reported).alias("key_value"), "seq", fields)
            .where("new_value is not null and not (old_value <=> new_value)")
            .select("table_name", "key_value", "field", "old_value", "new_value", "seq")
        )
    return updated, reduce(DataFrame.unionByName, changes)
