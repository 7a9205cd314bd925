"""Salting hot keys changes where pairs are built, never which pairs are built."""

from pyspark.sql import functions as F

from aulagraph.functions.pairs import pairs_within
from aulagraph.functions.ranking import with_global_position
from aulagraph.sources.catalog import read_catalog
from tests.compare import spark_rows


def test_salted_pairs_equal_plain_pairs(spark, odd):
    cat = read_catalog(spark, odd)
    held = cat.degree_subject.select("degree_code", "subject_code").join(
        cat.subject_competence, "subject_code")
    cols = ["degree_code", "competence_id", "source", "target"]
    plain = pairs_within(held, ["degree_code", "competence_id"], "subject_code", hot_rows=10**9)
    salted = pairs_within(held, ["degree_code", "competence_id"], "subject_code", hot_rows=3)
    a, b = spark_rows(plain.select(cols), cols), spark_rows(salted.select(cols), cols)
    assert a == b and sum(a.values()) > 0
    # one hot key made of made-up rows: every pair exactly once, with payloads kept
    rows = spark.range(0, 300).select(F.lit("k").alias("key"), F.col("id").alias("item"), (F.col("id") * 2).alias("w"))
    pairs = pairs_within(rows, ["key"], "item", ["w"], hot_rows=7).collect()
    assert len(pairs) == 300 * 299 // 2
    assert len({(r.source, r.target) for r in pairs}) == len(pairs)
    assert all(r.w_l == 2 * r.source and r.w_r == 2 * r.target for r in pairs)


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = sorted((r.position, r.v) for r in with_global_position(df, ["v"], partitions=5).collect())
    assert got == [(i + 1, i) for i in range(1000)]


def test_group_position(spark):
    from aulagraph.functions.ranking import with_group_position

    df = spark.range(0, 600).select((F.col("id") % 3).alias("g"), (F.col("id") * 37 % 600).alias("v"))
    got = {(r.g, r.v): r.rank for r in with_group_position(df, ["g"], ["v"]).collect()}
    for g in range(3):
        vs = sorted(v for (gg, v) in got if gg == g)
        assert [got[(g, v)] for v in vs] == list(range(1, len(vs) + 1))
