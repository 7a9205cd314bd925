"""Streaming jobs equal their batch counterparts, whatever the arrival order, across restarts."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from aulagraph.operators import crawl
from aulagraph.sources.catalog import read_raw_pages
from aulagraph.streaming import crawl_log
from tests.compare import diff, spark_rows


def split_log(spark, location, folder, parts=6):
    raw = read_raw_pages(spark, location)
    raw.repartition(parts, F.rand(7)).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/*.parquet"), reverse=True)


def test_outcomes_stream_equals_batch_with_restart(spark, odd, scratch):
    files = split_log(spark, odd, f"{scratch}/split")
    source = f"{scratch}/source"
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f, source)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    crawl_log.run_fetch_outcomes(spark, crawl_log.read_log_stream(spark, source, 1), out, ckpt)
    for f in files[2:]:
        shutil.copy(f, source)
    got = crawl_log.run_fetch_outcomes(spark, crawl_log.read_log_stream(spark, source, 1), out, ckpt)
    want = crawl.resolve_fetch_outcomes(read_raw_pages(spark, odd))
    cols = want.columns
    a, b = spark_rows(got.select(cols), cols), spark_rows(want, cols)
    assert a == b, diff(a, b)


def test_status_stream_equals_batch(spark, odd, scratch):
    files = split_log(spark, odd, f"{scratch}/split")
    source = f"{scratch}/source"
    os.makedirs(source)
    for f in files:
        shutil.copy(f, source)
    got = crawl_log.run_crawl_status(spark, crawl_log.read_log_stream(spark, source, 2), f"{scratch}/o", f"{scratch}/c")
    raw = read_raw_pages(spark, odd).dropDuplicates(["seq"])
    failed = F.col("status").isNull() | (F.col("status") == 403) | F.col("status").between(500, 599)
    want = raw.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status") == 404, 1)).alias("missing"),
        F.sum(failed.cast("long")).alias("failed"),
    )
    cols = want.columns
    assert spark_rows(got.select(cols), cols) == spark_rows(want, cols)
