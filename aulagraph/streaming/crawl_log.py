"""Streaming views of the crawl log.

The log is read with `readStream`; progress lives in a checkpoint folder, so
a stopped query resumes where it left off.  A repeated `seq` is a copy and is
dropped by streaming de-duplication (its state keeps every seen seq, because
copies may arrive at any time).  Aggregates run in update mode: each
micro-batch writes only the rows it changed, into its own `batch_id` folder
(a replay after a failure overwrites that folder with the same rows), and a
reader keeps, per key, the row of the newest batch.  Writing costs the size
of the batch, not of the table.  Results never depend on arrival order:
every aggregate is a min, a count of distinct seqs or a sum over distinct
seqs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph import schemas
from aulagraph.operators.crawl import K, MISSING, OK

VERSION = "batch_id"
BODIES = schemas.struct(seq=schemas.L, body=schemas.S)
OUTCOMES = schemas.struct(
    **{f.name: f.dataType for f in schemas.REQUEST.fields},
    outcome=schemas.S, seq=schemas.L, attempts=schemas.L, first_fetched_at=T.TimestampType(),
)
STATUS = schemas.struct(
    window_start=T.TimestampType(), kind=schemas.S, attempts=schemas.L, ok=schemas.L, missing=schemas.L,
    failed=schemas.L,
)


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.relaxed(schemas.RAW_PAGES))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The current rows of a result table written batch by batch: per key, the newest batch's row."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])).parquet(path)
    values = [c for c in schema.names if c not in keys and c != VERSION]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(VERSION, *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def _writer(out_path: str, finish: Callable[[DataFrame], DataFrame]):
    def write(updates: DataFrame, batch_id: int) -> None:
        finish(updates).write.mode("overwrite").parquet(f"{out_path}/{VERSION}={batch_id}")

    return write


def _run(stream: DataFrame, out_path: str, checkpoint: str, finish) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(out_path, finish))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def outcome_stream(log: DataFrame) -> DataFrame:
    """Streaming per-request state: settling seqs, distinct attempts, first start.

    State holds integers and timestamps only; page bodies are captured by a
    separate stream (`_capture_bodies`) and joined on the deciding seq.
    """
    dedup = log.select(*K, "seq", "status", "fetched_at").dropDuplicates(["seq"])
    return dedup.groupBy(*K).agg(
        F.min(F.when(F.col("status") == OK, F.col("seq"))).alias("ok_seq"),
        F.min(F.when(F.col("status") == MISSING, F.col("seq"))).alias("missing_seq"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def _finish_outcomes(df: DataFrame) -> DataFrame:
    seq = F.least(F.col("ok_seq"), F.col("missing_seq"))
    outcome = F.when(seq.isNull(), "retry").when(seq == F.col("ok_seq"), "ok").otherwise("missing")
    return df.select(
        *K,
        outcome.alias("outcome"),
        seq.alias("seq"),
        F.col("attempts").cast("bigint").alias("attempts"),
        "first_fetched_at",
    )


def _capture(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{VERSION}={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_fetch_outcomes(spark: SparkSession, log: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Consume the log and keep one outcome per request; returns the current outcome table.

    Two queries share the source: one keeps the per-request outcome table,
    the other captures the bodies of status-200 attempts once per batch.
    """
    _capture(log.where(F.col("status") == OK).select("seq", "body"), f"{out_path}/bodies", f"{checkpoint}/bodies")
    _run(outcome_stream(log), f"{out_path}/outcomes", f"{checkpoint}/outcomes", _finish_outcomes)
    outcomes = read_current(spark, f"{out_path}/outcomes", K, OUTCOMES)
    bodies = (
        spark.read.schema(BODIES).parquet(f"{out_path}/bodies")
        .select("seq", "body")
        .join(outcomes.where(F.col("outcome") == "ok").select("seq"), "seq", "left_semi")
        .dropDuplicates(["seq"])
    )
    return outcomes.join(bodies, "seq", "left").select(
        *K, "outcome", "seq", "body", "attempts", "first_fetched_at"
    )


def status_stream(log: DataFrame) -> DataFrame:
    """Streaming attempts per UTC hour of request start and page kind."""
    dedup = log.select("seq", "kind", "status", "fetched_at").dropDuplicates(["seq"])
    failed = F.col("status").isNull() | (F.col("status") == 403) | F.col("status").between(500, 599)
    return dedup.groupBy(F.window("fetched_at", "1 hour").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == OK, 1)).alias("ok"),
        F.count(F.when(F.col("status") == MISSING, 1)).alias("missing"),
        F.count(F.when(failed, 1)).alias("failed"),
    )


def _finish_status(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("w.start").alias("window_start"),
        "kind",
        F.col("attempts").cast("bigint").alias("attempts"),
        F.coalesce("ok", F.lit(0)).cast("bigint").alias("ok"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
    )


def run_crawl_status(spark: SparkSession, log: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    _run(status_stream(log), out_path, checkpoint, _finish_status)
    return read_current(spark, out_path, ["window_start", "kind"], STATUS)


# Reference SQL (DuckDB): once the whole log has been read, each stream's
# result is a plain aggregation over the log.
CRAWL_STATUS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT seq, kind, status, timezone('UTC', fetched_at) AS started FROM raw_pages)
SELECT timezone('UTC', date_trunc('hour', started)) AS window_start, kind, count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 404) AS missing,
       count(*) FILTER (WHERE status IS NULL OR status = 403 OR status BETWEEN 500 AND 599) AS failed
FROM d GROUP BY ALL
"""
