"""Loading the catalogue from the crawl log as it is appended.

Each micro-batch is parsed when it arrives: its attempts (without bodies),
its plan attempts (with bodies, which become teaching plans) and the records
of its status-200 pages are written to one folder per batch, so every page is
parsed exactly once and a replayed batch overwrites its own folders.  Which
attempt decides a request is settled only when the stream has drained, over
all attempts: first-write-wins goes by seq, and an attempt with a smaller seq
may still arrive late.  The load itself is the batch load's, from the parsed
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph import schemas
from aulagraph.operators import extract, ingest, load

VERSION = "batch_id"
ATTEMPTS = T.StructType([f for f in schemas.relaxed(schemas.RAW_PAGES).fields if f.name != "body"])
PLANS = schemas.relaxed(schemas.RAW_PAGES)


def _folder(out_path: str, part: str, batch_id: int) -> str:
    return f"{out_path}/{part}/{VERSION}={batch_id}"


def _parse_batch(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # not cached: each write reads only its own columns and page kinds from the batch's files
        batch.select(*ATTEMPTS.names).write.mode("overwrite").parquet(_folder(out_path, "attempts", batch_id))
        batch.where(F.col("kind") == "plan").select(*PLANS.names).write.mode("overwrite").parquet(
            _folder(out_path, "plans", batch_id)
        )
        for kind in extract.PAGE_READERS:
            extract.parse_pages(batch, kind).write.mode("overwrite").parquet(
                _folder(out_path, f"records/{kind}", batch_id)
            )

    return write


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])
    return spark.read.schema(full).parquet(path).drop(VERSION)


def run_incremental_parse(
    spark: SparkSession, log: DataFrame, out_path: str, checkpoint: str
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Consume the log, parsing each micro-batch; returns (records per kind, attempts, plan attempts)."""
    query = (
        log.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_parse_batch(out_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    records = {
        kind: _read(spark, f"{out_path}/records/{kind}", spec[2]) for kind, spec in extract.PAGE_READERS.items()
    }
    return records, _read(spark, f"{out_path}/attempts", ATTEMPTS), _read(spark, f"{out_path}/plans", PLANS)


def load_stream(spark: SparkSession, log: DataFrame, store: str | load.Delta, work: str) -> DataFrame:
    """Consume the log into the store; returns (table_name, rows_added, rows_total) as the batch load does."""
    records, attempts, plans = run_incremental_parse(spark, log, f"{work}/parsed", f"{work}/checkpoint")
    x = ingest.extract_from_parsed(records, attempts, plans)
    reports = ingest.new_reports_folder(work)
    return ingest.load_extracted(spark, x, store, f"{reports}/rejects", f"{reports}/violations")

