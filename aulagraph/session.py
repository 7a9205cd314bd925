"""Session helpers: where jobs keep durable intermediate data.

Jobs that cut lineage or stage appends use the cluster's shared checkpoint
folder (`spark.checkpoint.dir`).  Only a local-mode session without one gets a
private folder, created on first use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a local session without one, make one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="aulagraph-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Name of a new folder for one run's tables, inside the shared checkpoint folder; writing creates it."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:") :]
    return f"{root}/aulagraph-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Settings for large runs.  Adaptive execution re-plans joins from measured
# sizes, splits skewed partitions and coalesces a wide initial shuffle into
# partitions of about 256 MB; file splits match that size.  Page parsing
# receives Arrow batches of at most 512 pages (pages reach ~80 KB, and the
# default 10,000-row batch would hold hundreds of MB in one Python worker).
# Streaming state (every seen seq, per-request aggregates) lives in RocksDB.
# Checkpoint files of DataFrames that are no longer referenced are removed.
SCALE_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def with_scale_settings(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply SCALE_SETTINGS (and any overrides) to a session builder."""
    for key, value in {**SCALE_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder
