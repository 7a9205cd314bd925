"""Global 1-based positions without a single-task window.

`row_number()` over an unpartitioned window pulls every row into one task.
Here rows are range-partitioned on the ordering, sorted inside each
partition and checkpointed, so the partition of every row is fixed; each
partition's size gives its offset, and a row's position is its partition's
offset plus its index in the partition.  The offsets table has one row per
partition, a bound known before the job runs, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulagraph.session import materialize


def with_global_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add `name`: the 1-based rank of each row in `order`, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + index + 1)
        .drop("_pid", "_mid", "_offset")
    )


def with_group_position(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "rank"
) -> DataFrame:
    """Add `name`: the 1-based rank of each row within its group, in `order`.

    Rows are ranked globally on (groups, order); a group's ranks are the
    global positions minus the group's first position.  That first position
    is a per-group minimum (a partial aggregate), so no group has to fit in
    one task.  `order` must make rows within a group totally ordered.
    """
    if not groups:
        return with_global_position(df, order, name)
    ranked = with_global_position(df, [*groups, *order], "_gpos")
    first = ranked.groupBy(*groups).agg(F.min("_gpos").alias("_first"))
    return ranked.join(first, list(groups)).withColumn(name, F.col("_gpos") - F.col("_first") + 1).drop(
        "_gpos", "_first"
    )
