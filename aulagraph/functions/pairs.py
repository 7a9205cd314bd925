"""Pairs of rows that share a key, without letting one hot key own a task.

Co-teaching, shared competences and shared subjects are all "pairs within a
group" problems, and the output of one group grows with the square of its
size.  Adaptive execution splits partitions that are large on *input*, but a
key with modest input can still produce most of the output.  `pairs_within`
therefore counts rows per key first and spreads every key above `hot_rows`
over a grid of s × s tasks (s = rows / hot_rows, rounded up): each row falls
in bucket hash(item) mod s, a left row is sent to every cell of its bucket's
grid row and a right row to every cell of its bucket's grid column, so the
pair (a, b) is built exactly once, in cell (bucket(a), bucket(b)), and no
task builds more than about hot_rows² pairs however large the key grows.

The input is used three times (key counts, left side, right side), so it is
checkpointed once; it is usually an aggregate, far smaller than the tables
it came from, and the checkpoint also cuts its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.session import materialize

DEFAULT_HOT_ROWS = 2000


def pairs_within(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    payload: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    left: str = "source",
    right: str = "target",
) -> DataFrame:
    """Every pair of rows with equal `keys` and `left.item < right.item`.

    Output columns: the keys, `left`, `right`, and each payload column twice,
    suffixed `_l` and `_r`.  Rows with a NULL key never pair, as in a SQL
    self-join.
    """
    keys = list(keys)
    base = df.select(*keys, item, *payload).where(F.col(item).isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    base = materialize(base)
    hot = (
        base.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > hot_rows)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )
    salted = base.join(hot, keys, "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))
    bucket = F.pmod(F.xxhash64(item), F.col("_salts")).cast("int")
    spread = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    lhs = salted.select(
        *keys, F.col(item).alias(left), *[F.col(p).alias(f"{p}_l") for p in payload],
        bucket.alias("_row"), "_salts",
    ).select(*keys, left, *[f"{p}_l" for p in payload], "_row", spread.alias("_col"))
    rhs = salted.select(
        *keys, F.col(item).alias(right), *[F.col(p).alias(f"{p}_r") for p in payload],
        bucket.alias("_col"), "_salts",
    ).select(*keys, right, *[f"{p}_r" for p in payload], "_col", spread.alias("_row"))
    return lhs.join(rhs, [*keys, "_row", "_col"]).where(F.col(left) < F.col(right)).drop("_row", "_col")
