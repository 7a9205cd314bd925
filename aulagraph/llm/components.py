"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.session import materialize


def components(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id that links `a`-`b` reach from it, for every id in a link.

    Each round gives an id the smallest label among its neighbours, then that label's own label.  Rounds end when
    one changes nothing, and each is checkpointed, so a lost executor costs one round at most.
    """
    edges = materialize(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
                        .select("e.a", "e.b").where("a != b").distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        nearby = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("seen"))
        stepped = labels.join(nearby, "id").select("id", F.col("component").alias("old"), F.least("component", "seen").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        new = materialize(stepped.join(jump, "component", "left")
                          .select("id", "old", F.least("component", F.coalesce("further", "component")).alias("component")))
        labels = new.select("id", "component")
        if new.where("component != old").isEmpty():
            return labels
