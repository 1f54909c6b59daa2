"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to by any path, for links ``a, b``.

    Each round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until every node hangs on its root alone; the number of
    rounds grows with the logarithm of the longest path.  Links stay distributed
    and each round's are checkpointed."""
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least"))
        least = least.select("a", F.least("a", "_least").alias("_least"))
        spread = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        spread = spread.where("a <> b").distinct()
        down = spread.groupBy("a").agg(F.min("b").alias("_least"))
        next_edges = (spread.join(down, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
                      .union(down.select("a", F.col("_least").alias("b"))).where("a <> b").distinct())
        next_edges = cut_lineage(next_edges)
        inner = next_edges.select("a").intersect(next_edges.select(F.col("b").alias("a")))
        # A node under two roots joins them in the next round.
        if inner.isEmpty() and next_edges.groupBy("a").count().where("count > 1").isEmpty():
            roots = next_edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(next_edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = next_edges
