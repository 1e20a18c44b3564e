"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every ``node`` of ``links(a, b)`` the smallest node it can reach, as ``component``.

    Each round links a node's neighbours to its smallest neighbour, first from the larger side and then from the
    smaller one, until every node hangs on the smallest of its component. Rounds grow with the logarithm of the
    longest path. Each round's links are checkpointed, so a lost executor costs one round.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(lower, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = rest.union(lower.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
        if _same(edges, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = after


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether a round has changed no link, told by number and hash sums."""
    sums = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return before.agg(*sums).first() == after.agg(*sums).first()
