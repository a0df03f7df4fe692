"""Connected components of a graph held as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for nodes that have edges.

    ``edges`` has ``a`` and ``b`` of any one type that can be ordered. The two steps are repeated until every
    node is linked to the smallest of its component alone, which takes a number of
    rounds that grows with the logarithm of the largest component. Each round is
    written, so a lost executor repeats one round at most.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a != b").select(larger, smaller).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = found
        edges = stored(_link_smaller(_link_larger(edges)), "links")
