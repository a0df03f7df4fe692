"""The chain that a set of blocks forms, without the branches it has abandoned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored

NUMBERS_IN_SPAN = 10_000


def _block_below(headers: DataFrame) -> DataFrame:
    """``number, below``: for each number, the block with the largest number below it; of several, the smallest hash.

    The numbers are ordered within spans, and the spans by one row each.
    """
    span = F.floor(F.col("number") / NUMBERS_IN_SPAN).alias("span")
    numbers = headers.groupBy("number").agg(F.min("hash").alias("first")).select("*", span)
    last = numbers.groupBy("span").agg(F.max_by("first", "number").alias("last"))
    before = last.select("span", F.lag("last").over(Window.orderBy("span")).alias("before"))
    lag = F.lag("first").over(Window.partitionBy("span").orderBy("number"))
    return numbers.select("span", "number", lag.alias("lag")).join(before, "span").select(
        "number", F.coalesce("lag", "before").alias("below")
    )


def main_chain(blocks: DataFrame) -> DataFrame:
    """``hash, number`` of the blocks from the one with the largest number backwards.

    The block before a block is its parent. Where that was never fetched, it is the
    one with the largest number below; ties go to the smallest hash. ``blocks`` has
    ``hash``, ``number`` and ``parent_hash``.

    The chain is followed in leaps: each round doubles how far every block's leap
    goes and how many blocks are known to lie on the chain, so millions of blocks
    take some 25 rounds.
    """
    headers = stored(blocks.select("hash", "number", "parent_hash").dropDuplicates(["hash"]), "block-headers")
    parents = headers.select(F.col("hash").alias("parent_hash"), F.col("number").alias("parent_number"))
    linked = headers.join(parents, "parent_hash", "left").join(_block_below(headers), "number")
    parent = F.when(F.col("parent_number") < F.col("number"), F.col("parent_hash"))
    leaps = linked.select("hash", F.coalesce(parent, F.col("below")).alias("to")).where("to IS NOT NULL")
    chain = headers.orderBy(F.desc("number"), "hash").limit(1).select("hash")
    while True:
        leaps = stored(leaps, "block-leaps")
        reached = stored(chain.join(leaps, "hash").select(F.col("to").alias("hash")), "reached-blocks")
        if reached.isEmpty():
            return headers.join(chain, "hash", "left_semi").select("hash", "number")
        chain = stored(chain.union(reached), "chain-blocks")
        onward = leaps.select(F.col("hash").alias("to"), F.col("to").alias("further"))
        leaps = leaps.join(onward, "to").select("hash", F.col("further").alias("to"))
