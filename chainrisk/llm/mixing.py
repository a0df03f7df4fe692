"""Mixing sources of text to target weights without repeating any source too often.

Weights share out a word budget. A source whose share exceeds its words times the
highest number of epochs is clamped there, and the excess is shared again among
the others by weight, until no share is too large. A source's documents are then
taken as many whole times as its target allows; a seeded draw takes some of them
once more to make up the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.llm.columns import document_columns, word_count
from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

MOST_BROADCAST_SOURCES = 100_000  # a row holds a name, five numbers and the draws of fewer than 1 / LONG_SHARE documents; beyond this the join shuffles
SLICES = 4096  # of each source's seeded order; the cut is looked for in one of them
LONG_SHARE = 0.04  # a document with more of its source's words is long


def _draw(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def measure(docs: DataFrame, seed: int) -> DataFrame:
    """One small row for each document: ``doc_id``, ``source``, ``size`` in words and ``draw``."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw"))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Every round gathers two sums and raises the words per unit of weight by what
    the clamped sources leave over. It ends when no further source is clamped.
    """
    most = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = most <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).cast("double").alias("weight"),
        ).first()
        if row.clamped == clamped or not row.weight:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))
        clamped = row.clamped
        level = max(level, (budget - row.taken) / row.weight)


def _with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the columns of a table of sources to every document; NULL is a source too."""
    plan = plan.withColumnRenamed("source", "__of")
    if plan.count() <= MOST_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return docs.join(plan, F.col("source").eqNullSafe(F.col("__of"))).drop("__of")


def plan_mixture(measured: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """One row for each source: ``source_size``, ``target`` and what :func:`_times` needs.

    ``measured`` comes from :func:`measure`; ``weights`` has ``source`` (NULL is a
    source too) and ``weight``. The mix holds ``share`` times all words.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(_with_source(sizes, weights), "mixture-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    size, target = F.col("source_size"), F.col("target")
    epochs = F.when(size > 0, target / size).otherwise(F.lit(0.0))
    targets = (
        fill_targets(sources, share * total, max_epochs)
        .withColumn("whole", F.floor(epochs + 1e-9).cast("int"))
        .withColumn("part", F.greatest(epochs - F.col("whole"), F.lit(0.0)))
        .withColumn("long_size", size * LONG_SHARE)
    )
    targets = stored(targets, "mixture-targets")

    # Long documents are chosen one by one; the others fill what these leave, up to a cut.
    is_long = F.col("size") > F.col("long_size")
    longs = _with_source(measured, targets).where(is_long)
    longs = longs.groupBy(F.col("source").alias("of"), "draw").agg(F.sum("size").alias("size"))
    longs = longs.groupBy("of").agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("longs"))
    targets = targets.join(longs, F.col("source").eqNullSafe(F.col("of")), "left")
    targets = stored(targets.withColumn("long_draws", _chosen_longs()).drop("of", "longs"), "mixture-long-documents")
    place = F.shiftright("draw", 64 - SLICES.bit_length() + 1)
    drawn = _with_source(measured, targets).withColumns({"is_long": is_long, "slice": place})
    slices = drawn.groupBy("source", "slice").agg(
        F.sum(F.when(~is_long, F.col("size")).otherwise(0)).alias("n"),
        F.sum(F.when(is_long & _chosen(), F.col("size")).otherwise(0)).alias("n_long"),
        F.first(F.col("part") * size).alias("extra"),
    )
    every = Window.partitionBy("source")
    before = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "source",
        "slice",
        "n",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        (F.col("extra") - F.sum("n_long").over(every)).alias("left"),
        F.sum("n").over(every).alias("all"),
    )
    slices = stored(slices, "mixture-slices")
    ending = slices.where("before < left and left <= before + n").select(
        F.col("source").alias("of"), F.col("slice").alias("in_slice"), (F.col("left") - F.col("before")).alias("rest")
    )
    same_slice = F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in_slice"))
    through = F.sum("size").over(every.orderBy("draw"))
    cuts = (
        drawn.where(~F.col("is_long"))
        .join(ending, same_slice)
        .withColumn("through", through)
        .groupBy("source")
        # A document belongs to the mix if at least half of it does.
        .agg(F.min(F.when(F.col("through") - F.col("size") / 2 > F.col("rest"), F.col("draw"))).alias("stop"),
             F.max("draw").alias("last"))
        .select("source", F.coalesce(F.col("stop") - 1, "last").alias("cut"))
    )
    everything = slices.where("left > all").select("source", F.lit(2**63 - 1).alias("cut")).distinct()
    cuts = cuts.union(everything).withColumnRenamed("source", "of")
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _chosen_longs() -> Column:
    """The draws of the long documents that a source takes once more.

    Each is drawn by its source's fraction. In seeded order, a drawn one is taken
    if that brings the sum nearer to the words wanted, and one that was not drawn
    if it still does so when all shorter documents are taken.
    """
    longs = F.coalesce("longs", F.array().cast("array<struct<draw: long, size: long>>"))
    wanted = F.col("part") * F.col("source_size")
    shorter = F.col("source_size") - F.aggregate(longs, F.lit(0).cast("long"), lambda n, x: n + x["size"])

    def add(taken: Column, x: Column) -> Column:
        drawn = x["draw"] / F.lit(2.0**64) + 0.5 < F.col("part")
        others = taken["n"] + F.when(drawn, 0).otherwise(shorter)
        more = F.struct((taken["n"] + x["size"]).alias("n"), F.concat(taken["draws"], F.array(x["draw"])).alias("draws"))
        return F.when(others + x["size"] / 2 < wanted, more).otherwise(taken)

    none = F.struct(F.lit(0).cast("long").alias("n"), F.array().cast("array<long>").alias("draws"))
    return F.aggregate(longs, none, add, lambda taken: taken["draws"])


def _chosen() -> Column:
    """Whether a long document is taken once more."""
    return F.array_contains("long_draws", F.col("draw"))


def _times() -> Column:
    """How often a document is taken."""
    extra = F.when(F.col("size") > F.col("long_size"), _chosen()).otherwise(F.col("draw") <= F.col("cut"))
    return F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")


def repeating_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, NULL last, take the weights in turn."""
    names = docs.select("source").distinct()
    # One row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken.

    Documents without words add nothing to a source and are drawn like any other.
    NULL is a source of its own. Rows equal in id and text are drawn alike.
    Columns other than those of ``documents`` are dropped. An empty table gives
    an empty mix.
    """
    docs = docs.select(document_columns(docs))
    measured = stored(measure(docs, seed), "mixture-sizes")
    plan = stored(plan_mixture(measured, repeating_weights(measured)), "mixture-plan")
    sized = docs.withColumns({"size": word_count(F.col("text")), "draw": _draw(seed)})
    mixed = _with_source(sized, plan).withColumn("times", _times()).where("times > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(docs.columns)


def mixture_of_sources(spark: SparkSession, tables: str, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    measured = stored(measure(read_table(spark, tables, "documents"), seed), "mixture-sizes")
    plan = stored(plan_mixture(measured, repeating_weights(measured)), "mixture-plan")
    taken = (F.col("size") * _times()).alias("taken")
    return _with_source(measured, plan).select("doc_id", "size", "source_size", "target", taken)
