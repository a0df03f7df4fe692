"""Codes that are nearly the same as a known one: an exact similarity join on byte sequences.

Two codes are as similar as the share of their distinct 8-byte sequences that both
have. Sequences are ordered from those that few known codes have to those that many
have. Codes that are similar enough share one of the first sequences of each, so
only these are joined, and sequences that most codes have don't bring all together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored

SEQUENCE = 8  # bytes
LEAST_PERCENT = 90
ROUND_GROWTH = 8


def byte_sequences(code: Column) -> Column:
    """The distinct 8-byte sequences of binary ``code``, at any position, as text of 8 bytes."""
    last = F.length(code) - (SEQUENCE - 1)
    at_each = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(code, i, F.lit(SEQUENCE)).cast("string"))
    return F.when(last > 0, F.array_distinct(at_each)).otherwise(F.array().cast("array<string>"))


def _first_sequences(codes: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """``id, n, sequence``: the first sequences of each code, as far as known codes have them.

    Of two codes that share ``percent`` of their sequences, each has a shared one
    among as many as it could miss, plus one. Those that no known code has come first.
    """
    each = codes.select("id", "n", F.explode("sequences").alias("sequence")).join(held, "sequence")
    per_code = each.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("codes", "sequence"))).alias("known"))
    missed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    left = (missed - (F.col("n") - F.size("known"))).cast("int")
    first = per_code.where(left > 0).select("id", "n", F.explode(F.slice("known", F.lit(1), left)).alias("first"))
    return first.select("id", "n", F.col("first.sequence").alias("sequence"))


def similar_codes(codes: DataFrame, known: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """For each code one ``known_id`` with at least ``percent`` similarity, and the exact ``similarity``.

    Both tables have ``id`` and ``sequences``, without repeated ids. Codes without a
    similar known one give no row. Known codes that share a first sequence are tried
    in rounds, a few first, and only codes still without a match go on to the next
    ones. So many copies of one code don't form all their pairs, and none is missed.
    """
    codes, known = (c.select("id", "sequences", F.size("sequences").alias("n")) for c in (codes, known))
    held = known.select(F.explode("sequences").alias("sequence")).groupBy("sequence").agg(F.count("*").alias("codes"))
    held = stored(held, "known-sequences")
    place = F.row_number().over(Window.partitionBy("sequence").orderBy("id")).alias("place")
    lists = _first_sequences(known, held, percent).select("sequence", F.col("id").alias("known_id"), F.col("n").alias("known_n"), place)
    lists = stored(lists, "known-first-sequences")
    asked = stored(_first_sequences(codes, held, percent), "first-sequences")
    longest = lists.agg(F.max("place")).first()[0] or 0
    of_known = known.select(F.col("id").alias("known_id"), F.col("sequences").alias("known_sequences"))
    fits = (F.least("n", "known_n") * 100 >= F.greatest("n", "known_n") * percent)
    both = F.size(F.array_intersect("sequences", "known_sequences"))
    either = F.size("sequences") + F.size("known_sequences") - F.col("both")
    found, low, high = None, 0, 1
    while low < longest or found is None:
        tried = lists.where((F.col("place") > low) & (F.col("place") <= high))
        pairs = asked.join(tried, "sequence").where(fits).select("id", "known_id").distinct()
        compared = pairs.join(codes, "id").join(of_known, "known_id").select("*", both.alias("both")).select("*", either.alias("either"))
        similar = compared.where(F.col("both") * 100 >= F.col("either") * percent)
        best = F.max(F.struct((F.col("both") / F.col("either")).alias("similarity"), "known_id")).alias("best")
        matched = stored(similar.groupBy("id").agg(best).select("id", "best.known_id", "best.similarity"), "similar-codes")
        found = matched if found is None else found.union(matched)
        low, high = high, high * ROUND_GROWTH
        if low < longest:
            asked = stored(asked.join(matched, "id", "left_anti"), "first-sequences")
    return found
