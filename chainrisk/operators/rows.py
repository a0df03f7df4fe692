"""Row-level building blocks: de-duplication, one row per key, first n per key.

"Latest row per key" is an aggregation (``min`` of an ordered struct), not a
window: Spark combines partial results before the shuffle, so a key that holds
a large share of the rows never lands in one task whole.  "First n per key"
runs in two salted rounds for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, keep: Sequence[str | Column] | None = None) -> DataFrame:
    """Exact repeated rows once, optionally keeping only the ``keep`` columns.

    With ``keep``, rows are told apart by the kept columns plus a 96-bit
    fingerprint of the whole row (two independent hashes over every column and
    its NULL flag), so the shuffle carries only what the caller needs instead
    of wide columns such as call data.  Distinct rows merge only if both
    hashes collide while every kept column is equal.
    """
    if keep is None:
        return df.distinct()
    cols = [F.col(c) for c in df.columns]
    flags = [c.isNull() for c in cols]
    fingerprint = [F.xxhash64(*cols, *flags).alias("__fp64"), F.hash(*cols, *flags).alias("__fp32")]
    kept = [F.col(k) if isinstance(k, str) else k for k in keep]
    return df.select(*kept, *fingerprint).distinct().drop("__fp64", "__fp32")


def spread_nulls(key: Column, other: Column) -> Column:
    """An address to join by; where it is NULL, text from ``other`` that matches no address.

    A join sends all NULL keys to one task, and these to many.
    """
    return F.coalesce(key, F.concat(F.lit("none: "), other.cast("string")))


def ascending(c: Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key parts that order ``c`` ascending, with NULLs last by default."""
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def descending(c: Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key parts that order a numeric ``c`` descending (NULLs last by default)."""
    return [c.isNull() if nulls_last else c.isNotNull(), -c]


def newest_first(ts: Column) -> list[Column]:
    """Sort-key parts for latest timestamp first; a NULL (unparsable) time counts as oldest."""
    return descending(F.unix_micros(ts))


def pick_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the row whose ``order`` parts are smallest, compared in sequence.

    ``order`` holds ascending sort-key parts (see :func:`ascending`,
    :func:`descending`, :func:`newest_first`); ``payload`` names the columns
    kept from the chosen row.  Remaining ties are broken by the payload columns
    in order, so the result never depends on partitioning.  ``extra_aggs`` are
    aliased aggregates computed over all rows of the key.
    """
    parts = [o.alias(f"__k{i}") for i, o in enumerate(order)]
    fields = [F.col(p).alias(p) for p in payload]
    chosen = F.min(F.struct(*parts, *fields)).alias("__pick")
    agg = df.groupBy(*keys).agg(chosen, *extra_aggs)
    extra_names = [c for c in agg.columns if c not in keys and c != "__pick"]
    return agg.select(
        *keys, *[F.col("__pick")[p].alias(p) for p in payload], *extra_names
    )


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    seq_col: str = "seq",
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered 1..n in ``seq_col``.

    ``order`` must be a total order of the rows of a key.  Round one keeps the
    first ``n`` of each (key, salt) group, where the salt is a hash of the whole
    row, so a hot key is spread over ``salt_buckets`` tasks; round two ranks the
    at most ``n * salt_buckets`` survivors per key.  Both rounds let Spark apply
    the limit before their shuffle.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    w1 = Window.partitionBy(*keys, "__salt").orderBy(*order)
    round_one = (
        salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n).drop("__r", "__salt")
    )
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return round_one.withColumn(seq_col, F.row_number().over(w2)).where(F.col(seq_col) <= n)
