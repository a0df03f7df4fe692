"""Explorer transaction histories of contracts.

The explorer answers "page 1, ascending" with the oldest ``n`` normal
(``tx``) and internal (``itx``) transactions of a contract in a block range.
Here the same page is cut from an ``explorer_history`` table with one row per
listed transaction: ``address``, ``kind`` and seven text fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.messages import HISTORY_FIELDS
from chainrisk.operators.rows import first_n_per_key

PAGE_SIZE = 10000
FIRST_BLOCK = 0
LAST_BLOCK = 99999999


def history_order() -> list[Column]:
    """Integer blockNumber, integer timeStamp, then the text fields; NULLs last."""
    return [
        F.col("blockNumber").try_cast("bigint").asc_nulls_last(),
        F.col("timeStamp").try_cast("bigint").asc_nulls_last(),
        *[F.col(f).asc_nulls_last() for f in ("hash", "from", "to", "value", "input")],
    ]


def earliest_history(
    history: DataFrame,
    n: int = PAGE_SIZE,
    from_block: int | None = FIRST_BLOCK,
    to_block: int | None = LAST_BLOCK,
) -> DataFrame:
    """The first ``n`` rows per address and kind, numbered by ``seq`` (1-based).

    Exact repeated rows count once; rows whose blockNumber is not an integer in
    ``[from_block, to_block]`` are dropped; a bound that is None doesn't apply.
    """
    block = F.col("blockNumber").try_cast("bigint")
    in_range = block.isNotNull()
    if from_block is not None:
        in_range &= block >= from_block
    if to_block is not None:
        in_range &= block <= to_block
    rows = history.select("address", "kind", *HISTORY_FIELDS).where(in_range).distinct()
    ranked = first_n_per_key(rows, ["address", "kind"], history_order(), n, seq_col="seq")
    return ranked.select("address", "kind", F.col("seq").cast("int"), *HISTORY_FIELDS)


def nest_history(page: DataFrame) -> DataFrame:
    """One row per address with ordered ``tx`` and ``itx`` arrays of seven-field structs.

    ``page`` is the output of :func:`earliest_history`, so each array holds at
    most ``n`` elements and a list never grows with the table.
    """

    def ordered(kind: str) -> Column:
        element = F.struct(F.col("seq"), *[F.col(f) for f in HISTORY_FIELDS])
        items = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, element)))
        return F.transform(items, lambda e: F.struct(*[e[f].alias(f) for f in HISTORY_FIELDS])).alias(kind)

    return page.groupBy("address").agg(ordered("tx"), ordered("itx"))
