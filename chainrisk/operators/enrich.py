"""Turning contract addresses into contract messages.

Each contract gets its deployed code and circulating supply from the lookup
table, and its oldest explorer transactions as the ``tx`` and ``itx`` arrays.
A contract without a lookup or history still gets a message, with ``0x`` code,
supply ``0`` and empty arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.messages import empty_history, encode_value
from chainrisk.functions.times import wall_clock
from chainrisk.operators.history import PAGE_SIZE, earliest_history, nest_history
from chainrisk.operators.rows import descending, pick_one_per_key


def lookups_by_address(lookups: DataFrame) -> DataFrame:
    """One lookup per lower-cased address, the most recently fetched when spellings repeat."""
    keyed = lookups.withColumn("spelling", F.col("address")).withColumn("address", F.lower("address"))
    return pick_one_per_key(
        keyed,
        ["address"],
        [*descending(F.unix_micros("fetched_at")), F.col("spelling")],
        ["bytecode", "supply_status", "supply_result"],
    )


def supply_or_default(status: Column | None = None, result: Column | None = None) -> Column:
    """The explorer's supply when its status is ``'1'``, otherwise ``'0'``."""
    status = F.col("supply_status") if status is None else status
    result = F.col("supply_result") if result is None else result
    return F.when(status == "1", result).otherwise(F.lit("0"))


def histories_for(contracts: DataFrame, history: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Nested ``tx``/``itx`` arrays of the given contracts only (matched in lower case), from any block."""
    keys = contracts.select("address")
    mine = history.withColumn("address", F.lower("address")).join(keys, "address", "left_semi")
    return nest_history(earliest_history(mine, n, from_block=None, to_block=None))


def build_messages(
    contracts: DataFrame,
    lookups: DataFrame,
    history: DataFrame,
    n: int = PAGE_SIZE,
    run_time: Column | None = None,
) -> DataFrame:
    """Contract messages for ``contracts`` (one lower-case ``address`` per row).

    Columns: ``address, bytecode, timestamp, tx, itx, supply``; ``timestamp`` is
    the wall-clock time of the run as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
    """
    wanted = lookups.withColumn("address", F.lower("address")).join(contracts.select("address"), "address", "left_semi")
    code = lookups_by_address(wanted)
    nested = histories_for(contracts, history, n)
    joined = contracts.select("address").join(code, "address", "left").join(nested, "address", "left")
    return joined.select(
        "address",
        F.coalesce(F.col("bytecode"), F.lit("0x")).alias("bytecode"),
        wall_clock(run_time).alias("timestamp"),
        F.coalesce(F.col("tx"), empty_history()).alias("tx"),
        F.coalesce(F.col("itx"), empty_history()).alias("itx"),
        supply_or_default().alias("supply"),
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Add the UTF-8 JSON ``value`` of each message."""
    return messages.withColumn("value", encode_value())
