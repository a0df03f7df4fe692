"""A transaction table kept up to date from blocks and receipts as a node returns them.

The table lies in ranges of block numbers. A load works out the chain from all
blocks known, and writes only the ranges whose blocks or receipts have changed. So
newer blocks add their rows, and those of blocks abandoned since go. A walk from
the head backwards reads no more ranges than it needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators.block_chain import main_chain
from chainrisk.operators.selection import is_creation
from chainrisk.session import run_dir
from chainrisk.sinks.stored import stored
from chainrisk.sinks.versions import Versions
from chainrisk.sources.tables import read_table

BLOCKS_IN_RANGE = 10_000

TRANSACTION_SCHEMA = (
    "hash string, block_number bigint, transaction_index bigint, block_timestamp bigint, from_address string, "
    "to_address string, value string, gas bigint, gas_price bigint, receipt_gas_used bigint, receipt_status int, "
    "input string, receipt_contract_address string"
)


def _range(number: Column | str) -> Column:
    return F.floor(F.col(number) / BLOCKS_IN_RANGE).cast("string").alias("block_range")


def block_transactions(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row for each transaction of ``blocks``, with its receipt in that block if there is one."""
    entries = blocks.select(
        F.col("hash").alias("block_hash"), "number", "timestamp", F.posexplode("transactions").alias("place", "tx")
    ).where("tx IS NOT NULL")
    keyed = entries.withColumn("transaction_hash", F.col("tx.hash"))
    one_each = receipts.dropDuplicates(["transaction_hash", "block_hash"])
    return keyed.join(one_each, ["transaction_hash", "block_hash"], "left").select(
        F.col("tx.hash").alias("hash"),
        F.col("number").alias("block_number"),
        F.col("place").cast("long").alias("transaction_index"),
        F.col("timestamp").alias("block_timestamp"),
        F.lower("tx.from").alias("from_address"),
        F.lower("tx.to").alias("to_address"),
        F.col("tx.value").alias("value"),
        F.col("tx.gas").alias("gas"),
        F.col("tx.gasPrice").alias("gas_price"),
        F.col("gas_used").alias("receipt_gas_used"),
        F.col("status").alias("receipt_status"),
        F.col("tx.input").alias("input"),
        F.lower("contract_address").alias("receipt_contract_address"),
    )


def _contents(chain: DataFrame, receipts: DataFrame) -> dict[str, str]:
    """For each range of block numbers, a mark that changes with its blocks and their receipts."""
    blocks = chain.select(_range("number"), F.xxhash64("hash").alias("mark"))
    keyed = receipts.select(F.col("block_hash").alias("hash"), F.xxhash64(*receipts.columns).alias("mark"))
    marks = blocks.union(chain.select("hash", _range("number")).join(keyed, "hash").select("block_range", "mark"))
    found = marks.groupBy("block_range").agg(F.concat_ws("-", F.count("mark"), F.bit_xor("mark"), F.sum(F.shiftright("mark", 24))))
    return dict(map(tuple, found.collect()))


def load_blocks(spark: SparkSession, blocks: DataFrame, receipts: DataFrame, root: str) -> int:
    """Bring the table under ``root`` up to date with all blocks and receipts known; returns its version."""
    chain = stored(main_chain(blocks), "main-chain")
    contents, versions = _contents(chain, receipts), Versions(spark, root)
    while True:
        number, version = versions.newest()
        known = version["ranges"] if version else {}
        changed = [r for r, mark in contents.items() if r not in known or known[r]["mark"] != mark]
        if not changed and contents.keys() == known.keys():
            return number
        wanted = chain.where(_range("number").isin(changed)).select("hash")
        rows = block_transactions(blocks.dropDuplicates(["hash"]).join(wanted, "hash", "left_semi"), receipts)
        folder = f"data/{uuid.uuid4().hex}"
        rows.withColumn("block_range", _range("block_number")).hint("rebalance", "block_range").write.partitionBy(
            "block_range"
        ).parquet(f"{root.rstrip('/')}/{folder}")
        filled = {row[0] for row in rows.select(_range("block_number")).distinct().collect()}
        written = {r: {"mark": contents[r], "folder": f"{folder}/block_range={r}" if r in filled else None} for r in changed}
        ranges = {r: written.get(r) or known[r] for r in contents}
        if versions.add(number + 1, {"ranges": ranges}):
            return number + 1


def _read_ranges(spark: SparkSession, root: str, ranges: list[dict]) -> DataFrame:
    paths = [f"{root.rstrip('/')}/{r['folder']}" for r in ranges if r["folder"]]
    reader = spark.read.schema(TRANSACTION_SCHEMA)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], TRANSACTION_SCHEMA)


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the table."""
    version = Versions(spark, root).newest()[1]
    return _read_ranges(spark, root, list(version["ranges"].values()) if version else [])


def newest_created(spark: SparkSession, root: str, n: int = 100, head: int | None = None) -> DataFrame:
    """The first ``n`` contract creations from block ``head`` backwards, the newest block unless given.

    Within a block they come in its order. Ranges are read from the head down, twice
    as many each time, until they hold ``n`` creations; older ones are not read.
    """
    version = Versions(spark, root).newest()[1]
    ranges = {int(r): part for r, part in (version["ranges"] if version else {}).items()}
    numbers = sorted((r for r in ranges if head is None or r <= head // BLOCKS_IN_RANGE), reverse=True)
    at_most = F.lit(True) if head is None else F.col("block_number") <= head
    taken, found = 0, 0
    while taken < len(numbers) and found < n:
        step = numbers[taken : 2 * taken + 1]
        found += _read_ranges(spark, root, [ranges[r] for r in step]).where(is_creation() & at_most).count()
        taken += len(step)
    rows = _read_ranges(spark, root, [ranges[r] for r in numbers[:taken]]).where(is_creation() & at_most)
    return rows.orderBy(F.desc("block_number"), "transaction_index").limit(n)


def load_node_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Load ``blocks`` and ``receipts`` into a new transaction table and return its rows."""
    root = run_dir(spark, "load_node_blocks")
    load_blocks(spark, read_table(spark, tables, "blocks"), read_table(spark, tables, "receipts"), root)
    return read_transactions(spark, root)
