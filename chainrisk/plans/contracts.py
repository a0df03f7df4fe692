"""Contract creations and contract histories.

A creation is a transaction with no recipient (NULL, not empty text) and input
other than ``0x``; its ``receipt_contract_address`` is the new contract.
Histories come from the explorer table (``explorer_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.functions.times import epoch_day
from chainrisk.operators.history import PAGE_SIZE, earliest_history as page_of
from chainrisk.operators.history import nest_history as nested
from chainrisk.operators.rows import distinct_rows
from chainrisk.operators.selection import contract_creations as creations_of
from chainrisk.sources.tables import read_table

DISCOVERY_CHAIN = "0x38"
NEWEST = 100
SKETCH_BITS = 14  # a relative deviation of 0.8%


def creations(spark: SparkSession, tables: str) -> DataFrame:
    return creations_of(read_table(spark, tables, "chain_transactions"))


def contract_creations(spark: SparkSession, tables: str) -> DataFrame:
    """Every creation across chains with its deployer and created address."""
    return creations(spark, tables).select(
        "chain_id",
        "hash",
        "block_number",
        "transaction_index",
        "block_timestamp",
        F.col("from_address").alias("deployer"),
        F.col("receipt_contract_address").alias("contract"),
        "input_length",
    )


def newest_creation_rows(
    spark: SparkSession, tables: str, n: int = NEWEST, chain: str = DISCOVERY_CHAIN
) -> DataFrame:
    """The first ``n`` creations of ``chain`` walking from the head: block descending, position ascending.

    Spark keeps each task's top ``n`` and merges them, so no full sort runs.
    The cut may fall inside a block; ties past the position are broken by hash.
    """
    chain_creations = creations(spark, tables).where(F.col("chain_id") == chain)
    return chain_creations.orderBy(
        F.desc("block_number"), F.asc("transaction_index"), F.asc("hash")
    ).limit(n)


def newest_creations(spark: SparkSession, tables: str, n: int = NEWEST) -> DataFrame:
    """The newest ``n`` creations on 0x38 ranked from 1 (newest)."""
    top = newest_creation_rows(spark, tables, n)
    w = Window.orderBy(F.desc("block_number"), F.asc("transaction_index"), F.asc("hash"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "block_number",
        "transaction_index",
        "hash",
        F.lower("receipt_contract_address").alias("contract"),
    )


def daily_contract_creations(spark: SparkSession, tables: str) -> DataFrame:
    """Creations per chain and UTC day, successful ones and distinct deployers."""
    return creations(spark, tables).groupBy("chain_id", epoch_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("creations"),
        F.count_if(F.col("receipt_status") == 1).alias("successful"),
        F.countDistinct("from_address").alias("distinct_deployers"),
    )


def deployer_contract_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Deployers with two or more creations on a chain, with distinct codes and block span."""
    per_deployer = creations(spark, tables).groupBy("chain_id", F.col("from_address").alias("deployer")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.countDistinct("code_sha256").alias("distinct_code"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.count_if(F.col("receipt_status") == 0).alias("failed"),
    )
    return per_deployer.where(F.col("contracts") >= 2)


def earliest_history(spark: SparkSession, tables: str, n: int = PAGE_SIZE) -> DataFrame:
    """The oldest ``n`` transactions and internal transactions of every contract."""
    return page_of(read_table(spark, tables, "explorer_history"), n)


def nest_history(spark: SparkSession, tables: str, n: int = PAGE_SIZE) -> DataFrame:
    """Ordered ``tx`` and ``itx`` arrays per contract, as carried by a contract message."""
    return nested(earliest_history(spark, tables, n))


def _counterparty_sides(history: DataFrame) -> DataFrame:
    """One row per side (from, to) of each history row, with the other party or NULL."""
    own = F.lower("address")
    sides = history.select(
        "*", F.posexplode(F.array(F.lower("from"), F.lower("to"))).alias("side", "party")
    )
    party = F.col("party")
    return sides.withColumn(
        "counterparty", F.when((party != "") & (party != own), party)
    )


def contract_history_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per contract: first and last time, normal and internal rows, hashes and counterparties."""
    history = distinct_rows(
        read_table(spark, tables, "explorer_history"),
        ["address", "kind", "timeStamp", "hash", "from", "to"],
    )
    sides = _counterparty_sides(history)
    first = F.col("side") == 0
    ts = F.col("timeStamp").try_cast("bigint")
    return sides.groupBy("address").agg(
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.count_if(first & (F.col("kind") == "tx")).alias("tx_rows"),
        F.count_if(first & (F.col("kind") == "itx")).alias("itx_rows"),
        F.countDistinct("hash").alias("distinct_hashes"),
        F.countDistinct("counterparty").alias("counterparties"),
    )


def approx_contract_counterparties(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct counterparties per contract, one pass with no extra shuffle.

    The sketch counts small groups exactly and grows with a group's distinct values.
    """
    sides = _counterparty_sides(read_table(spark, tables, "explorer_history"))
    return sides.groupBy("address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("counterparty", SKETCH_BITS)).alias("approx_counterparties")
    )


# -- DuckDB statements stating the exact results above (used by the tests) ------------------

_DAY_SQL = "DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)"
CREATIONS_SQL = "SELECT DISTINCT * FROM chain_transactions WHERE to_address IS NULL AND input <> '0x'"

CONTRACT_CREATIONS_SQL = f"""
SELECT chain_id, hash, block_number, transaction_index, block_timestamp, from_address AS deployer,
       receipt_contract_address AS contract, CAST(length(input) AS INTEGER) AS input_length
FROM ({CREATIONS_SQL})
"""

NEWEST_CREATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY block_number DESC, transaction_index, hash) AS INTEGER) AS rank,
       block_number, transaction_index, hash, lower(receipt_contract_address) AS contract
FROM ({CREATIONS_SQL}) WHERE chain_id = '0x38'
ORDER BY rank LIMIT 100
"""

DAILY_CONTRACT_CREATIONS_SQL = f"""
SELECT chain_id, {_DAY_SQL} AS day, count(*) AS creations,
       count(*) FILTER (WHERE receipt_status = 1) AS successful,
       count(DISTINCT from_address) AS distinct_deployers
FROM ({CREATIONS_SQL}) GROUP BY 1, 2
"""

DEPLOYER_CONTRACT_COUNTS_SQL = f"""
SELECT chain_id, from_address AS deployer, count(*) AS contracts, count(DISTINCT input) AS distinct_code,
       min(block_number) AS first_block, max(block_number) AS last_block,
       count(*) FILTER (WHERE receipt_status = 0) AS failed
FROM ({CREATIONS_SQL}) GROUP BY 1, 2 HAVING count(*) >= 2
"""

EARLIEST_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT address, kind, blockNumber, timeStamp, hash, "from", "to", value, input
           FROM explorer_history WHERE TRY_CAST(blockNumber AS BIGINT) BETWEEN 0 AND 99999999),
r AS (SELECT *, row_number() OVER (PARTITION BY address, kind ORDER BY TRY_CAST(blockNumber AS BIGINT),
             TRY_CAST(timeStamp AS BIGINT), hash, "from", "to", value, input) AS seq FROM h)
SELECT address, kind, CAST(seq AS INTEGER) AS seq, blockNumber, timeStamp, hash, "from", "to", value, input
FROM r WHERE seq <= 10000
"""

CONTRACT_HISTORY_SPANS_SQL = """
WITH h AS (SELECT DISTINCT * FROM explorer_history),
p AS (SELECT address, lower("from") AS x FROM h UNION ALL SELECT address, lower("to") FROM h),
c AS (SELECT address, count(DISTINCT x) FILTER (WHERE x <> '' AND x <> lower(address)) AS counterparties
      FROM p GROUP BY 1),
b AS (SELECT address, min(TRY_CAST(timeStamp AS BIGINT)) AS first_seen,
             max(TRY_CAST(timeStamp AS BIGINT)) AS last_seen,
             count(*) FILTER (WHERE kind = 'tx') AS tx_rows, count(*) FILTER (WHERE kind = 'itx') AS itx_rows,
             count(DISTINCT hash) AS distinct_hashes FROM h GROUP BY 1)
SELECT b.address, first_seen, last_seen, tx_rows, itx_rows, distinct_hashes, counterparties
FROM b JOIN c USING (address)
"""
