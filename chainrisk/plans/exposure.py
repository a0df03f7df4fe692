"""Who deploys, pays and holds: deployers and payers of risky contracts, balances and liquidations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.functions.addresses import canonical_address
from chainrisk.functions.amounts import part_sums, total_text
from chainrisk.functions.times import epoch_day
from chainrisk.operators.components import connected_components
from chainrisk.operators.funds import follow_money
from chainrisk.operators.rows import distinct_rows, spread_nulls
from chainrisk.operators.selection import IN_SCOPE_CHAINS, is_creation, on_chains
from chainrisk.plans.contracts import creations
from chainrisk.plans.results import newest_predictions, risky_addresses
from chainrisk.sources.tables import read_table

LARGEST_HOLDERS = 10


def deployer_risk_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per chain and deployer: contracts created, how many were scored, and how many are RISKY now."""
    created = creations(spark, tables).select(
        "chain_id", F.col("from_address").alias("deployer"), canonical_address("receipt_contract_address").alias("contract")
    )
    newest = newest_predictions(read_table(spark, tables, "prediction_log"))
    keyed = created.distinct().withColumn("address", spread_nulls(F.col("contract"), F.col("deployer")))
    scored = keyed.join(newest.withColumn("scored", F.lit(True)), "address", "left")
    return scored.groupBy("chain_id", "deployer").agg(
        F.count("contract").alias("contracts"),
        F.count("scored").alias("scored"),
        F.count_if(F.col("prediction") == "0").alias("risky"),
    )


def trace_risky_funds(spark: SparkSession, tables: str) -> DataFrame:
    """Everyone whom money of a risky contract's deployer may have reached, by payments one after the other.

    ``hops`` is the fewest payments in between, 0 for the deployers themselves, and
    ``first_block`` the earliest block in which any of the money could arrive.
    """
    txs = read_table(spark, tables, "chain_transactions")
    at = F.struct("block_number", "transaction_index").alias("at")
    risky = risky_addresses(read_table(spark, tables, "prediction_log"))
    created = txs.where(is_creation()).select(
        "chain_id", F.lower("from_address").alias("deployer"), F.lower("receipt_contract_address").alias("address"), at
    )
    starts = created.join(risky, "address", "left_semi").select("chain_id", F.col("deployer").alias("address"), "at")
    has_value = F.col("value").rlike(r"^[0-9]+\z") & F.col("value").rlike("[1-9]")
    paid = txs.where((F.col("receipt_status") == 1) & (F.col("to_address") != "") & has_value)
    payments = paid.select("chain_id", F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"), at)
    return follow_money(starts, payments).select("chain_id", "address", "hops", F.col("at.block_number").alias("first_block"))


def deployer_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Deployers of a chain that paid one another, directly or through other deployers.

    One row for each deployer with such a link: the ``ring`` it belongs to, named
    by its smallest address, and how many ``members`` that has.
    """
    txs = read_table(spark, tables, "chain_transactions")
    wallet = lambda address: F.struct("chain_id", F.lower(address).alias("address"))
    deployers = txs.where(is_creation()).select(wallet("from_address").alias("a"))
    paid = txs.where("receipt_status = 1 AND value RLIKE '[1-9]' AND to_address IS NOT NULL")
    links = paid.select(wallet("from_address").alias("a"), wallet("to_address").alias("b")).distinct()
    links = links.join(deployers, "a", "left_semi").join(deployers.withColumnRenamed("a", "b"), "b", "left_semi")
    rings = connected_components(links)
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return rings.join(sizes, "component").select(
        "node.chain_id", F.col("node.address").alias("deployer"), F.col("component.address").alias("ring"), "members"
    )


def risky_contract_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Wallets that sent successful transactions to contracts judged RISKY now, and the wei they paid."""
    txs = read_table(spark, tables, "chain_transactions").where("receipt_status = 1")
    sent = distinct_rows(
        txs.where(canonical_address("to_address").isNotNull()),
        ["chain_id", "from_address", canonical_address("to_address").alias("address"), "value", "block_timestamp", "hash"],
    )
    newest = newest_predictions(read_table(spark, tables, "prediction_log"))
    risky = sent.join(newest.where("prediction = '0'"), "address", "left_semi")
    totals = risky.groupBy("chain_id", "from_address").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("address").alias("contracts"),
        F.max("block_timestamp").alias("last_block_timestamp"),
        *part_sums(F.col("value"), "value"),
    )
    return totals.select(
        "chain_id", "from_address", "transactions", "contracts", total_text("value").alias("value"), "last_block_timestamp"
    )


def token_balances_from_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Every holder's income, spending and balance of every token, exact to the last digit."""
    transfers = read_table(spark, tables, "token_transfers")
    side = lambda holder, received, sent: F.struct(
        F.lower(holder).alias("holder"), received.alias("received"), sent.alias("sent")
    )
    value, nothing = F.col("value"), F.lit("0")
    sides = F.array(side("to_address", value, nothing), side("from_address", nothing, value))
    moved = transfers.select("chain_id", F.lower("contract_address").alias("contract_address"), F.explode(sides).alias("s"))
    totals = (
        moved.where("s.holder != ''")
        .groupBy("chain_id", "contract_address", F.col("s.holder").alias("holder"))
        .agg(*part_sums(F.col("s.received"), "received"), *part_sums(F.col("s.sent"), "sent"))
    )
    return totals.select(
        "chain_id", "contract_address", "holder",
        total_text("received").alias("received"), total_text("sent").alias("sent"), total_text("received", "sent").alias("balance"),
    )


def _newest_documents(wallets: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the newest document of each chain and lower-cased address."""
    newest = F.struct("lastUpdatedAt", "_id")
    return wallets.groupBy("chainId", F.lower("address").alias("holder")).agg(
        *(F.max_by(c, newest).alias(c) for c in columns), F.lit(True).alias("known")
    )


def token_holder_concentration(spark: SparkSession, tables: str, k: int = LARGEST_HOLDERS) -> DataFrame:
    """Per token: holders, their total balance, and the share of the ``k`` largest."""
    documents = _newest_documents(on_chains(read_table(spark, tables, "wallets"), IN_SCOPE_CHAINS), "tokens")
    balances = (
        documents.select("chainId", "holder", F.explode("tokens").alias("token", "balance"))
        .where((F.col("balance") > 0) & (F.col("balance") < float("inf")))
        .groupBy("chainId", "token", "holder")
        .agg(F.sum("balance").alias("balance"))
    )
    totals = balances.groupBy("chainId", "token").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("balance").alias("total_balance")
    )
    # Each task keeps its k largest before the shuffle.
    largest = Window.partitionBy("chainId", "token").orderBy(F.desc("balance"), "holder")
    top = balances.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= k)
    top = top.groupBy("chainId", "token").agg(F.sum("balance").alias("top_ten_balance"))
    share = F.when(F.col("holders") <= k, 1.0).otherwise(F.col("top_ten_balance") / F.col("total_balance"))
    return totals.join(top, ["chainId", "token"]).select("*", share.alias("top_ten_share"))


def lending_liquidation_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Per chain and day: liquidations, their amount, and the lifetime counters of the wallets concerned."""
    events = read_table(spark, tables, "lending_events").where("event_type = 'LIQUIDATE'").drop("_id").distinct()
    events = events.select("chain_id", epoch_day("block_timestamp").alias("day"), F.lower("user").alias("holder"), "amount")
    per_user = events.groupBy("chain_id", "day", "holder").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    documents = _newest_documents(read_table(spark, tables, "wallets"), "numberOfLiquidation", "totalValueOfLiquidation")
    joined = per_user.join(documents.withColumnRenamed("chainId", "chain_id"), ["chain_id", "holder"], "left")
    return joined.groupBy("chain_id", "day").agg(
        F.sum("n").alias("liquidations"),
        F.count("holder").alias("users"),
        F.sum("amount").alias("amount"),
        F.count("known").alias("known_wallets"),
        F.coalesce(F.sum("numberOfLiquidation"), F.lit(0)).alias("wallet_liquidations"),
        F.coalesce(F.sum("totalValueOfLiquidation"), F.lit(0.0)).alias("wallet_liquidated_usd"),
    )


# -- DuckDB statements stating the exact results above (used by the tests) ------------------

_ADDRESS = "CASE WHEN regexp_full_match({c}, '0[xX][0-9a-fA-F]{{40}}') THEN lower({c}) END"
_NEWEST_SQL = f"""
SELECT {_ADDRESS.format(c='address')} AS address, prediction FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY {_ADDRESS.format(c='address')} ORDER BY
  try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) DESC NULLS LAST, prediction NULLS LAST) = 1
"""

DEPLOYER_RISK_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT chain_id, from_address AS deployer, {_ADDRESS.format(c='receipt_contract_address')} AS contract
           FROM chain_transactions WHERE to_address IS NULL AND input <> '0x')
SELECT chain_id, deployer, count(contract) AS contracts, count(n.address) AS scored,
       count(*) FILTER (WHERE prediction = '0') AS risky
FROM c LEFT JOIN ({_NEWEST_SQL}) n ON contract = n.address GROUP BY ALL
"""

DEPLOYER_RINGS_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT chain_id, lower(from_address) AS a FROM chain_transactions
                     WHERE to_address IS NULL AND input <> '0x'),
e AS (SELECT DISTINCT t.chain_id, lower(from_address) AS a, lower(to_address) AS b FROM chain_transactions t
      WHERE receipt_status = 1 AND CAST(value AS DOUBLE) > 0 AND lower(from_address) <> lower(to_address)
        AND (t.chain_id, lower(from_address)) IN (SELECT (chain_id, a) FROM d)
        AND (t.chain_id, lower(to_address)) IN (SELECT (chain_id, a) FROM d)),
l AS (SELECT chain_id, a, b FROM e UNION SELECT chain_id, b, a FROM e),
r AS (SELECT chain_id, a, a AS b FROM l UNION SELECT r.chain_id, r.a, l.b FROM r JOIN l ON r.chain_id = l.chain_id AND r.b = l.a)
SELECT chain_id, a AS deployer, min(b) AS ring, count(*) AS members FROM r GROUP BY ALL
"""

TOKEN_HOLDER_CONCENTRATION_SQL = """
WITH d AS (SELECT chainId, lower(address) AS holder, tokens FROM wallets WHERE chainId IN ('0x1', '0x38', '0x89')
           QUALIFY row_number() OVER (PARTITION BY chainId, lower(address)
                                      ORDER BY lastUpdatedAt DESC NULLS LAST, _id DESC) = 1),
e AS (SELECT chainId, holder, unnest(map_entries(tokens)) AS e FROM d),
b AS (SELECT chainId, e.key AS token, holder, sum(e.value) AS balance FROM e
      WHERE e.value > 0 AND isfinite(e.value) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY chainId, token ORDER BY balance DESC, holder) AS place FROM b)
SELECT chainId, token, count(*) AS holders, sum(balance) AS total_balance,
       sum(balance) FILTER (WHERE place <= 10) AS top_ten_balance,
       CASE WHEN count(*) <= 10 THEN 1.0 ELSE sum(balance) FILTER (WHERE place <= 10) / sum(balance) END AS top_ten_share
FROM r GROUP BY ALL
"""

LENDING_LIQUIDATION_TIMELINE_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (_id) FROM lending_events WHERE event_type = 'LIQUIDATE'),
x AS (SELECT chain_id, CAST(to_timestamp(block_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, lower("user") AS holder, amount
      FROM e),
w AS (SELECT * FROM wallets QUALIFY row_number() OVER (PARTITION BY chainId, lower(address)
                                                       ORDER BY lastUpdatedAt DESC NULLS LAST, _id DESC) = 1),
s AS (SELECT chain_id, day, count(*) AS liquidations, count(DISTINCT holder) AS users, sum(amount) AS amount
      FROM x GROUP BY ALL),
u AS (SELECT chain_id, day, count(_id) AS known_wallets, coalesce(sum(numberOfLiquidation), 0) AS wallet_liquidations,
             coalesce(sum(totalValueOfLiquidation), 0) AS wallet_liquidated_usd
      FROM (SELECT DISTINCT chain_id, day, holder FROM x) LEFT JOIN w ON chain_id = chainId AND holder = lower(address)
      GROUP BY ALL)
SELECT * FROM s JOIN u USING (chain_id, day)
"""
