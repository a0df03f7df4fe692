"""Dashboards over chain transactions, wallets, lending events and token transfers.

Each function is one grouped aggregation.  Spark aggregates partially inside
each task before the shuffle, so a hot sender, pool or token does not pile up
in one task; exact distinct counts shuffle only distinct (group, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.functions.maps import is_day_start_key, latest_digit_key, value_total
from chainrisk.functions.times import epoch_day
from chainrisk.operators.selection import (
    IN_SCOPE_CHAINS,
    SINCE,
    on_chains,
    select_active_wallets,
    sent_by,
    successful_since,
    transfers_of,
)
from chainrisk.operators.rows import distinct_rows
from chainrisk.plans.extraction import active_wallet_addresses
from chainrisk.sources.tables import read_table

TOP_SENDERS = 10
# Relative standard deviation of the approximate distinct counts: 1% keeps
# every group well inside a 5% error bound.
APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10000


def _distinct_transactions(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    """Transactions with exact repeated rows once, keeping only the ``keep`` columns."""
    return distinct_rows(read_table(spark, tables, "chain_transactions"), keep)


def chain_daily_transaction_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per chain and UTC day: volume, outcomes, senders, gas used and mean gas price."""
    txs = _distinct_transactions(
        spark, tables, "chain_id", "block_timestamp", "receipt_status", "from_address",
        "receipt_gas_used", "gas_price",
    )
    status = F.col("receipt_status")
    return txs.groupBy("chain_id", epoch_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(status == 1).alias("succeeded"),
        F.count_if(status == 0).alias("failed"),
        F.count_if(status.isNull()).alias("unknown"),
        F.countDistinct("from_address").alias("senders"),
        F.sum(F.col("receipt_gas_used").cast("decimal(38,0)")).cast("decimal(38,0)").alias("gas_used"),
        F.avg("gas_price").alias("avg_gas_price"),
    )


def top_senders_per_chain(spark: SparkSession, tables: str, k: int = TOP_SENDERS) -> DataFrame:
    """The ``k`` busiest senders of each chain with their share of its transactions.

    Spark keeps only the top ``k`` of each task's senders before the per-chain
    shuffle, so that shuffle is ``k`` rows per task and chain.
    """
    txs = _distinct_transactions(spark, tables, "chain_id", "from_address")
    per_sender = txs.groupBy("chain_id", "from_address").agg(F.count(F.lit(1)).alias("transactions"))
    w = Window.partitionBy("chain_id").orderBy(F.desc("transactions"), F.asc("from_address"))
    top = per_sender.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # Totals come from the per-sender counts, so the de-duplicating shuffle is reused.
    totals = per_sender.groupBy("chain_id").agg(F.sum("transactions").alias("chain_total"))
    return top.join(totals, "chain_id").select(
        "chain_id",
        F.col("rank").cast("int"),
        "from_address",
        "transactions",
        (F.col("transactions") / F.col("chain_total")).alias("share"),
    )


def approx_daily_active_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct senders per chain and UTC day (HyperLogLog++, no extra shuffle)."""
    txs = read_table(spark, tables, "chain_transactions")
    return txs.groupBy("chain_id", epoch_day("block_timestamp").alias("day")).agg(
        F.approx_count_distinct("from_address", APPROX_RSD).alias("approx_senders")
    )


def gas_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of gas price per chain and UTC day."""
    txs = _distinct_transactions(spark, tables, "chain_id", "block_timestamp", "gas_price")
    q = F.percentile_approx("gas_price", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = txs.groupBy("chain_id", epoch_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return agg.select("chain_id", "day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def _recent_transactions(spark: SparkSession, tables: str, since: int = SINCE) -> DataFrame:
    """Distinct in-scope successful recent transactions.

    Keeps the columns the wallet dashboards use, with ``is_call`` for input
    longer than ``0x``.  The dashboards add up each sender's transactions before
    they look whether it is an active wallet, so a busy sender is one row by then.
    """
    txs = on_chains(read_table(spark, tables, "chain_transactions"), IN_SCOPE_CHAINS, "chain_id")
    return distinct_rows(
        successful_since(txs, since),
        ["chain_id", "from_address", "block_timestamp", "gas_price", "receipt_gas_used",
         (F.length("input") > 2).alias("is_call")],
    )


def wallet_fee_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Fees in wei paid by each active wallet on each in-scope chain, as exact integers."""
    fee = F.col("receipt_gas_used").cast("decimal(20,0)") * F.col("gas_price").cast("decimal(20,0)")
    per_sender = _recent_transactions(spark, tables).groupBy("from_address", "chain_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(fee).cast("decimal(38,0)").alias("fee"),
        F.max("block_timestamp").alias("last_block_timestamp"),
    )
    return sent_by(per_sender, active_wallet_addresses(spark, tables))


def active_wallet_daily_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Daily volume of the active wallets' transactions per chain, and how many were calls."""
    day = epoch_day("block_timestamp").alias("day")
    per_sender = _recent_transactions(spark, tables).groupBy("chain_id", "from_address", day).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("is_call").alias("contract_calls")
    )
    return sent_by(per_sender, active_wallet_addresses(spark, tables)).groupBy("chain_id", "day").agg(
        F.sum("transactions").alias("transactions"),
        F.countDistinct("from_address").alias("senders"),
        F.sum("contract_calls").alias("contract_calls"),
    )


def lending_volume_by_reserve(spark: SparkSession, tables: str, since: int = SINCE) -> DataFrame:
    """Recent lending events, users and amounts per chain, reserve and event type.

    An event ingested twice (equal in every column but ``_id``) counts once.
    """
    events = read_table(spark, tables, "lending_events")
    recent = events.where(F.col("block_timestamp") >= since).drop("_id").distinct()
    return recent.groupBy("chain_id", "reserve", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user").alias("users"),
        F.sum("amount").alias("amount"),
        F.max("amount").alias("max_amount"),
    )


def liquidated_wallets(spark: SparkSession, tables: str) -> DataFrame:
    """Per in-scope chain: liquidated documents, wallets, liquidations and USD liquidated."""
    wallets = on_chains(read_table(spark, tables, "wallets"))
    hit = wallets.where(F.col("numberOfLiquidation") > 0)
    return hit.groupBy("chainId").agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct(F.lower("address")).alias("wallets"),
        F.sum("numberOfLiquidation").alias("liquidations"),
        F.sum("totalValueOfLiquidation").alias("liquidated_usd"),
    )


def token_transfer_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per chain, token contract and UTC day: transfers, senders, receivers, zero-value ones."""
    transfers = read_table(spark, tables, "token_transfers")
    return transfers.groupBy("chain_id", "contract_address", epoch_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.countDistinct("from_address").alias("senders"),
        F.countDistinct("to_address").alias("receivers"),
        F.count_if(F.col("value") == "0").alias("zero_value"),
    )


def contract_transfer_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Transfer counts, addresses touched and first/last time for every known in-scope contract."""
    contracts = on_chains(read_table(spark, tables, "smart_contracts"))
    keys = contracts.select("address").where(F.col("address").isNotNull())
    sides = read_table(spark, tables, "token_transfers").select(
        "contract_address",
        "chain_id",
        "block_timestamp",
        F.posexplode(F.array("from_address", "to_address")).alias("side", "touched"),
    )
    per_contract = sides.groupBy("contract_address", "chain_id").agg(
        F.count_if(F.col("side") == 0).alias("transfers"),
        F.countDistinct("touched").alias("addresses_touched"),
        F.min("block_timestamp").alias("first_block_timestamp"),
        F.max("block_timestamp").alias("last_block_timestamp"),
    )
    return transfers_of(per_contract, keys)  # by now a busy token is one row


def wallet_daily_activity_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per in-scope chain and UTC day: documents reporting activity and their transaction total."""
    wallets = on_chains(read_table(spark, tables, "wallets")).select(
        "_id", "chainId", F.explode("dailyAllTransactions").alias("k", "v")
    )
    days = wallets.where(is_day_start_key(F.col("k")) & F.col("v").isNotNull())
    return days.groupBy("chainId", epoch_day(F.col("k").cast("bigint")).alias("day")).agg(
        F.countDistinct("_id").alias("wallets"), F.sum("v").alias("transactions")
    )


def multichain_chain_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per chain key of the dapp map: documents, wallets and dapp interactions recorded."""
    wallets = read_table(spark, tables, "multichain_wallets").select(
        "address", F.explode("frequencyOfDappTransactionsInEachChain").alias("chain", "dapps")
    )
    interactions = value_total(F.coalesce(F.col("dapps"), F.create_map().cast("map<string,bigint>")))
    return wallets.groupBy("chain").agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("address").alias("wallets"),
        F.coalesce(F.sum(interactions), F.lit(0)).cast("long").alias("dapp_interactions"),
    )


def multichain_daily_activity_by_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Per chain and UTC day, the transaction counts multichain documents report."""
    outer = read_table(spark, tables, "multichain_wallets").select(
        "_id", "address", F.explode("dailyNumberOfTransactionsInEachChain").alias("chain", "days")
    )
    inner = outer.select("_id", "address", "chain", F.explode("days").alias("k", "v"))
    days = inner.where(is_day_start_key(F.col("k")) & F.col("v").isNotNull())
    return days.groupBy("chain", epoch_day(F.col("k").cast("bigint")).alias("day")).agg(
        F.countDistinct("_id").alias("documents"),
        F.countDistinct("address").alias("wallets"),
        F.sum("v").alias("transactions"),
    )


def cross_chain_active_wallets(spark: SparkSession, tables: str, since: int = SINCE) -> DataFrame:
    """Active wallets (by lower-cased address) selected on two or more in-scope chains."""
    selected = select_active_wallets(read_table(spark, tables, "wallets"), since=since)
    per_address = selected.groupBy(F.lower("address").alias("address")).agg(
        F.sort_array(F.collect_set("chainId")).alias("chains"),
        F.max(latest_digit_key("dailyAllTransactions")).alias("latest"),
    )
    return per_address.where(F.size("chains") >= 2).select(
        "address", "chains", F.col("latest")["text"].try_cast("bigint").alias("last_active")
    )


def wallet_token_holdings(spark: SparkSession, tables: str) -> DataFrame:
    """Per in-scope chain and token: documents listing it, holders and total balance."""
    holdings = on_chains(read_table(spark, tables, "wallets")).select(
        "_id", "chainId", "address", F.explode("tokens").alias("token", "balance")
    )
    holder = F.when(F.col("balance") > 0, F.lower("address"))
    # A document may list a token twice; it still counts once in ``documents``.
    return holdings.groupBy("chainId", "token").agg(
        F.countDistinct("_id").alias("documents"),
        F.countDistinct(holder).alias("holders"),
        F.sum("balance").alias("total_balance"),
    )


# -- DuckDB statements stating the exact results above (used by the tests) ------------------

_DAY = "DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER)"
IN_SCOPE_SQL = "('0x1', '0x38', '0x89')"
ACTIVE_WALLET_ROWS_SQL = f"""
SELECT * FROM wallets
WHERE dailyAllTransactions IS NOT NULL AND balanceChangeLogs IS NOT NULL
  AND chainId IN {IN_SCOPE_SQL}
  AND list_max(list_transform(
        list_filter(map_keys(dailyAllTransactions), lambda k: regexp_full_match(k, '[0-9]+')),
        lambda k: CAST(k AS HUGEINT))) >= 1696896000
"""
ACTIVE_WALLET_TRANSACTIONS_SQL = f"""
SELECT DISTINCT * FROM chain_transactions
WHERE chain_id IN {IN_SCOPE_SQL} AND receipt_status = 1 AND block_timestamp >= 1696896000
  AND from_address IN (SELECT address FROM ({ACTIVE_WALLET_ROWS_SQL}))
"""

CHAIN_DAILY_TRANSACTION_STATS_SQL = f"""
SELECT chain_id, {_DAY.format(c='block_timestamp')} AS day, count(*) AS transactions,
       count(*) FILTER (WHERE receipt_status = 1) AS succeeded,
       count(*) FILTER (WHERE receipt_status = 0) AS failed,
       count(*) FILTER (WHERE receipt_status IS NULL) AS unknown,
       count(DISTINCT from_address) AS senders,
       CAST(sum(CAST(receipt_gas_used AS HUGEINT)) AS DECIMAL(38,0)) AS gas_used,
       avg(gas_price) AS avg_gas_price
FROM (SELECT DISTINCT * FROM chain_transactions) GROUP BY 1, 2
"""

TOP_SENDERS_PER_CHAIN_SQL = """
WITH t AS (SELECT DISTINCT * FROM chain_transactions),
s AS (SELECT chain_id, from_address, count(*) AS transactions FROM t GROUP BY 1, 2),
tot AS (SELECT chain_id, count(*) AS n FROM t GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY chain_id ORDER BY transactions DESC, from_address) AS rank
      FROM s)
SELECT r.chain_id, CAST(rank AS INTEGER) AS rank, from_address, transactions, transactions / n AS share
FROM r JOIN tot USING (chain_id) WHERE rank <= 10
"""

WALLET_FEE_SPEND_SQL = f"""
SELECT from_address, chain_id, count(*) AS transactions,
       CAST(sum(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS DECIMAL(38,0)) AS fee,
       max(block_timestamp) AS last_block_timestamp
FROM ({ACTIVE_WALLET_TRANSACTIONS_SQL}) GROUP BY 1, 2
"""

ACTIVE_WALLET_DAILY_TRANSACTIONS_SQL = f"""
SELECT chain_id, {_DAY.format(c='block_timestamp')} AS day, count(*) AS transactions,
       count(DISTINCT from_address) AS senders, count(*) FILTER (WHERE length(input) > 2) AS contract_calls
FROM ({ACTIVE_WALLET_TRANSACTIONS_SQL}) GROUP BY 1, 2
"""

LENDING_VOLUME_BY_RESERVE_SQL = """
SELECT chain_id, reserve, event_type, count(*) AS events, count(DISTINCT "user") AS users,
       sum(amount) AS amount, max(amount) AS max_amount
FROM (SELECT DISTINCT chain_id, type, event_type, amount, block_timestamp, transaction_hash,
             contract_address, on_behalf_of, "user", wallet, reserve
      FROM lending_events WHERE block_timestamp >= 1696896000)
GROUP BY 1, 2, 3
"""

LIQUIDATED_WALLETS_SQL = f"""
SELECT chainId, count(*) AS documents, count(DISTINCT lower(address)) AS wallets,
       sum(numberOfLiquidation) AS liquidations, sum(totalValueOfLiquidation) AS liquidated_usd
FROM wallets WHERE chainId IN {IN_SCOPE_SQL} AND numberOfLiquidation > 0 GROUP BY 1
"""

TOKEN_TRANSFER_DAILY_COUNTS_SQL = f"""
SELECT chain_id, contract_address, {_DAY.format(c='block_timestamp')} AS day, count(*) AS transfers,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
       count(*) FILTER (WHERE value = '0') AS zero_value
FROM token_transfers GROUP BY 1, 2, 3
"""

CONTRACT_TRANSFER_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM token_transfers WHERE contract_address IN
             (SELECT address FROM smart_contracts WHERE chainId IN {IN_SCOPE_SQL})),
a AS (SELECT contract_address, chain_id, from_address AS x FROM t
      UNION ALL SELECT contract_address, chain_id, to_address FROM t),
c AS (SELECT contract_address, chain_id, count(DISTINCT x) AS addresses_touched FROM a GROUP BY 1, 2),
b AS (SELECT contract_address, chain_id, count(*) AS transfers, min(block_timestamp) AS first_block_timestamp,
             max(block_timestamp) AS last_block_timestamp FROM t GROUP BY 1, 2)
SELECT b.contract_address, b.chain_id, transfers, addresses_touched, first_block_timestamp,
       last_block_timestamp
FROM b JOIN c USING (contract_address, chain_id)
"""

WALLET_DAILY_ACTIVITY_TOTALS_SQL = f"""
WITH e AS (SELECT _id, chainId, unnest(map_keys(dailyAllTransactions)) AS k,
                  unnest(map_values(dailyAllTransactions)) AS v
           FROM wallets WHERE chainId IN {IN_SCOPE_SQL})
SELECT chainId, {_DAY.format(c='TRY_CAST(k AS BIGINT)')} AS day, count(DISTINCT _id) AS wallets,
       sum(v) AS transactions
FROM e WHERE regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS BIGINT) % 86400 = 0 AND v IS NOT NULL
GROUP BY 1, 2
"""

MULTICHAIN_CHAIN_COVERAGE_SQL = """
WITH e AS (SELECT address, unnest(map_keys(f)) AS chain, unnest(map_values(f)) AS dapps
           FROM (SELECT address, frequencyOfDappTransactionsInEachChain AS f FROM multichain_wallets))
SELECT chain, count(*) AS documents, count(DISTINCT address) AS wallets,
       CAST(coalesce(sum(coalesce(list_sum(map_values(dapps)), 0)), 0) AS BIGINT) AS dapp_interactions
FROM e GROUP BY 1
"""

MULTICHAIN_DAILY_ACTIVITY_BY_CHAIN_SQL = f"""
WITH o AS (SELECT _id, address, unnest(map_keys(m)) AS chain, unnest(map_values(m)) AS days
           FROM (SELECT _id, address, dailyNumberOfTransactionsInEachChain AS m FROM multichain_wallets)),
i AS (SELECT _id, address, chain, unnest(map_keys(days)) AS k, unnest(map_values(days)) AS v FROM o)
SELECT chain, {_DAY.format(c='TRY_CAST(k AS BIGINT)')} AS day, count(DISTINCT _id) AS documents,
       count(DISTINCT address) AS wallets, sum(v) AS transactions
FROM i WHERE regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS BIGINT) % 86400 = 0 AND v IS NOT NULL
GROUP BY 1, 2
"""

CROSS_CHAIN_ACTIVE_WALLETS_SQL = f"""
WITH s AS (SELECT lower(address) AS address, chainId,
                  list_max(list_transform(list_filter(map_keys(dailyAllTransactions),
                           lambda k: regexp_full_match(k, '[0-9]+')), lambda k: CAST(k AS HUGEINT))) AS last
           FROM ({ACTIVE_WALLET_ROWS_SQL}))
SELECT address, list_sort(list_distinct(list(chainId))) AS chains, CAST(max(last) AS BIGINT) AS last_active
FROM s GROUP BY 1 HAVING count(DISTINCT chainId) >= 2
"""

WALLET_TOKEN_HOLDINGS_SQL = f"""
WITH e AS (SELECT _id, chainId, address, unnest(map_keys(tokens)) AS token,
                  unnest(map_values(tokens)) AS balance
           FROM wallets WHERE chainId IN {IN_SCOPE_SQL})
SELECT chainId, token, count(DISTINCT _id) AS documents,
       count(DISTINCT CASE WHEN balance > 0 THEN lower(address) END) AS holders,
       sum(balance) AS total_balance
FROM e GROUP BY 1, 2
"""
