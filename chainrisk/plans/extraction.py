"""Batch extraction of wallets, contracts, transactions, lending events and tokens.

Three stages feed each other through saved address sets:

1. wallets and contracts are selected and written as JSON lines, and their
   distinct addresses are saved (:func:`run_extract_wallets`,
   :func:`run_extract_contracts`);
2. transactions sent by the saved wallets, recent lending events and the token
   registry are written one output per chain (:func:`run_extract_chain_activity`);
3. token transfers of the saved contracts are written as CSV per chain
   (:func:`run_extract_contract_transfers`).

The ``extract_*`` functions return the same rows as DataFrames; they derive the
address sets from the tables directly instead of reading saved ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators.selection import (
    CONTRACT_COLUMNS,
    IN_SCOPE_CHAINS,
    LENDING_COLUMNS,
    MULTICHAIN_COLUMNS,
    SINCE,
    TOKEN_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSFER_COLUMNS,
    WALLET_COLUMNS,
    distinct_addresses,
    lending_since,
    on_chains,
    project_entity,
    select_active_wallets,
    select_multichain_wallets,
    sent_by,
    successful_since,
    transfers_of,
)
from chainrisk.session import run_dir
from chainrisk.sinks.files import write_address_set, write_csv, write_jsonl
from chainrisk.sources.documents import read_address_set
from chainrisk.sources.tables import read_table


def union_chains(frames: Mapping[str, DataFrame], column: str = "chain_id") -> DataFrame:
    """Stack per-chain sources into one DataFrame tagged with their chain id; duplicates kept."""
    tagged = [df.withColumn(column, F.lit(chain)) for chain, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


# -- stage 1: wallets and contracts ---------------------------------------------------------


def extract_active_wallets(
    spark: SparkSession, tables: str, chains: Sequence[str] = IN_SCOPE_CHAINS, since: int = SINCE
) -> DataFrame:
    """Recently active wallet documents of the in-scope chains, re-imports included."""
    wallets = read_table(spark, tables, "wallets")
    return project_entity(select_active_wallets(wallets, chains, since), WALLET_COLUMNS)


def active_wallet_addresses(
    spark: SparkSession, tables: str, chains: Sequence[str] = IN_SCOPE_CHAINS, since: int = SINCE
) -> DataFrame:
    """Stored addresses of the active wallets (case kept); one may come more than once."""
    return extract_active_wallets(spark, tables, chains, since).select("address").where(F.col("address").isNotNull())


def extract_multichain_wallets(
    spark: SparkSession, tables: str, chains: Sequence[str] = IN_SCOPE_CHAINS
) -> DataFrame:
    """Multichain documents with non-zero activity that touch an in-scope chain."""
    wallets = read_table(spark, tables, "multichain_wallets")
    return project_entity(select_multichain_wallets(wallets, chains), MULTICHAIN_COLUMNS)


def extract_chain_contracts(
    spark: SparkSession, tables: str, chains: Sequence[str] = IN_SCOPE_CHAINS
) -> DataFrame:
    """Smart-contract documents of the in-scope chains, all columns."""
    contracts = read_table(spark, tables, "smart_contracts")
    return project_entity(on_chains(contracts, chains), CONTRACT_COLUMNS)


def run_extract_wallets(spark: SparkSession, tables: str, out: str, since: int = SINCE) -> dict[str, str]:
    """Write active wallets as JSON lines and save their address set."""
    wallets = extract_active_wallets(spark, tables, since=since)
    paths = {"wallets": f"{out}/wallets", "wallet_addresses": f"{out}/wallet_addresses"}
    write_jsonl(wallets, paths["wallets"])
    write_address_set(distinct_addresses(spark.read.json(paths["wallets"], schema=wallets.schema)),
                      paths["wallet_addresses"])
    return paths


def run_extract_multichain_wallets(spark: SparkSession, tables: str, out: str) -> str:
    path = f"{out}/multichain_wallets"
    write_jsonl(extract_multichain_wallets(spark, tables), path)
    return path


def run_extract_contracts(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Write in-scope contracts as JSON lines and save their address set."""
    contracts = extract_chain_contracts(spark, tables)
    paths = {"contracts": f"{out}/smart_contracts", "contract_addresses": f"{out}/contract_addresses"}
    write_jsonl(contracts, paths["contracts"])
    write_address_set(distinct_addresses(spark.read.json(paths["contracts"], schema=contracts.schema)),
                      paths["contract_addresses"])
    return paths


# -- stage 2: chain activity ----------------------------------------------------------------


def wallet_transactions(
    txs: DataFrame, wallet_keys: DataFrame, chains: Sequence[str] = IN_SCOPE_CHAINS, since: int = SINCE
) -> DataFrame:
    """Recent successful in-scope transactions sent by a key wallet; repeated rows stay repeated."""
    recent = successful_since(on_chains(txs, chains, "chain_id"), since)
    return project_entity(sent_by(recent, wallet_keys), TRANSACTION_COLUMNS)


def extract_wallet_transactions(spark: SparkSession, tables: str, since: int = SINCE) -> DataFrame:
    """Recent successful transactions sent by the active wallets, on any in-scope chain."""
    txs = read_table(spark, tables, "chain_transactions")
    return wallet_transactions(txs, active_wallet_addresses(spark, tables, since=since), since=since)


def extract_lending_events(
    spark: SparkSession, tables: str, chains: Sequence[str] = IN_SCOPE_CHAINS, since: int = SINCE
) -> DataFrame:
    """Recent lending events of the in-scope chains, for every wallet."""
    events = read_table(spark, tables, "lending_events")
    return project_entity(lending_since(on_chains(events, chains, "chain_id"), since), LENDING_COLUMNS)


def export_chain_tokens(
    spark: SparkSession, tables: str, chains: Sequence[str] = IN_SCOPE_CHAINS
) -> DataFrame:
    """The token registry rows of the in-scope chains, unchanged."""
    tokens = read_table(spark, tables, "tokens")
    return project_entity(on_chains(tokens, chains, "chain_id"), TOKEN_COLUMNS)


def run_extract_chain_activity(
    spark: SparkSession, tables: str, wallet_set: str, out: str, since: int = SINCE
) -> dict[str, str]:
    """Write wallet transactions, lending events and tokens as JSON lines, one folder per chain.

    The wallet keys come from the address set saved by :func:`run_extract_wallets`.
    """
    keys = read_address_set(spark, wallet_set)
    txs = wallet_transactions(read_table(spark, tables, "chain_transactions"), keys, since=since)
    paths = {
        "transactions": f"{out}/transactions",
        "lending_events": f"{out}/lending_events",
        "tokens": f"{out}/tokens",
    }
    write_jsonl(txs, paths["transactions"], partition_by="chain_id")
    write_jsonl(extract_lending_events(spark, tables, since=since), paths["lending_events"], "chain_id")
    write_jsonl(export_chain_tokens(spark, tables), paths["tokens"], partition_by="chain_id")
    return paths


# -- stage 3: contract transfers ------------------------------------------------------------


def contract_transfers(
    transfers: DataFrame, contract_keys: DataFrame, chains: Sequence[str] = IN_SCOPE_CHAINS
) -> DataFrame:
    """In-scope transfers of tokens whose contract is a key address; no time cutoff."""
    return project_entity(transfers_of(on_chains(transfers, chains, "chain_id"), contract_keys), TRANSFER_COLUMNS)


def extract_contract_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Token transfers of every known in-scope contract."""
    keys = extract_chain_contracts(spark, tables).select("address")
    return contract_transfers(read_table(spark, tables, "token_transfers"), keys)


def run_extract_contract_transfers(spark: SparkSession, tables: str, contract_set: str, out: str) -> str:
    """Write the transfers of the saved contract set as CSV with a header, one folder per chain."""
    keys = read_address_set(spark, contract_set)
    path = f"{out}/token_transfers"
    write_csv(contract_transfers(read_table(spark, tables, "token_transfers"), keys), path, "chain_id")
    return path


# -- all stages -----------------------------------------------------------------------------


def run_full_extraction(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Run the three stages in order, each reading the address sets that earlier ones saved."""
    paths = run_extract_wallets(spark, tables, out)
    paths["multichain_wallets"] = run_extract_multichain_wallets(spark, tables, out)
    contracts = run_extract_contracts(spark, tables, out)
    paths |= {"smart_contracts": contracts["contracts"], "contract_addresses": contracts["contract_addresses"]}
    paths |= run_extract_chain_activity(spark, tables, paths["wallet_addresses"], out)
    paths["token_transfers"] = run_extract_contract_transfers(spark, tables, paths["contract_addresses"], out)
    return paths


def full_batch_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Write the whole extraction to a new run folder and count what each output holds per chain.

    Outputs that span chains have one row with the chain ``all``.
    """
    paths = run_full_extraction(spark, tables, run_dir(spark, "extraction"))
    by_chain = {
        name: spark.read.schema(f"{column} string").json(paths[name]).select(F.col(column).alias("chain"))
        for name, column in (
            ("wallets", "chainId"), ("smart_contracts", "chainId"),
            ("transactions", "chain_id"), ("lending_events", "chain_id"), ("tokens", "chain_id"),
        )
    }
    transfers = spark.read.schema("transfer_id string, chain_id string").csv(paths["token_transfers"], header=True)
    by_chain["token_transfers"] = transfers.select(F.col("chain_id").alias("chain"))
    whole = {
        "multichain_wallets": spark.read.schema("_id string").json(paths["multichain_wallets"]),
        "wallet_addresses": read_address_set(spark, paths["wallet_addresses"]),
        "contract_addresses": read_address_set(spark, paths["contract_addresses"]),
    }
    counts = []
    for name, rows in by_chain.items():
        per_chain = rows.agg(*(F.count_if(F.col("chain") == c).alias(c) for c in IN_SCOPE_CHAINS))
        counts.append(per_chain.unpivot([], list(IN_SCOPE_CHAINS), "chain", "rows").select(F.lit(name).alias("output"), "chain", "rows"))
    for name, rows in whole.items():
        counts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), F.lit("all").alias("chain"), "rows"))
    return reduce(DataFrame.unionByName, counts)


# -- DuckDB statements stating the exact results above (used by the tests) ------------------

_IN_SCOPE_SQL = "('0x1', '0x38', '0x89')"
_ACTIVE_WALLETS_WHERE_SQL = f"""
dailyAllTransactions IS NOT NULL AND balanceChangeLogs IS NOT NULL AND chainId IN {_IN_SCOPE_SQL}
AND list_max(list_transform(
      list_filter(map_keys(dailyAllTransactions), lambda k: regexp_full_match(k, '[0-9]+')),
      lambda k: CAST(k AS HUGEINT))) >= 1696896000
"""

EXTRACT_ACTIVE_WALLETS_SQL = f"""
SELECT _id, address, chainId, balanceInUSD, borrowInUSD, depositInUSD, numberOfLiquidation,
       totalValueOfLiquidation, dailyAllTransactions, dailyNumberOfTransactions, dailyTransactionAmounts,
       balanceChangeLogs, tokens, depositTokens, borrow_tokens, frequencyOfDappTransactions
FROM wallets WHERE {_ACTIVE_WALLETS_WHERE_SQL}
"""

EXTRACT_MULTICHAIN_WALLETS_SQL = f"""
SELECT _id, address, balanceInUSD, depositInUSD, borrowInUSD, numberOfLiquidation, totalValueOfLiquidation,
       dailyNumberOfTransactions, dailyNumberOfTransactionsInEachChain, dailyTransactionAmountsInEachChain,
       frequencyOfDappTransactionsInEachChain, balanceChangeLogs, borrowTokens
FROM multichain_wallets
WHERE balanceChangeLogs IS NOT NULL AND dailyNumberOfTransactions IS NOT NULL
  AND frequencyOfDappTransactionsInEachChain IS NOT NULL
  AND coalesce(list_sum(list_transform(map_values(dailyNumberOfTransactions), lambda v: coalesce(v, 0))), 0) <> 0
  AND len(list_filter(map_keys(frequencyOfDappTransactionsInEachChain),
                      lambda k: k IN {_IN_SCOPE_SQL})) > 0
"""

EXTRACT_CHAIN_CONTRACTS_SQL = f"SELECT * FROM smart_contracts WHERE chainId IN {_IN_SCOPE_SQL}"

EXTRACT_CONTRACT_TRANSFERS_SQL = f"""
SELECT transfer_id, chain_id, contract_address, from_address, to_address, value, transaction_hash, log_index,
       block_number, block_timestamp
FROM token_transfers
WHERE chain_id IN {_IN_SCOPE_SQL}
  AND contract_address IN (SELECT address FROM smart_contracts WHERE chainId IN {_IN_SCOPE_SQL})
"""

EXTRACT_WALLET_TRANSACTIONS_SQL = f"""
SELECT chain_id, hash, block_number, block_timestamp, from_address, to_address, value, gas, gas_price,
       receipt_gas_used
FROM chain_transactions
WHERE chain_id IN {_IN_SCOPE_SQL} AND receipt_status = 1 AND block_timestamp >= 1696896000
  AND from_address IN (SELECT address FROM wallets WHERE {_ACTIVE_WALLETS_WHERE_SQL})
"""

EXTRACT_LENDING_EVENTS_SQL = f"""
SELECT _id, chain_id, type, amount, block_timestamp, transaction_hash, contract_address, event_type,
       on_behalf_of, "user", wallet, reserve
FROM lending_events WHERE chain_id IN {_IN_SCOPE_SQL} AND block_timestamp >= 1696896000
"""

EXPORT_CHAIN_TOKENS_SQL = f"SELECT * FROM tokens WHERE chain_id IN {_IN_SCOPE_SQL}"
