"""Selections of the extraction jobs: wallets, contracts, transactions, lending events.

The in-scope chains are Ethereum ``0x1``, BNB ``0x38`` and Polygon ``0x89``;
the recency cutoff ``1696896000`` is 2023-10-10 00:00:00 UTC and inclusive.
Chain ids, addresses and keys are compared exactly as stored unless a function
says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.maps import active_since, has_any_key, value_total

IN_SCOPE_CHAINS: tuple[str, ...] = ("0x1", "0x38", "0x89")
SINCE = 1696896000

# Columns kept for each extracted entity, in output order.
WALLET_COLUMNS: tuple[str, ...] = (
    "_id", "address", "chainId", "balanceInUSD", "borrowInUSD", "depositInUSD",
    "numberOfLiquidation", "totalValueOfLiquidation", "dailyAllTransactions",
    "dailyNumberOfTransactions", "dailyTransactionAmounts", "balanceChangeLogs", "tokens",
    "depositTokens", "borrow_tokens", "frequencyOfDappTransactions",
)
MULTICHAIN_COLUMNS: tuple[str, ...] = (
    "_id", "address", "balanceInUSD", "depositInUSD", "borrowInUSD", "numberOfLiquidation",
    "totalValueOfLiquidation", "dailyNumberOfTransactions", "dailyNumberOfTransactionsInEachChain",
    "dailyTransactionAmountsInEachChain", "frequencyOfDappTransactionsInEachChain",
    "balanceChangeLogs", "borrowTokens",
)
CONTRACT_COLUMNS: tuple[str, ...] = (
    "_id", "address", "chainId", "name", "tags", "createdAt", "verified", "creator",
)
TRANSACTION_COLUMNS: tuple[str, ...] = (
    "chain_id", "hash", "block_number", "block_timestamp", "from_address", "to_address", "value",
    "gas", "gas_price", "receipt_gas_used",
)
LENDING_COLUMNS: tuple[str, ...] = (
    "_id", "chain_id", "type", "amount", "block_timestamp", "transaction_hash", "contract_address",
    "event_type", "on_behalf_of", "user", "wallet", "reserve",
)
TOKEN_COLUMNS: tuple[str, ...] = (
    "_id", "address", "chain_id", "symbol", "name", "decimals", "total_supply", "block_number",
    "block_timestamp",
)
TRANSFER_COLUMNS: tuple[str, ...] = (
    "transfer_id", "chain_id", "contract_address", "from_address", "to_address", "value",
    "transaction_hash", "log_index", "block_number", "block_timestamp",
)


# Types of the columns above that aren't text.
COLUMN_TYPES: dict[str, str] = {
    **dict.fromkeys(("balanceInUSD", "borrowInUSD", "depositInUSD", "totalValueOfLiquidation", "amount"), "double"),
    **dict.fromkeys(
        ("numberOfLiquidation", "createdAt", "block_number", "block_timestamp", "gas", "gas_price", "receipt_gas_used", "transfer_id"),
        "bigint",
    ),
    **dict.fromkeys(("decimals", "log_index"), "int"),
    "verified": "boolean",
    "tags": "array<string>",
    **dict.fromkeys(("dailyAllTransactions", "dailyNumberOfTransactions", "frequencyOfDappTransactions"), "map<string,bigint>"),
    **dict.fromkeys(
        ("dailyTransactionAmounts", "balanceChangeLogs", "tokens", "depositTokens", "borrow_tokens", "borrowTokens"), "map<string,double>"
    ),
    **dict.fromkeys(
        ("dailyNumberOfTransactionsInEachChain", "dailyTransactionAmountsInEachChain", "frequencyOfDappTransactionsInEachChain"),
        "map<string,map<string,bigint>>",
    ),
}


def project_entity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order; a column the input lacks becomes NULL of its type."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast(COLUMN_TYPES.get(c, "string")).alias(c) for c in columns]
    )


def require_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Rows where every named field is present (non-NULL)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def on_chains(df: DataFrame, chains: Sequence[str] = IN_SCOPE_CHAINS, column: str = "chainId") -> DataFrame:
    """Rows whose chain id is exactly one of ``chains``; NULL drops."""
    return df.where(F.col(column).isin(*chains))


def recently_active(df: DataFrame, since: int = SINCE, column: str = "dailyAllTransactions") -> DataFrame:
    """Rows whose largest all-digit day key, as an integer, is at least ``since``."""
    return df.where(active_since(column, since))


def select_active_wallets(
    wallets: DataFrame, chains: Sequence[str] = IN_SCOPE_CHAINS, since: int = SINCE
) -> DataFrame:
    """Wallet documents with activity and balance logs, on the chains, active since ``since``."""
    selected = require_fields(wallets, "dailyAllTransactions", "balanceChangeLogs")
    return recently_active(on_chains(selected, chains), since)


def nonzero_activity(df: DataFrame, column: str = "dailyNumberOfTransactions") -> DataFrame:
    """Rows whose daily counts sum to a non-zero total (NULL counts as 0, empty map as 0)."""
    return df.where(value_total(column) != 0)


def touches_chains(
    df: DataFrame, chains: Sequence[str] = IN_SCOPE_CHAINS,
    column: str = "frequencyOfDappTransactionsInEachChain",
) -> DataFrame:
    """Rows where any of ``chains`` is a key of the per-chain map, whatever its value."""
    return df.where(has_any_key(column, tuple(chains)))


def select_multichain_wallets(
    wallets: DataFrame, chains: Sequence[str] = IN_SCOPE_CHAINS
) -> DataFrame:
    """Multichain documents with non-zero activity that touch one of ``chains``."""
    selected = require_fields(
        wallets, "balanceChangeLogs", "dailyNumberOfTransactions",
        "frequencyOfDappTransactionsInEachChain",
    )
    return touches_chains(nonzero_activity(selected), chains)


def successful_since(txs: DataFrame, since: int = SINCE) -> DataFrame:
    """Transactions with ``receipt_status = 1`` at or after ``since``; filters reach the scan."""
    return txs.where((F.col("receipt_status") == 1) & (F.col("block_timestamp") >= since))


def lending_since(events: DataFrame, since: int = SINCE) -> DataFrame:
    """Lending events at or after ``since``; a NULL time drops."""
    return events.where(F.col("block_timestamp") >= since)


def distinct_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """The distinct stored addresses (exact text) as one ``address`` column."""
    return df.select(F.col(column).alias("address")).where(F.col("address").isNotNull()).distinct()


def sent_by(txs: DataFrame, keys: DataFrame) -> DataFrame:
    """Transactions whose sender is exactly a key address, on any chain.

    A left-semi join: each transaction appears at most once however often its
    sender is listed.  Spark broadcasts the key set when its measured size is
    small and otherwise sort-merges, splitting a hot sender across tasks.
    """
    return txs.join(keys, txs["from_address"] == keys["address"], "left_semi")


def transfers_of(transfers: DataFrame, keys: DataFrame) -> DataFrame:
    """Transfers of tokens whose contract is exactly a key address."""
    return transfers.join(keys, transfers["contract_address"] == keys["address"], "left_semi")


def is_creation(to_address: Column | None = None, tx_input: Column | None = None) -> Column:
    """A contract creation: no recipient (NULL, not empty text) and input other than ``0x``."""
    to_address = F.col("to_address") if to_address is None else to_address
    tx_input = F.col("input") if tx_input is None else tx_input
    return to_address.isNull() & F.coalesce(tx_input != "0x", F.lit(False))


def contract_creations(txs: DataFrame) -> DataFrame:
    """Creation transactions, exact repeated rows once; receipt status is ignored.

    In place of ``input``, the creation code, they have its SHA-256 and length:
    that is enough to tell rows apart, and the code isn't shuffled.
    """
    code = {"code_sha256": F.unhex(F.sha2("input", 256)), "input_length": F.length("input").cast("int")}
    return txs.where(is_creation()).withColumns(code).drop("input").distinct()
