"""Extraction and request jobs that write their outputs to a new run folder and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.plans import extraction, messages, results
from chainrisk.session import run_dir
from chainrisk.sinks.files import write_csv, write_jsonl


def _json_per_chain(rows: DataFrame, job: str) -> DataFrame:
    """Write JSON lines, one folder per chain, and read them back."""
    path = run_dir(rows.sparkSession, job)
    write_jsonl(rows, path, partition_by="chain_id")
    return rows.sparkSession.read.schema(rows.schema).json(path).select(rows.columns)


def active_wallets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the active wallets as JSON lines and their address set; the wallets written."""
    paths = extraction.run_extract_wallets(spark, tables, run_dir(spark, "extract_active_wallets"))
    return spark.read.schema(extraction.extract_active_wallets(spark, tables).schema).json(paths["wallets"])


def multichain_wallets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the multichain wallets as JSON lines; the wallets written."""
    path = extraction.run_extract_multichain_wallets(spark, tables, run_dir(spark, "extract_multichain_wallets"))
    return spark.read.schema(extraction.extract_multichain_wallets(spark, tables).schema).json(path)


def chain_contracts(spark: SparkSession, tables: str) -> DataFrame:
    """Write the contracts as JSON lines and their address set; the contracts written."""
    paths = extraction.run_extract_contracts(spark, tables, run_dir(spark, "extract_chain_contracts"))
    return spark.read.schema(extraction.extract_chain_contracts(spark, tables).schema).json(paths["contracts"])


def wallet_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return _json_per_chain(extraction.extract_wallet_transactions(spark, tables), "extract_wallet_transactions")


def lending_events(spark: SparkSession, tables: str) -> DataFrame:
    return _json_per_chain(extraction.extract_lending_events(spark, tables), "extract_lending_events")


def chain_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return _json_per_chain(extraction.export_chain_tokens(spark, tables), "export_chain_tokens")


def contract_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Write the transfers as CSV, one folder per chain; the transfers written."""
    rows, path = extraction.extract_contract_transfers(spark, tables), run_dir(spark, "extract_contract_transfers")
    write_csv(rows, path, "chain_id")
    return spark.read.schema(rows.schema).csv(path, header=True).select(rows.columns)


def quarantined_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the messages that can't be scored with their raw value and the reason; the reasons."""
    path = messages.run_quarantine_bad_messages(spark, tables, run_dir(spark, "quarantine_bad_messages"))
    return spark.read.parquet(path).select("partition", "offset", "reason")


def checked_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Write accepted and rejected requests apart from each other; both, with ``valid``."""
    paths = results.run_validate_requests(spark, tables, run_dir(spark, "validate_requests"))
    parts = [spark.read.parquet(paths[name]).withColumn("valid", F.lit(name == "accepted")) for name in ("accepted", "rejected")]
    return parts[0].union(parts[1])
