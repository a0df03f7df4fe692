"""Loading transaction documents that are kept in one store per chain.

A document doesn't name its chain; only the store it lies in does. The loaded
table is split by chain and day. Every load of a store is a new version of its
chain, and readers take the newest complete one, so that loading a store again
replaces its rows and a failed load changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chainrisk.functions.times import epoch_day
from chainrisk.plans.extraction import union_chains
from chainrisk.sinks.snapshots import latest_version, next_version_path
from chainrisk.sources.documents import scan_documents

DOCUMENT_SCHEMA = (
    "hash string, block_number long, transaction_index long, block_timestamp long, from_address string, "
    "to_address string, value string, gas long, gas_price long, receipt_gas_used long, receipt_status int, "
    "input string, receipt_contract_address string"
)


def _chain_root(root: str, chain: str) -> str:
    return f"{root.rstrip('/')}/chain_id={chain}"


def load_stores(spark: SparkSession, stores: Mapping[str, str], root: str, fmt: str = "json", **options: str) -> None:
    """Load each chain's store (chain id to path) into the table under ``root``.

    Repeated documents are kept once, and absent fields become NULL. A document
    that is not valid JSON fails the load.
    """
    for chain, path in stores.items():
        documents = scan_documents(spark, path, DOCUMENT_SCHEMA, fmt, **{"mode": "FAILFAST"} | options)
        dated = documents.distinct().withColumn("day", epoch_day("block_timestamp"))
        # Days are brought together to write few files; Spark splits the large ones.
        dated.hint("rebalance", "day").write.partitionBy("day").parquet(next_version_path(spark, _chain_root(root, chain)))


def read_chain_table(spark: SparkSession, root: str, chains: Iterable[str]) -> DataFrame:
    """The newest load of each of ``chains``: ``chain_id, day`` and the document's fields."""
    newest = {chain: latest_version(spark, _chain_root(root, chain)) for chain in chains}
    reader = spark.read.schema(f"{DOCUMENT_SCHEMA}, day date")
    table = union_chains({chain: reader.parquet(path) for chain, path in newest.items() if path})
    return table.select("chain_id", "day", *[c for c in table.columns if c not in ("chain_id", "day")])
