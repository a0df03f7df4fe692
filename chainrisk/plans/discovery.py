"""Discovering new contracts and turning them into contract messages.

Discovery takes the newest contract creations on BNB (``0x38``), joins each
to its deployed code and supply (``contract_lookups``) and its oldest explorer
transactions (``explorer_history``), and publishes one JSON message per
contract to the contract topic.  The same enrichment serves a backfill of every
creation and the on-demand scoring of user requests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.functions.messages import MESSAGE_SCHEMA, encode_value
from chainrisk.functions.times import wall_clock
from chainrisk.operators.enrich import build_messages, encode_messages
from chainrisk.operators.selection import contract_creations
from chainrisk.plans.contracts import DISCOVERY_CHAIN, NEWEST, newest_creation_rows
from chainrisk.plans.results import request_status
from chainrisk.session import run_dir
from chainrisk.sinks.topic import publish_messages
from chainrisk.sources.tables import read_table

RUN_INTERVAL_SECONDS = 3600


def _lookups_and_history(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "contract_lookups"), read_table(spark, tables, "explorer_history")


def newest_contract_messages(spark: SparkSession, tables: str, n: int = NEWEST) -> DataFrame:
    """Messages for the ``n`` newest creations on 0x38 that name a created address."""
    newest = newest_creation_rows(spark, tables, n).where(F.col("receipt_contract_address").isNotNull())
    contracts = newest.select(F.lower("receipt_contract_address").alias("address"))
    lookups, history = _lookups_and_history(spark, tables)
    return build_messages(contracts, lookups, history)


def all_contract_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages for every contract ever created on 0x38, to backfill the archive."""
    txs = read_table(spark, tables, "chain_transactions").where(F.col("chain_id") == DISCOVERY_CHAIN)
    contracts = (
        contract_creations(txs)
        .select(F.lower("receipt_contract_address").alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
    )
    lookups, history = _lookups_and_history(spark, tables)
    return build_messages(contracts, lookups, history)


def submitted_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages for each distinct canonical address of a request that is not yet scored."""
    statuses = request_status(spark, tables)
    contracts = statuses.where(F.col("status") == "submitted").select(
        F.col("canonical").alias("address")
    ).distinct()
    lookups, history = _lookups_and_history(spark, tables)
    return build_messages(contracts, lookups, history)


def run_publish(messages: DataFrame, path: str | None = None, fmt: str = "text", **options: str) -> None:
    """Publish messages (one JSON value each) to the topic or, offline, to ``path``."""
    publish_messages(encode_messages(messages).select("value"), path, fmt, **options)


def published(messages: DataFrame, path: str) -> DataFrame:
    """Publish ``messages`` to a folder of their own under ``path`` and return them, read back from there.

    What earlier runs published under ``path`` stays, and is not returned again.
    """
    run = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    run_publish(messages, run)
    values = messages.sparkSession.read.text(run)
    return values.select(F.from_json("value", MESSAGE_SCHEMA).alias("m")).select("m.*")


def discover_new_contracts(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Publish messages for the newest creations, to a new run folder unless ``path`` is given; returns them."""
    return published(newest_contract_messages(spark, tables), path or run_dir(spark, "discover_new_contracts"))


def backfill_contract_messages(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Publish messages for every creation, to a new run folder unless ``path`` is given; returns them."""
    return published(all_contract_messages(spark, tables), path or run_dir(spark, "backfill_contract_messages"))


def submit_score_requests(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Publish messages for requested addresses that are not yet scored.

    Returns each request's outcome: ``submitted``, ``already_scored`` or ``rejected``.
    """
    run_publish(submitted_messages(spark, tables), path or run_dir(spark, "submit_score_requests"))
    return request_status(spark, tables).select("request_id", "address", "status")


def scheduled_discovery_runs(
    spark: SparkSession, tables: str, n: int = NEWEST, interval: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """What an hourly discovery schedule publishes: for each run, the newest ``n`` creations then.

    A run at time ``T`` (every ``interval`` seconds, aligned to the epoch, from
    the first creation to the last) sees the creations whose block time is at
    most ``T``.  Creations are numbered in chain order without a global sort:
    a calendar of run slots (one row per slot, so it grows with the time span,
    not the data) carries running counts, and a window per slot numbers its
    creations.  A creation is listed by every run from its own slot until the
    one that sees the creation ``n`` places after it, found by an equi-join on
    that number.  Output: ``run_at, rank`` (1 = newest at that run), the
    creation's ``block_number, transaction_index, hash, contract``, and ``message``,
    the JSON text that the run publishes.  A contract is published by the first run
    that lists it; ``message`` is NULL in later ones and for creations without address.
    """
    txs = read_table(spark, tables, "chain_transactions").where(F.col("chain_id") == DISCOVERY_CHAIN)
    chain_creations = contract_creations(txs).select(
        "block_number", "transaction_index", "hash", "block_timestamp",
        F.lower("receipt_contract_address").alias("contract"),
    )
    slot = (F.ceil(F.col("block_timestamp") / interval) * interval).cast("long")
    slotted = chain_creations.withColumn("slot", slot)
    per_slot = slotted.groupBy("slot").agg(F.count(F.lit(1)).alias("in_slot"))
    bounds = per_slot.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        empty = "run_at timestamp, rank int, block_number bigint, transaction_index bigint, hash string, contract string, message string"
        return spark.createDataFrame([], empty)
    first_slot, last_slot = int(bounds["lo"]), int(bounds["hi"])
    calendar = spark.range(first_slot, last_slot + interval, interval).select(F.col("id").alias("slot"))
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = calendar.join(per_slot, "slot", "left").select(
        "slot", F.coalesce(F.col("in_slot"), F.lit(0)).alias("in_slot")
    )
    seen = counts.select("slot", "in_slot", F.sum("in_slot").over(running).alias("seen"))
    in_slot_order = Window.partitionBy("slot").orderBy(
        F.asc("block_number"), F.desc("transaction_index"), F.desc("hash")
    )
    numbered = (
        slotted.join(seen.select("slot", (F.col("seen") - F.col("in_slot")).alias("before")), "slot")
        .withColumn("position", F.col("before") + F.row_number().over(in_slot_order))
        .drop("before")
    )
    superseded = numbered.select(
        (F.col("position") - n).alias("position"), F.col("slot").alias("superseded_at")
    )
    last_run = F.coalesce(F.col("superseded_at") - interval, F.lit(last_slot).cast("long"))
    listed = numbered.join(superseded, "position", "left").where(last_run >= F.col("slot"))
    runs = listed.select(
        "position", "slot", "block_number", "transaction_index", "hash", "contract",
        F.explode(F.sequence(F.col("slot"), last_run, F.lit(interval).cast("long"))).alias("run_slot"),
    )
    ranked = runs.join(seen.select(F.col("slot").alias("run_slot"), "seen"), "run_slot")
    # An address created twice is published where it was created first.
    first_listed = listed.where("contract is not null").groupBy(F.col("contract").alias("address")).agg(
        F.min("position").alias("first_position")
    )
    messages = build_messages(first_listed, *_lookups_and_history(spark, tables)).join(first_listed, "address")
    published_now = (
        (F.col("contract") == F.col("address"))
        & (F.col("position") == F.col("first_position"))
        & (F.col("run_slot") == F.col("slot"))
    )
    run_at = F.timestamp_seconds("run_slot")
    value = encode_value(timestamp=wall_clock(run_at))
    return ranked.join(messages.drop("timestamp"), published_now, "left").select(
        run_at.alias("run_at"),
        (F.col("seen") - F.col("position") + 1).cast("int").alias("rank"),
        "block_number", "transaction_index", "hash", "contract",
        F.when(F.col("address").isNotNull(), value).alias("message"),
    )
