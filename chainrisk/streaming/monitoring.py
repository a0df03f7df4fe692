"""Monitoring streams over the contract topic: duplicate deliveries and hourly counts.

Both streams are stateless: each micro-batch is pre-aggregated on the
executors and the partial result is written to that batch's own folder.  The
final view merges the partials with one more aggregation, so it is exact
however records are split into batches, late records still count in their
hour, and restarts neither lose nor double-count anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainrisk.functions.addresses import canonical_address
from chainrisk.functions.times import utc_hour
from chainrisk.plans.messages import decode_records
from chainrisk.session import run_dir
from chainrisk.sinks.snapshots import write_batch
from chainrisk.sources.tables import table_path
from chainrisk.sources.topic import read_topic_stream


def _start(stream: DataFrame, batch_fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# -- duplicate deliveries -------------------------------------------------------------------


def value_copies(records: DataFrame) -> DataFrame:
    """Per distinct value (by SHA-256 of its bytes): earliest copy and number of copies."""
    first = F.min(F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))).alias("first")
    return records.groupBy(F.sha2(F.col("value"), 256).alias("value_sha256")).agg(
        first, F.count(F.lit(1)).alias("copies")
    )


def dedupe_stream(
    stream: DataFrame, partials: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Record each micro-batch's distinct values with their earliest copy and count."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(value_copies(batch), partials, batch_id)

    return _start(stream, write, checkpoint, trigger)


def distinct_values(spark: SparkSession, partials: str) -> DataFrame:
    """One row per distinct value: the copy with the earliest broker time (then lowest
    partition and offset) and the total number of copies."""
    merged = spark.read.parquet(partials).groupBy("value_sha256").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    return merged.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        F.col("copies").cast("long").alias("copies"),
    )


def dedupe_contract_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic table through the de-duplicator and return the distinct values."""
    work = run_dir(spark, "dedupe_contract_messages")
    source = read_topic_stream(spark, table_path(tables, "contract_messages"))
    dedupe_stream(source, f"{work}/partials", f"{work}/checkpoint").awaitTermination()
    return distinct_values(spark, f"{work}/partials")


# -- hourly counts --------------------------------------------------------------------------


def hourly_partials(records: DataFrame) -> DataFrame:
    """Per broker hour and canonical address: records and undecodable records."""
    decoded = decode_records(records)
    return decoded.groupBy(
        utc_hour("broker_ts").alias("window_start"), canonical_address("address").alias("address")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("decodable")).alias("undecodable"),
    )


def hourly_counts_stream(
    stream: DataFrame, partials: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_partials(batch), partials, batch_id)

    return _start(stream, write, checkpoint, trigger)


def hourly_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Per UTC hour: messages, distinct canonical addresses and undecodable records."""
    return spark.read.parquet(partials).groupBy("window_start").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.countDistinct("address").alias("distinct_addresses"),
        F.sum("undecodable").cast("long").alias("undecodable"),
    )


def stream_hourly_message_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic table through the hourly counter and return the hourly view."""
    work = run_dir(spark, "stream_hourly_message_counts")
    source = read_topic_stream(spark, table_path(tables, "contract_messages"))
    hourly_counts_stream(source, f"{work}/partials", f"{work}/checkpoint").awaitTermination()
    return hourly_counts(spark, f"{work}/partials")
