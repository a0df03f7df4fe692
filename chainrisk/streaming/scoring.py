"""Scoring the contract topic with a pinned model version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainrisk.operators.model import load_model
from chainrisk.plans.messages import decode_records, with_rejection_reason
from chainrisk.plans.results import update_prediction_index
from chainrisk.plans.risk import run_train_risk_model, score_messages
from chainrisk.session import run_dir
from chainrisk.sinks.snapshots import batch_path, write_batch
from chainrisk.sources.tables import table_path
from chainrisk.sources.topic import read_topic_stream

LOG_COLUMNS: tuple[str, ...] = (
    "partition", "offset", "supply", "address", "TxList", "prediction",
    "num_transactions", "num_internal_transactions", "timestamp",
)


def fan_out(
    pipeline: PipelineModel, log_root: str, index_root: str, rejects_root: str
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: score a micro-batch once and write all three sinks.

    The batch is decoded once and cached; rejected records (no address, no or
    invalid code, undecodable) go to ``rejects_root`` with their reason, the
    rest are scored into the append-only log and merged into the keyed index.
    Log and rejects are keyed by the batch id and the index by address, so
    retrying the batch is harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = with_rejection_reason(decode_records(batch)).persist()
        try:
            rejects = decoded.where(F.col("reason").isNotNull()).select(
                "partition", "offset", "address", "bytecode", "reason"
            )
            write_batch(rejects, rejects_root, batch_id)
            scored = score_messages(decoded.where(F.col("reason").isNull()), pipeline).select(*LOG_COLUMNS)
            write_batch(scored, log_root, batch_id)
            logged = spark.read.parquet(batch_path(log_root, batch_id))
            update_prediction_index(spark, index_root, logged)
        finally:
            decoded.unpersist()

    return write


def without_redelivered(stream: DataFrame, within: str) -> DataFrame:
    """Each distinct message value once, if its copies come within ``within`` of broker time (as ``"7 days"``).

    Spark keeps the digests of that time in its state store, also between runs.
    Records that come later than that after newer ones are dropped.
    """
    digests = stream.withColumn("value_digest", F.unhex(F.sha2("value", 256))).withWatermark("timestamp", within)
    return digests.dropDuplicatesWithinWatermark(["value_digest"]).drop("value_digest")


def score_stream(
    spark: SparkSession,
    stream: DataFrame,
    model_root: str,
    log_root: str,
    index_root: str,
    rejects_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    redelivered_within: str | None = None,
) -> StreamingQuery:
    """Score the topic with the newest model version at start; it stays pinned while running.

    With ``redelivered_within``, a message that is delivered again within that time
    is scored once (see :func:`without_redelivered`).
    """
    pipeline = load_model(spark, model_root)
    if redelivered_within:
        stream = without_redelivered(stream, redelivered_within)
    writer = (
        stream.writeStream.foreachBatch(fan_out(pipeline, log_root, index_root, rejects_root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def read_prediction_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.parquet(log_root).select(*LOG_COLUMNS)


def score_contract_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model version on the topic table, stream-score the table with it, return the log."""
    work = run_dir(spark, "score_contract_stream")
    run_train_risk_model(spark, tables, f"{work}/models")
    source = read_topic_stream(spark, table_path(tables, "contract_messages"))
    query = score_stream(
        spark, source, f"{work}/models", f"{work}/log", f"{work}/index", f"{work}/rejects",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_prediction_log(spark, f"{work}/log")
