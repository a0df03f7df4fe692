"""Answering score requests: known verdicts from the log, the others by scoring the contract now."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.functions.addresses import canonical_address
from chainrisk.functions.verdicts import verdict
from chainrisk.operators.model import load_model
from chainrisk.operators.rows import spread_nulls
from chainrisk.plans.discovery import published, submitted_messages
from chainrisk.plans.results import PREDICTION_COLUMNS, newest_predictions
from chainrisk.plans.risk import run_train_risk_model, score_messages
from chainrisk.session import run_dir
from chainrisk.sources.tables import read_table


def score_requested(spark: SparkSession, tables: str, model_version: str, topic: str, log: str) -> DataFrame:
    """Publish a message for each requested address without a prediction, score it, and add it to ``log`` in a folder of its own.

    Returns the new prediction records. Contracts without valid code get none.
    """
    messages = published(submitted_messages(spark, tables), topic)
    unread = {"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("long")}
    scored = score_messages(messages.withColumns(unread), load_model(spark, model_version))
    records = scored.select("address", *PREDICTION_COLUMNS)
    run = f"{log.rstrip('/')}/run={uuid.uuid4().hex}"
    records.write.parquet(run)
    return spark.read.schema(records.schema).parquet(run)


def answer_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's ``status`` (rejected, already_scored, scored or failed) and ``verdict``.

    The model is trained on the archived messages and saved; all contracts
    scored in this run get their verdict from that one version.
    """
    work = run_dir(spark, "answer_score_requests")
    model = run_train_risk_model(spark, tables, f"{work}/models")
    scored = score_requested(spark, tables, model, f"{work}/topic", f"{work}/predictions")
    known = newest_predictions(read_table(spark, tables, "prediction_log"))
    answers = known.select("address", "prediction", F.lit("already_scored").alias("found")).union(
        scored.select("address", "prediction", F.lit("scored"))
    )
    requests = read_table(spark, tables, "api_requests").select("request_id", canonical_address("address").alias("asked"))
    keyed = requests.withColumn("address", spread_nulls(F.col("asked"), F.col("request_id")))
    status = F.when(F.col("asked").isNull(), "rejected").otherwise(F.coalesce("found", F.lit("failed")))
    return keyed.join(answers, "address", "left").select(
        "request_id", status.alias("status"), verdict("prediction").alias("verdict")
    )
