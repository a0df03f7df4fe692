"""Judging each new contract once, as soon as its creation arrives.

The stream's checkpoint remembers how far it has read and which contracts it has
seen, so a schedule may start it every hour: each run takes what arrived since the
last one. Every micro-batch writes its messages and predictions to folders of its
own, which a repeated attempt replaces. So a run that fails midway neither loses
nor repeats a contract.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainrisk.functions.hexcode import is_valid_bytecode
from chainrisk.functions.messages import combined_timestamps, encode_value, history_size
from chainrisk.functions.verdicts import verdict
from chainrisk.operators.enrich import build_messages
from chainrisk.operators.features import with_opcode_features
from chainrisk.operators.model import assign_clusters, load_model
from chainrisk.operators.selection import is_creation
from chainrisk.plans.contracts import DISCOVERY_CHAIN
from chainrisk.plans.risk import run_train_risk_model
from chainrisk.session import run_dir
from chainrisk.sinks.snapshots import write_batch
from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table, table_path
from chainrisk.sources.topic import stream_path

RECORD_COLUMNS: tuple[str, ...] = (
    "address", "deployer", "supply", "TxList", "prediction", "num_transactions", "num_internal_transactions", "timestamp",
)
RECORD_SCHEMA = (
    "address string, deployer string, supply string, TxList array<string>, prediction string, "
    "num_transactions int, num_internal_transactions int, timestamp string"
)


def new_contracts(transactions: DataFrame) -> DataFrame:
    """``address`` and ``deployer`` of contracts created on 0x38, each once in the life of the stream.

    Spark keeps the addresses seen in its state store, spread over all executors.
    """
    made = transactions.where(
        (F.col("chain_id") == DISCOVERY_CHAIN) & is_creation() & F.col("receipt_contract_address").isNotNull()
    )
    named = made.select(F.lower("receipt_contract_address").alias("address"), F.col("from_address").alias("deployer"))
    return named.dropDuplicates(["address"])


def judged(messages: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """One prediction record for each message; ``prediction`` is NULL where the code is invalid."""
    valid = is_valid_bytecode("bytecode")
    scored = assign_clusters(with_opcode_features(messages.where(valid)), pipeline)
    labelled = scored.select(*messages.columns, F.col("cluster").cast("string").alias("prediction")).union(
        messages.where(~valid).withColumn("prediction", F.lit(None).cast("string"))
    )
    return labelled.withColumns(
        {
            "TxList": combined_timestamps(),
            "num_transactions": history_size("tx"),
            "num_internal_transactions": history_size("itx"),
        }
    ).select(*RECORD_COLUMNS)


def publish_and_judge(
    pipeline: PipelineModel, lookups: DataFrame, history: DataFrame, topic: str, log: str
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: publish a message for each new contract and log its prediction."""

    def write(batch: DataFrame, batch_id: int) -> None:
        contracts = stored(batch, "new-contracts")  # the batch is worked out once
        messages = stored(build_messages(contracts, lookups, history).join(contracts, "address"), "new-contract-messages")
        write_batch(messages.select(encode_value().alias("value")), topic, batch_id, "text")
        write_batch(judged(messages, pipeline), log, batch_id)

    return write


def follow_stream(
    spark: SparkSession, transactions: DataFrame, lookups: DataFrame, history: DataFrame, model: str, out: str
) -> StreamingQuery:
    """Handle what arrived since the last run with the same ``out``, which holds ``topic``, ``log`` and the checkpoint.

    ``model`` is a saved version, or a folder of versions of which the newest is taken.
    """
    write = publish_and_judge(load_model(spark, model), lookups, history, f"{out}/topic", f"{out}/log")
    writer = new_contracts(transactions).writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint")
    return writer.trigger(availableNow=True).start()


def read_judgements(spark: SparkSession, out: str) -> DataFrame:
    """Every contract judged so far: ``address``, ``deployer`` and ``verdict``."""
    log = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/log")
    return log.select("address", "deployer", verdict("prediction").alias("verdict"))


def follow_new_contracts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all transactions past a newly trained model; the verdict of each contract created on 0x38."""
    out = run_dir(spark, "follow_new_contracts")
    model = run_train_risk_model(spark, tables, f"{out}/models")
    schema = read_table(spark, tables, "chain_transactions").schema
    arriving = spark.readStream.schema(schema).parquet(stream_path(spark, table_path(tables, "chain_transactions")))
    lookups, history = (read_table(spark, tables, name) for name in ("contract_lookups", "explorer_history"))
    follow_stream(spark, arriving, lookups, history, model, out).awaitTermination()
    return read_judgements(spark, out)
