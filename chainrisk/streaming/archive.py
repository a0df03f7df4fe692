"""Archiving the contract topic as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainrisk.functions.messages import MESSAGE_FIELDS
from chainrisk.plans.messages import decode_records
from chainrisk.session import run_dir
from chainrisk.sources.tables import table_path
from chainrisk.sources.topic import read_topic_stream

ARCHIVE_COLUMNS: tuple[str, ...] = ("partition", "offset", *MESSAGE_FIELDS)


def archive_stream(
    stream: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode every record (bad ones with NULL fields) and append it to a Parquet archive.

    Spark's file sink records each committed batch in the archive's
    ``_spark_metadata`` log; readers of ``archive`` see every batch exactly
    once even when a batch was retried, and the checkpoint resumes the source
    after the last committed batch.
    """
    decoded = decode_records(stream).select(*ARCHIVE_COLUMNS)
    writer = (
        decoded.writeStream.format("parquet")
        .option("path", archive)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records, committed batches only."""
    return spark.read.parquet(archive).select(*ARCHIVE_COLUMNS)


def archive_contract_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the whole topic table into a new archive and return the archive's contents."""
    work = run_dir(spark, "archive_contract_stream")
    source = read_topic_stream(spark, table_path(tables, "contract_messages"))
    archive_stream(source, f"{work}/archive", f"{work}/checkpoint").awaitTermination()
    return read_archive(spark, f"{work}/archive")
