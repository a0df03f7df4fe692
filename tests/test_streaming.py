"""Streaming jobs: restarts neither lose nor repeat records, and results equal the batch forms."""

from __future__ import annotations

from pyspark.sql import functions as F
from chainrisk.sources.tables import read_table
from chainrisk.sources.topic import read_topic_stream
from chainrisk.streaming import monitoring


def split_topic(spark, tables, folder):
    """Write the topic table as two files, returning a function that releases the second."""
    records = read_table(spark, tables, "contract_messages")
    first = records.where(F.col("offset") % 2 == 0)
    second = records.where(F.col("offset") % 2 == 1)
    first.coalesce(1).write.parquet(f"{folder}/topic/part=a")
    return lambda: second.coalesce(1).write.parquet(f"{folder}/topic/part=b"), f"{folder}/topic"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def stream(spark, path):
    return read_topic_stream(spark, path, recursiveFileLookup="true")


def test_dedupe_and_hourly_counts(spark, odd, scratch):
    release, topic = split_topic(spark, odd, scratch)
    monitoring.dedupe_stream(stream(spark, topic), f"{scratch}/d", f"{scratch}/dck").awaitTermination()
    monitoring.hourly_counts_stream(stream(spark, topic), f"{scratch}/h", f"{scratch}/hck").awaitTermination()
    release()
    monitoring.dedupe_stream(stream(spark, topic), f"{scratch}/d", f"{scratch}/dck").awaitTermination()
    monitoring.hourly_counts_stream(stream(spark, topic), f"{scratch}/h", f"{scratch}/hck").awaitTermination()
    pdf = read_table(spark, odd, "contract_messages").toPandas()
    pdf["v"] = pdf.value.apply(bytes)
    want = {}
    for _, g in pdf.groupby("v"):
        best = g.sort_values(["timestamp", "partition", "offset"]).iloc[0]
        want[(int(best.partition), int(best.offset))] = len(g)
    got = {(r.partition, r.offset): r.copies for r in monitoring.distinct_values(spark, f"{scratch}/d").collect()}
    assert got == want
    hourly = monitoring.hourly_counts(spark, f"{scratch}/h")
    assert hourly.agg(F.sum("messages")).first()[0] == len(pdf)
    batch = monitoring.hourly_partials(read_table(spark, odd, "contract_messages"))
    want_hours = batch.groupBy("window_start").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.countDistinct("address").alias("distinct_addresses"),
        F.sum("undecodable").cast("long").alias("undecodable"),
    )
    assert same(hourly, want_hours)
