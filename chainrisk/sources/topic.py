"""The contract topic, as a batch or a stream.

With the Kafka connector on the classpath, pass ``fmt="kafka"`` and the usual
``kafka.bootstrap.servers`` / ``subscribe`` options.  Offline, the topic's
records are kept as files with the same columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``); a directory or a
file of them is read with ``fmt="parquet"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_NAME = "daily_contracts"

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options: str) -> DataFrame:
    """All records of the topic as a batch DataFrame."""
    reader = spark.read.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(TOPIC_SCHEMA)
    return reader.load(path) if path is not None else reader.load()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source lists a directory or a glob; a single file is turned into a
    one-file glob (its last character as a bracket class).
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_stream(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """The topic as a streaming DataFrame with the record columns above."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(TOPIC_SCHEMA)
        if path is not None:
            path = stream_path(spark, path)
    return reader.load(path) if path is not None else reader.load()
