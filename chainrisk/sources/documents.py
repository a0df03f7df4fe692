"""Document collections, relational tables and saved address sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_documents(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType | str | None = None,
    fmt: str = "json",
    **options: str,
) -> DataFrame:
    """Read a document collection with a declared schema.

    ``fmt`` is ``json`` for an export (one document per line), ``parquet``, or a
    connector such as ``mongodb`` whose connection options are passed through
    ``options``.  Declaring the schema keeps map-valued fields as maps; JSON
    inference would make one struct field per map key.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **properties: str,
) -> DataFrame:
    """Read a relational table, in parallel ranges of a numeric column when given."""
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def read_address_set(spark: SparkSession, path: str) -> DataFrame:
    """Read an address set saved by :func:`chainrisk.sinks.write_address_set`.

    Each line is a JSON array of address strings; the result has one
    ``address`` column.  Lines are read independently, so the set can be split
    across any number of files and lines.
    """
    arrays = spark.read.text(path).select(F.from_json("value", T.ArrayType(T.StringType())).alias("a"))
    return arrays.select(F.explode("a").alias("address"))
