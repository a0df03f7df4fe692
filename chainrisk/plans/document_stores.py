"""Document stores loaded into typed tables that keep everything their documents say.

A typed column cannot tell a field that is null from one that is absent, and has no
place for fields that the schema doesn't name. So each row also carries the names
of its null fields and the JSON text of its other fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainrisk.functions.messages import is_json_object
from chainrisk.sinks.snapshots import latest_version, next_version_path

EXTRA_COLUMNS = "null_fields array<string>, other_fields map<string, string>, unread string"


def typed_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """The fields of ``schema`` from the JSON text in ``value``, and what they leave out.

    ``null_fields`` names the fields that are there and null, ``other_fields`` has the
    JSON text of fields outside the schema (NULL for a null one) and of those whose
    value doesn't fit their type, and ``unread`` the whole text where it is no JSON
    object.
    """
    named = F.array(*[F.lit(f.name) for f in schema.fields])
    read = documents.select(
        F.from_json("value", schema).alias("document"),
        F.from_json("value", "map<string, string>").alias("fields"),
        F.when(~is_json_object("value"), F.col("value")).alias("unread"),
    )
    known = lambda name: F.array_contains(named, name)
    nulls = F.map_keys(F.map_filter("fields", lambda name, value: value.isNull() & known(name)))
    misfits = F.array_compact(
        F.array(*[F.when(F.col("document")[f.name].isNull() & F.col("fields")[f.name].isNotNull(), f.name) for f in schema.fields])
    )
    others = F.map_filter("fields", lambda name, value: ~known(name) | F.array_contains(misfits, name))
    is_read = F.col("unread").isNull()
    return read.select(
        *[F.when(is_read, F.col("document")[f.name]).alias(f.name) for f in schema.fields],
        F.when(is_read, nulls).alias("null_fields"),
        F.when(is_read, others).alias("other_fields"),
        "unread",
    )


def load_document_store(spark: SparkSession, path: str, schema: StructType, root: str) -> str:
    """Load the documents under ``path``, one a line, as the table's next version; returns its folder.

    A version holds all rows of the table, so loading a store again replaces them.
    """
    version = next_version_path(spark, root)
    typed_documents(spark.read.text(path), schema).write.parquet(version)
    return version


def read_document_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest load: the schema's columns, ``null_fields``, ``other_fields`` and ``unread``."""
    columns = StructType([*schema.fields, *spark.createDataFrame([], EXTRA_COLUMNS).schema.fields])
    return spark.read.schema(columns).parquet(latest_version(spark, root))


def field_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``store, field, documents, nulls, in_schema``: how many documents of each store have each field, null or not."""
    report = None
    for store, table in tables.items():
        columns = [c for c in table.columns if c not in ("null_fields", "other_fields", "unread")]
        held = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns]))
        in_schema = lambda name: F.array_contains(F.array(*[F.lit(c) for c in columns]), name).alias("in_schema")
        entry = lambda names, null: F.transform(
            names, lambda name: F.struct(name.alias("field"), null(name).cast("long").alias("nulls"), in_schema(name))
        )
        others = entry(F.map_keys("other_fields"), lambda name: F.element_at("other_fields", name).isNull())
        each = F.concat(entry(held, lambda _: F.lit(0)), entry(F.col("null_fields"), lambda _: F.lit(1)), others)
        counted = table.where("unread IS NULL").select(F.inline(each)).groupBy("field", "in_schema").agg(
            F.count("*").alias("documents"), F.sum("nulls").alias("nulls")
        )
        part = counted.select(F.lit(store).alias("store"), "field", "documents", "nulls", "in_schema")
        report = part if report is None else report.union(part)
    return report
