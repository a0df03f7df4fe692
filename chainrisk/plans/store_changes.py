"""What changed between two exports of a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.equality import comparable
from chainrisk.session import run_dir


def store_changes(old: DataFrame, new: DataFrame, key: str = "_id") -> DataFrame:
    """``key, change, fields, document``: one row for each document that differs.

    ``change`` is ``added``, ``deleted`` or ``changed``; ``fields`` names the fields
    of a changed document that differ, in order; ``document`` is the new content,
    NULL for a deleted one. NULL equals only NULL, NaN equals NaN, and the order of
    map entries doesn't count. Both exports have the same columns; a document that
    one of them repeats counts once, and documents without a key are left out.
    """
    side = lambda export, name: export.where(F.col(key).isNotNull()).dropDuplicates([key]).select(key, F.struct(*old.columns).alias(name))
    both = side(old, "old").join(side(new, "document"), key, "full")
    differs = [
        F.when(~comparable(F.col("old")[f.name], f.dataType).eqNullSafe(comparable(F.col("document")[f.name], f.dataType)), F.lit(f.name))
        for f in sorted(old.schema.fields, key=lambda f: f.name) if f.name != key
    ]
    in_both = F.col("old").isNotNull() & F.col("document").isNotNull()
    fields = F.when(in_both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("document").isNull(), "deleted").otherwise("changed")
    return both.select(key, change.alias("change"), fields.alias("fields"), "document").where("change != 'changed' OR size(fields) > 0")


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "_id") -> DataFrame:
    """The new export, from the old one and the changes between them."""
    current = changes.where("document IS NOT NULL").select("document.*")
    return old.join(changes.select(key), key, "left_anti").select(current.columns).union(current)


def write_store_changes(old: DataFrame, new: DataFrame, key: str = "_id") -> DataFrame:
    """Write the changes with the new content to a new run folder and read them from there."""
    path = run_dir(old.sparkSession, "store-changes")
    changes = store_changes(old, new, key)
    changes.write.parquet(path)
    return old.sparkSession.read.schema(changes.schema).parquet(path)
