"""Values compared as a document store does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` in a form that Spark can compare: maps, at any depth, become lists of entries in order of their keys."""
    if isinstance(kind, T.MapType):
        entry = lambda e: F.struct(e["key"].alias("key"), comparable(e["value"], kind.valueType).alias("value"))
        return F.array_sort(F.transform(F.map_entries(value), entry))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda e: comparable(e, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = F.struct(*[comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.when(value.isNotNull(), fields)
    return value
