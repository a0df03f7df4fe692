"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def normalize(v):
    if isinstance(v, Row):
        return normalize(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((str(k), normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(tables: str, sql: str, columns: list[str], maps: set[str] = frozenset()) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cols = [f'map_entries("{c}")' if c in maps else f'"{c}"' for c in columns]
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return Counter(tuple(normalize(x) for x in row) for row in rel.fetchall())


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(normalize(x) for x in row) for row in df.collect())


def assert_same_rows(df: DataFrame, tables: str, sql: str) -> None:
    """Compare as multisets; map columns are compared as entry lists, so repeated keys count."""
    columns = df.columns
    maps = {f.name for f in df.schema.fields if isinstance(f.dataType, MapType)}
    got = spark_rows(df.withColumns({c: F.map_entries(c) for c in maps}))
    want = duckdb_rows(tables, sql, columns, maps)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
