"""File outputs of the extraction jobs. Output folders must be new: nothing is ever replaced."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jsonl(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """One JSON object per line in a new folder; one folder per value of ``partition_by``.

    NULL fields are left out of the objects, as a document store returns
    absent fields.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """CSV with a header row in a new folder; one folder per ``partition_by`` value."""
    writer = df.write.option("header", True)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_address_set(addresses: DataFrame, path: str, per_line: int = 10000) -> int:
    """Save a distinct address set as lines of JSON arrays of strings.

    Addresses go to ``ceil(n / per_line)`` lines by a hash of the address, so a
    line holds about ``per_line`` addresses however large the set is, and a
    retried task rebuilds exactly the same lines.  Returns the number of
    addresses written.
    """
    distinct = addresses.select("address").where(F.col("address").isNotNull()).distinct()
    distinct = distinct.cache()
    try:
        n = distinct.count()
        lines = max(1, math.ceil(n / per_line))
        bucket = F.pmod(F.xxhash64("address"), F.lit(lines))
        grouped = distinct.groupBy(bucket.alias("line")).agg(
            F.to_json(F.sort_array(F.collect_list("address"))).alias("value")
        )
        grouped.select("value").write.text(path)
        return n
    finally:
        distinct.unpersist()
