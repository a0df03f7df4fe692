"""A table with one row per key that is updated in part.

Rows lie in buckets by a hash of their key. An update writes only the buckets that
its records fall in, as the next version of the table. Of two writers at the same
time, the second one merges its records into the first one's version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainrisk.sinks.versions import Versions


class KeyedIndex:
    """The index under ``root``; ``buckets`` counts for a new one only."""

    def __init__(self, spark: SparkSession, root: str, key: str = "address", buckets: int = 64):
        self._spark, self._root, self._key, self._buckets = spark, root.rstrip("/"), key, buckets
        self._versions = Versions(spark, root)

    def versions(self) -> list[int]:
        return self._versions.numbers()

    def _bucket(self, key: Column, version: dict | None) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(version["buckets"] if version else self._buckets)).cast("int")

    def _rows(self, version: dict, buckets: list[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        paths = [f"{self._root}/{version['folders'][b]}" for b in buckets if b in version["folders"]]
        return self._spark.read.schema(schema).parquet(*paths) if paths else self._spark.createDataFrame([], schema)

    def read(self, number: int | None = None) -> DataFrame:
        """All rows of a version, the newest unless ``number`` is given."""
        version = self._versions.newest()[1] if number is None else self._versions.read(number)
        if version is None:
            raise FileNotFoundError(f"no index under {self._root}")
        return self._rows(version, list(version["folders"]))

    def read_key(self, value: str) -> DataFrame:
        """The row of one key, from its bucket alone."""
        version = self._versions.newest()[1]
        if version is None:
            raise FileNotFoundError(f"no index under {self._root}")
        bucket = self._spark.range(1).select(self._bucket(F.lit(value), version)).first()[0]
        return self._rows(version, [str(bucket)]).where(F.col(self._key) == value)

    def merge(self, records: DataFrame, one_per_key: Callable[[DataFrame], DataFrame]) -> int:
        """Write the next version: present rows and ``records``, of which ``one_per_key`` keeps one for each key.

        Records without a key are left out. Returns the version's number, which
        stays as it is when there are no records.
        """
        records = records.where(F.col(self._key).isNotNull())
        while True:
            number, version = self._versions.newest()
            bucket = self._bucket(F.col(self._key), version)
            touched = [str(row[0]) for row in records.select(bucket).distinct().collect()]
            if not touched:
                return number
            together = self._rows(version, touched).unionByName(records) if version else records
            merged = one_per_key(together)
            folder = f"data/{uuid.uuid4().hex}"
            merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self._root}/{folder}")
            written = {b: f"{folder}/bucket={b}" for b in touched}
            following = {
                "buckets": version["buckets"] if version else self._buckets,
                "schema": merged.schema.jsonValue(),
                "folders": (version["folders"] if version else {}) | written,
            }
            if self._versions.add(number + 1, following):
                return number + 1
