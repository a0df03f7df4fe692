"""Numbered versions of a table, each one small file that says which folders hold the table's parts.

A writer puts new parts into new folders and then creates the next version's file.
Readers see the old version until that file exists. Of two writers that take the
same number, the second one finds it taken and starts again from the first one's
version. Folders of older versions stay, so readers that began with them can finish.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from chainrisk.sinks.snapshots import file_system


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file, unless one of that name exists; returns whether it was written.

    It appears whole, by a rename that refuses to replace a file.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, target = file_system(spark, path)
    target = fs.makeQualified(target)
    draft = jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    keep_existing = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    keep_existing[0] = getattr(jvm.org.apache.hadoop.fs.Options.Rename, "NONE")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, target, keep_existing)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        return False
    return True


class Versions:
    """The versions of the table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._folder = spark, f"{root.rstrip('/')}/versions"

    def numbers(self) -> list[int]:
        fs, folder = file_system(self._spark, self._folder)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name) for name in names if name.isdigit())

    def read(self, number: int) -> dict:
        fs, path = file_system(self._spark, f"{self._folder}/{number:012d}")
        stream = fs.open(path)
        try:
            return json.loads(self._spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def newest(self) -> tuple[int, dict | None]:
        """The newest version's number and content; 0 and None before the first one."""
        numbers = self.numbers()
        return (numbers[-1], self.read(numbers[-1])) if numbers else (0, None)

    def add(self, number: int, content: dict) -> bool:
        """Create version ``number``, unless another writer has done so."""
        return create_once(self._spark, f"{self._folder}/{number:012d}", json.dumps(content))
