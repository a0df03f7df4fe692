"""Intermediate tables in the shared folder, so that nothing is computed twice or lost with an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainrisk.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the folder that ``spark.checkpoint.dir`` names and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
