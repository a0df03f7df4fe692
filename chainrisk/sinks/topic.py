"""Publishing contract messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(df: DataFrame, path: str | None = None, fmt: str = "text", **options: str) -> None:
    """Send each row's ``value`` (JSON text) as one unkeyed message.

    ``fmt="kafka"`` writes to the topic named in ``options`` (``topic`` and
    ``kafka.bootstrap.servers``); the default ``text`` appends the messages as
    UTF-8 lines under ``path``, one message per line, for offline use.
    """
    if fmt == "kafka":
        df.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
            **options
        ).save()
        return
    df.select(F.col("value").cast("string").alias("value")).write.mode("append").format(fmt).options(
        **options
    ).save(path)
