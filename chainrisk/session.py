"""Session settings and the shared working folder.

Jobs that write intermediate tables, models or stream checkpoints put them
under the folder that ``spark.checkpoint.dir`` names. It must be set when the
session starts and lie on a file system that all executors share (HDFS, an
object store; any folder in local mode).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets Spark cut a per-key "first n" to n rows per key before the shuffle,
    # also for the explorer's 10,000-row history pages.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chainrisk", **conf: str) -> SparkSession:
    """Create or get a session with :data:`DEFAULT_CONF` plus ``conf``.

    A session that runs already takes over the SQL settings only.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error if the session has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/chainrisk/{job}/{uuid.uuid4().hex}"
