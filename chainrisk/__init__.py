"""Blockchain wallet, contract and risk-scoring jobs on Apache Spark.

The package is organised by role:

* ``chainrisk.functions`` -- ``Column -> Column`` helpers (addresses, hex code,
  JSON messages, maps, times, verdicts).
* ``chainrisk.operators`` -- ``DataFrame -> DataFrame`` building blocks
  (selection, de-duplication, per-key limits, enrichment, features, model).
* ``chainrisk.sources`` / ``chainrisk.sinks`` -- connectors for tables, document
  exports, JDBC, the contract topic, JSON lines, CSV, address sets and keyed
  snapshots.
* ``chainrisk.plans`` -- end-to-end batch jobs; each ``name(spark, tables)``
  function reads the named input tables under ``tables`` and returns the job's
  result as a DataFrame, and ``run_*`` functions also write it.
* ``chainrisk.streaming`` -- Structured Streaming jobs over the contract topic.

No Spark session is created at import time.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
