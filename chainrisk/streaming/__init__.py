"""Structured Streaming jobs over the contract topic.

Every job takes a checkpoint location, so a restart resumes after the last
committed micro-batch.  Sinks are idempotent per batch id: the archive uses
Spark's file sink and its commit log; the other jobs write each micro-batch to
its own ``batch_id=N`` folder with overwrite, so a retried batch replaces its
earlier attempt instead of adding a copy.
"""
