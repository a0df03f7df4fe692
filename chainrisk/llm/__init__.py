"""Preparation of text corpora for training language models.

Each module holds one operator: functions from DataFrame to DataFrame, and a
job of ``(spark, tables)`` that applies it to a whole table.  Nothing outside
this package imports it.
"""
