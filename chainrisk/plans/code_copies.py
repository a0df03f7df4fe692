"""Contracts whose deployed code is nearly that of a contract judged RISKY."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.hexcode import is_valid_bytecode, strip_hex_prefix
from chainrisk.operators.similar_code import byte_sequences, similar_codes
from chainrisk.sinks.stored import stored

LEAST_BYTES = 40


def whole_bytes(bytecode: Column | str) -> Column:
    """The code's whole bytes as lower-case hex digits: no prefix, and no odd last digit."""
    digits = F.lower(strip_hex_prefix(bytecode))
    return F.left(digits, (F.length(digits) - F.length(digits) % 2).cast("int"))


def comparable_code(lookups: DataFrame) -> DataFrame:
    """``address, digits`` of looked-up contracts with valid code of at least 40 bytes."""
    code = lookups.where(is_valid_bytecode("bytecode")).select("address", whole_bytes("bytecode").alias("digits"))
    return code.where(F.length("digits") >= 2 * LEAST_BYTES)


def copies_of_risky_code(code: DataFrame, risky: DataFrame) -> DataFrame:
    """Every contract that isn't risky itself but has at least 90% similar code to one that is.

    ``code`` has ``address`` and ``digits``, ``risky`` one lower-case ``address`` per
    row. Each distinct code is compared once, however many contracts have it.
    """
    marked = code.join(risky.select(F.col("address").alias("key"), F.lit(True).alias("judged")), F.lower("address") == F.col("key"), "left")
    marked = marked.select("address", F.unhex("digits").alias("code"), F.unhex(F.sha2("digits", 256)).alias("id"), "judged")
    distinct = marked.groupBy("id").agg(
        F.first("code").alias("code"), F.min(F.when(F.col("judged"), F.col("address"))).alias("risky_address")
    )
    distinct = stored(distinct.select("id", "risky_address", byte_sequences(F.col("code")).alias("sequences")), "distinct-codes")
    known = distinct.where("risky_address IS NOT NULL")
    near = similar_codes(distinct.where("risky_address IS NULL"), known)
    addresses = known.select(F.col("id").alias("known_id"), "risky_address")
    same = known.select("id", "risky_address", F.lit(1.0).alias("similarity"))
    matches = near.join(addresses, "known_id").select("id", "risky_address", "similarity").union(same)
    return marked.where("judged IS NULL").join(matches, "id").select("address", "risky_address", "similarity")
