"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainrisk.functions.addresses import canonical_address, is_blank
from chainrisk.functions.hexcode import code_length_bytes, is_valid_bytecode
from chainrisk.functions.maps import active_since, has_any_key, value_total
from chainrisk.functions.verdicts import verdict
from chainrisk.operators.selection import is_creation

FEATURE_BYTES = [0x55, 0x50, 0x52, 0x90, 0x00, 0x88, 0xF3, 0x91, 0x8B, 0x56]


def test_invalid_code_is_rejected(spark):
    df = spark.createDataFrame([(None,), ("0xzz",), ("0X60",), ("0x60 ",), ("0x60",)], "bytecode string")
    assert [r[0] for r in df.select(is_valid_bytecode("bytecode")).collect()] == [
        False, False, False, False, True,
    ]


def test_code_length(spark):
    df = spark.createDataFrame([("0x550",), ("0x",), ("abcd",), (None,)], "b string")
    assert [r[0] for r in df.select(code_length_bytes("b")).collect()] == [2, 0, 2, None]


def test_canonical_address(spark):
    good = "0x" + "aB" * 20
    rows = [(good,), ("0X" + "ab" * 20,), (" " + good,), (good + "\n",), ("0x" + "ab" * 19,), ("",), (None,),
            ("0x" + "a" * 39 + "٣",)]
    df = spark.createDataFrame(rows, "a string")
    out = [r[0] for r in df.select(canonical_address("a")).collect()]
    assert out == ["0x" + "ab" * 20, "0x" + "ab" * 20, None, None, None, None, None, None]
    again = df.select(canonical_address(canonical_address("a"))).collect()
    assert [r[0] for r in again] == out


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "a string")
    assert [r[0] for r in df.select(is_blank("a")).collect()] == [True, True, False, False]


def test_active_since_compares_integers(spark):
    rows = [({"999": 1, "1696896000": 2},), ({"1696895999": 1},), ({},), ({"undefined": 1, "0001696896000": 1},)]
    df = spark.createDataFrame(rows, "m map<string,bigint>")
    assert [r[0] for r in df.select(active_since("m", 1696896000)).collect()] == [True, False, False, True]


def test_value_total_and_keys(spark):
    rows = [({"a": 0, "b": 0},), ({},), ({"a": 0, "b": 1},), ({"a": None, "b": 2},)]
    df = spark.createDataFrame(rows, "m map<string,bigint>")
    assert [r[0] for r in df.select(value_total("m") != 0).collect()] == [False, False, True, True]
    maps = spark.createDataFrame([({"0x38": None},), ({"0xfa": {"d": 1}},)], "m map<string,map<string,bigint>>")
    assert [r[0] for r in maps.select(has_any_key("m", ("0x1", "0x38", "0x89"))).collect()] == [True, False]


def test_creation_rule(spark):
    rows = [(None, "0x6080"), (None, "0x"), ("", "0x6080"), ("0xabc", "0x6080")]
    df = spark.createDataFrame(rows, "to_address string, input string")
    assert [r[0] for r in df.select(is_creation()).collect()] == [True, False, False, False]


def test_verdict(spark):
    df = spark.createDataFrame([("0",), ("1",), ("2",), (None,)], "p string")
    assert [r[0] for r in df.select(verdict("p")).collect()] == ["RISKY", "SAFE", None, None]


def test_distinct_rows_fingerprint_keeps_null_placement(spark):
    from chainrisk.operators.rows import distinct_rows

    # (NULL, "x") and ("x", NULL) differ only in where the NULL sits.
    rows = [("k", None, "x"), ("k", "x", None), ("k", None, "x"), ("k", "y", "z")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    assert distinct_rows(df, ["k"]).count() == 3
    assert distinct_rows(df).count() == 3
