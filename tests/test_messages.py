"""Decoding, encoding and checking contract messages."""

from __future__ import annotations

import json
import os

import pandas as pd

from chainrisk.functions.messages import decode_value, encode_value, is_json_object

BIG = str(2**256 - 1)


def decode_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    out = df.select("i", is_json_object("value").alias("ok"), decode_value("value").alias("m")).orderBy("i")
    return [(r.ok, r.m.asDict(recursive=True) if r.m is not None else None) for r in out.collect()]


def test_decode_rules(spark):
    values = [
        b'{"supply": 0, "extra": 1, "address": "0xA", "tx": [{"hash": "h", "blockNumber": 5, "x": 1}]}',
        ('{"supply": "%s", "address": "café"}' % BIG).encode(),
        b'{"address": "0xA", "bytecode": "0x60',
        b"",
        b'{"address": "bad\xff"}',
        b"[1, 2]",
    ]
    out = decode_all(spark, values)
    ok, first = out[0]
    assert ok and first["supply"] == "0" and first["address"] == "0xA" and first["itx"] is None
    assert first["tx"][0]["blockNumber"] == "5" and first["tx"][0]["hash"] == "h"
    assert out[1][1]["supply"] == BIG and out[1][1]["address"] == "café"
    for ok, m in out[2:]:
        assert not ok
        assert m is None or all(v is None for v in m.values())


def test_numbers_keep_their_text(spark):
    # Made up for the test: numbers in every place, and text that looks like a field.
    written = r'''{"supply": 1.50e3, "timestamp":-0.10, "other": 2.50, "address": "a \\\"supply\": 1.50 \\", "tx": [{"value": 1E+2, "input": ": 7.0"}]}'''
    out = decode_all(spark, [written.encode(), b'{"supply": 1.5.5}', b'{"supply": 01.5}', b'{"supply": 1.50, "address": "\x02"}'])
    m = out[0][1]
    assert (m["supply"], m["timestamp"], m["address"]) == ("1.50e3", "-0.10", json.loads(written)["address"])
    assert (m["tx"][0]["value"], m["tx"][0]["input"]) == ("1E+2", ": 7.0")
    assert all(not ok and (m is None or not any(m.values())) for ok, m in out[1:])
