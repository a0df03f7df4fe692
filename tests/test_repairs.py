"""Edges of history, decoding, index versions, sketches and the working folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainrisk.functions.messages import decode_value
from chainrisk.operators.enrich import build_messages
from chainrisk.session import shared_dir


def test_messages_keep_history_of_high_blocks(spark):
    contracts = spark.createDataFrame([("0xa",)], "address string")
    lookups = spark.createDataFrame(
        [], "address string, bytecode string, supply_status string, supply_result string, fetched_at timestamp"
    )
    rows = [("0xA", "tx", str(block), "1", f"h{block}", "f", "t", "0", "0x") for block in (99_999_999, 100_000_000)]
    names = "address kind blockNumber timeStamp hash from to value input".split()
    history = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    (message,) = build_messages(contracts, lookups, history).collect()
    assert [t["blockNumber"] for t in message["tx"]] == ["99999999", "100000000"]


@pytest.mark.parametrize(
    "value, address",
    [
        ('{"address":"0xA"}', "0xA"),
        (' {"address":"0xA"} \n', "0xA"),
        ('{"address":"0xA"} trailing', None),
        ('{"address":"0xA"}{"address":"0xB"}', None),
        ('{"address":"0xA"},{"address":"0xB"}', None),
        ("{'address':'0xA'}", None),
        ('["0xA"]', None),
        ("", None),
    ],
)
def test_only_a_single_json_object_decodes(spark, value, address):
    row = spark.createDataFrame([(value,)], "value string").select(decode_value("value").alias("m")).first()
    assert (row["m"]["address"] if row["m"] else None) == address


def test_sketch_keeps_small_groups_within_the_bound(spark):
    groups = spark.range(20_000 * 39).select((F.col("id") % 20_000).alias("g"), F.xxhash64("id").cast("string").alias("v"))
    counts = groups.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 14)).alias("n"))
    assert counts.where("abs(n - 39) > 0.05 * 39").count() == 0


def test_working_folder_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")

    class WithoutFolder:
        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(WithoutFolder)
