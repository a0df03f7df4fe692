"""Null, absent and unknown fields stay apart. The documents are made up for the test."""

from __future__ import annotations

from pyspark.sql.types import StructType

from chainrisk.plans.document_stores import field_report, load_document_store, read_document_table


def test_nothing_a_document_says_is_lost(spark, scratch):
    schema = StructType.fromDDL("_id string, n bigint, m map<string, bigint>")
    lines = ['{"_id": "1", "n": null, "m": {}, "extra": {"a": [1, null]}}', '{"_id": "2", "n": 5, "odd": null}', "{cut short", '{"_id": "3", "n": "five"}']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/store")
    for _ in range(2):  # the second load replaces the first one's rows
        load_document_store(spark, f"{scratch}/store", schema, f"{scratch}/table")
    table = read_document_table(spark, f"{scratch}/table", schema)
    assert sorted(map(tuple, table.collect()), key=str) == sorted([
        ("1", None, {}, ["n"], {"extra": '{"a":[1,null]}'}, None),
        ("2", 5, None, [], {"odd": None}, None),
        (None, None, None, None, None, "{cut short"),
        ("3", None, None, [], {"n": "five"}, None),
    ], key=str)
    report = {(r.field, r.in_schema): (r.documents, r.nulls) for r in field_report({"s": table}).collect()}
    assert report == {("_id", True): (3, 0), ("n", True): (3, 1), ("m", True): (1, 0), ("extra", False): (1, 0), ("odd", False): (1, 1)}
