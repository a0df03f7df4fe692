"""Changes between two small exports. The documents are made up for the test."""

from __future__ import annotations

from chainrisk.plans.store_changes import apply_changes, store_changes

SCHEMA = "_id string, n double, inner map<string, map<string, long>>, tags array<string>"


def test_values_are_compared_as_documents(spark):
    nan = float("nan")
    old = [("same", nan, {"a": {"x": 1, "y": 2}, "b": None}, None), ("null", None, {}, []), ("text", 1.0, None, ["a "]), ("gone", 1.0, None, None)]
    new = [("same", nan, {"b": None, "a": {"y": 2, "x": 1}}, None), ("null", 0.0, None, None), ("text", 1.0, None, ["a"]), ("here", None, None, None)]
    before, after = spark.createDataFrame(old + old[:1], SCHEMA), spark.createDataFrame(new + [(None, 1.0, None, None)], SCHEMA)
    changes = store_changes(before, after)
    found = {r._id: (r.change, r.fields) for r in changes.collect()}
    assert found == {"null": ("changed", ["inner", "n", "tags"]), "text": ("changed", ["tags"]), "gone": ("deleted", []), "here": ("added", [])}
    assert store_changes(before, before).isEmpty()
    assert store_changes(apply_changes(before, changes), after).isEmpty()
