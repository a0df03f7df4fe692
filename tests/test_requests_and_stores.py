"""Answering requests, comparing models, and loading one document store per chain."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chainrisk.functions.addresses import canonical_address
from chainrisk.plans import answering, results
from chainrisk.plans.stores import load_stores, read_chain_table
from chainrisk.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_every_request_gets_one_answer(spark, dataset, request):
    tables = request.getfixturevalue(dataset)
    answers = answering.answer_score_requests(spark, tables).collect()
    submitted = {r.request_id: r.status for r in results.request_status(spark, tables).collect()}
    logged = {r.request_id: r.verdict for r in results.resolve_request_results(spark, tables).collect()}
    assert sorted(r.request_id for r in answers) == sorted(submitted)
    for r in answers:
        if submitted[r.request_id] == "submitted":
            assert (r.status == "scored" and r.verdict in ("RISKY", "SAFE")) or (r.status == "failed" and r.verdict is None)
        else:
            assert (r.status, r.verdict) == (submitted[r.request_id], logged[r.request_id])
    asked = read_table(spark, tables, "api_requests").select("request_id", canonical_address("address").alias("a"))
    address = {r.request_id: r.a for r in asked.collect()}
    given = {(address[r.request_id], r.status, r.verdict) for r in answers if address[r.request_id]}
    assert len(given) == len({a for a, _, _ in given})


def test_loading_a_store_again_replaces_its_rows(spark, scratch):
    # Documents made up for this test.
    old = [{"hash": "a", "block_timestamp": 0, "value": "9" * 78}, {"hash": "b", "to_address": ""}]
    write = lambda name, docs: spark.createDataFrame([(json.dumps(d),) for d in docs], "value string").write.text(f"{scratch}/{name}")
    write("first", [*old, old[0]])
    write("second", old[1:])
    write("other", [{"hash": "c", "block_timestamp": 86_400}])
    root = f"{scratch}/table"
    load_stores(spark, {"0x1": f"{scratch}/first", "0x38": f"{scratch}/other"}, root)
    columns = ["chain_id", F.col("day").cast("string").alias("day"), "hash", "to_address", "value"]
    read = lambda: {tuple(r) for r in read_chain_table(spark, root, ["0x1", "0x38", "0x89"]).select(columns).collect()}
    other = ("0x38", "1970-01-02", "c", None, None)
    assert read() == {("0x1", "1970-01-01", "a", None, "9" * 78), ("0x1", None, "b", "", None), other}
    load_stores(spark, {"0x1": f"{scratch}/second"}, root)
    assert read() == {("0x1", None, "b", "", None), other}
