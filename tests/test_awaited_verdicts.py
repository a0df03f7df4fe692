"""Requests get one answer each, also when the stream stops and starts again."""

from __future__ import annotations

import datetime

import pytest

from chainrisk.streaming import requests as waiting
from tests.compare import assert_same_rows

ADDRESS = "0x" + "ab" * 20
REQUESTS, PREDICTIONS = "request_id long, address string, received_at timestamp", "address string, prediction string, timestamp string"


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_whole_tables(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    assert_same_rows(waiting.await_request_verdicts(spark, tables), tables, waiting.AWAIT_REQUEST_VERDICTS_SQL)


def test_answers_come_once_and_when_due(spark, scratch):
    """Requests and predictions are made up for the test."""
    day = lambda n: datetime.datetime(2024, 1, n)

    def arrive(requests=(), predictions=(), clock=None):
        spark.createDataFrame(list(requests), REQUESTS).write.mode("append").parquet(f"{scratch}/requests")
        spark.createDataFrame(list(predictions), PREDICTIONS).write.mode("append").parquet(f"{scratch}/predictions")
        spark.createDataFrame([(clock,)] if clock else [], "at timestamp").write.mode("append").parquet(f"{scratch}/clock")
        streams = [
            spark.readStream.schema(schema).parquet(f"{scratch}/{name}")
            for name, schema in (("requests", REQUESTS), ("predictions", PREDICTIONS), ("clock", "at timestamp"))
        ]
        waiting.answer_stream(*streams, f"{scratch}/out").awaitTermination()
        rows = spark.read.schema(waiting.ANSWER_SCHEMA).parquet(f"{scratch}/out/answers").collect()
        return sorted((r.request_id, r.prediction) for r in rows)

    other = "0x" + "cd" * 20
    assert arrive([(1, ADDRESS, day(2)), (2, other, day(2))], [(ADDRESS.upper().replace("0X", "0x"), "0", "2024-01-01 00:00:00")]) == []
    assert arrive(clock=day(3)) == [(1, "0")]
    assert arrive(predictions=[(other, "1", "2024-01-04 00:00:00.5"), (other, "0", "2024-01-05 00:00:00")], clock=day(6)) == [(1, "0"), (2, "1")]
    assert arrive([(3, other, day(7)), (4, "0x" + "ef" * 20, day(7))], clock=day(8)) == [(1, "0"), (2, "1"), (3, "0")]
    assert arrive(clock=day(20)) == [(1, "0"), (2, "1"), (3, "0"), (4, None)]
    everyone = spark.createDataFrame([(i,) for i in range(1, 6)], "request_id long")
    found = waiting.read_answers(spark, everyone, f"{scratch}/out").collect()
    assert {r.request_id: r.status for r in found} == {1: "Completed", 2: "Completed", 3: "Completed", 4: "Not Found", 5: "Not Found"}
