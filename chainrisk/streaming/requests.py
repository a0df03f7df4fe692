"""Answering score requests as soon as their verdict exists.

Requests and predictions arrive as streams. Spark keeps, for each address, the
requests that wait and the predictions that may answer them, and wakes an address
when time has passed what it waits for. Time is the latest one seen in any record;
a third stream of clock readings moves it on when nothing else arrives.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chainrisk.functions.addresses import canonical_address
from chainrisk.functions.times import parse_wall_clock
from chainrisk.functions.verdicts import verdict
from chainrisk.session import run_dir
from chainrisk.sources.tables import read_table, table_path
from chainrisk.sources.topic import stream_path

LIMIT_DAYS = 7
_DAY = 86_400_000_000  # microseconds

ANSWER_SCHEMA = "request_id long, found boolean, prediction string, answered_at long"
# Waiting requests and known predictions, the latter in order of time with one for each time.
STATE_SCHEMA = "request_ids array<long>, received array<long>, times array<long>, predictions array<string>"


def _merged(times: list[int], predictions: list[str | None], new: Iterable[tuple[int, str | None]]) -> tuple[list, list]:
    """Predictions in order of time; of several at one time the smallest, NULL last."""
    best = dict(zip(times, predictions))
    for at, prediction in new:
        if at not in best or (prediction is None, prediction or "") < (best[at] is None, best[at] or ""):
            best[at] = prediction
    ordered = sorted(best)
    return ordered, [best[at] for at in ordered]


def answer_when_due(limit: int):
    """The function that Spark calls for each address with new records, or when its time has come."""

    def answer(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else ([], [], [], [])
        request_ids, received, times, predictions = (list(part) for part in held)
        for frame in frames:
            asked = frame["request_id"].notna()
            request_ids += frame.loc[asked, "request_id"].astype("int64").tolist()
            received += frame.loc[asked, "micros"].tolist()
            scored = frame[~asked]
            new = zip(scored["micros"].tolist(), (None if pd.isna(p) else p for p in scored["prediction"]))
            times, predictions = _merged(times, predictions, new)
        passed = state.getCurrentWatermarkMs() * 1000  # all records up to then have arrived
        answers, waiting, due = [], [], []
        for request_id, at in zip(request_ids, received):
            place = bisect_right(times, at)
            if place:  # the newest prediction before the request
                known, final, answered_at = place - 1, at, at
            elif times and times[0] <= at + limit:
                known, final, answered_at = 0, times[0], times[0]
            else:
                known, final, answered_at = None, at + limit, None
            if final < passed:
                answers.append((request_id, known is not None, None if known is None else predictions[known], answered_at))
            else:
                waiting.append((request_id, at))
                due.append(final)
        # Later requests need the newest prediction up to now, and all after it.
        kept = max(0, bisect_right(times, min([passed, *(at for _, at in waiting)])) - 1)
        state.update(([r for r, _ in waiting], [at for _, at in waiting], times[kept:], predictions[kept:]))
        if due:
            state.setTimeoutTimestamp(max(min(due), passed) // 1000 + 1)
        yield pd.DataFrame(answers, columns=["request_id", "found", "prediction", "answered_at"]).astype(
            {"request_id": "int64", "found": "bool", "prediction": "object", "answered_at": "Int64"}
        )

    return answer


def answer_stream(
    requests: DataFrame, predictions: DataFrame, clock: DataFrame, out: str, limit_days: int = LIMIT_DAYS, delay: str = "0 seconds"
) -> StreamingQuery:
    """Write the answers that are due to ``out``, each once, and stop; a later run goes on from there.

    ``requests`` has ``request_id, address, received_at``, ``predictions`` has
    ``address, prediction, timestamp``, and ``clock`` has ``at``. Records that come
    more than ``delay`` after newer ones are left out.
    """
    none = lambda kind: F.lit(None).cast(kind)
    asked = requests.select(canonical_address("address").alias("address"), F.col("received_at").alias("at"), "request_id", none("string").alias("prediction"))
    scored = predictions.select(canonical_address("address").alias("address"), parse_wall_clock("timestamp").alias("at"), none("long").alias("request_id"), "prediction")
    records = asked.union(scored).where("address IS NOT NULL AND at IS NOT NULL")
    ticks = clock.select(F.lit("").alias("address"), "at", none("long").alias("request_id"), none("string").alias("prediction"))
    timed = records.union(ticks).withWatermark("at", delay).withColumn("micros", F.unix_micros("at"))
    answers = timed.groupBy("address").applyInPandasWithState(
        answer_when_due(limit_days * _DAY), ANSWER_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = answers.writeStream.format("parquet").option("path", f"{out}/answers").option("checkpointLocation", f"{out}/checkpoint")
    return writer.outputMode("append").trigger(availableNow=True).start()


def read_answers(spark: SparkSession, requests: DataFrame, out: str) -> DataFrame:
    """One row for each request; those that are not answered, or have no valid address, are ``Not Found``."""
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(f"{out}/answers").where("found")
    label = verdict("prediction")
    status = F.when(F.col("found").isNull(), "Not Found").when(label.isNull(), "Error").otherwise("Completed")
    return requests.select("request_id").join(answers, "request_id", "left").select(
        "request_id", status.alias("status"), label.alias("verdict"), F.timestamp_micros("answered_at").alias("answered_at")
    )


def await_request_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all requests and predictions, with a clock reading at which every limit has passed."""
    out = run_dir(spark, "await_request_verdicts")
    requests, predictions = (read_table(spark, tables, name) for name in ("api_requests", "prediction_log"))
    times = requests.select(F.col("received_at").alias("at")).union(predictions.select(parse_wall_clock("timestamp")))
    times.select((F.max("at") + F.make_dt_interval(F.lit(LIMIT_DAYS + 1))).alias("at")).write.parquet(f"{out}/clock")
    arriving = lambda table, path: spark.readStream.schema(table.schema).parquet(stream_path(spark, path))
    answer_stream(
        arriving(requests, table_path(tables, "api_requests")),
        arriving(predictions, table_path(tables, "prediction_log")),
        spark.readStream.schema("at timestamp").parquet(f"{out}/clock"),
        out,
    ).awaitTermination()
    return read_answers(spark, requests, out)


AWAIT_REQUEST_VERDICTS_SQL = """
WITH r AS (SELECT request_id, received_at,
                  CASE WHEN regexp_full_match(address, '0[xX][0-9a-fA-F]{40}') THEN lower(address) END AS a FROM api_requests),
p AS (SELECT CASE WHEN regexp_full_match(address, '0[xX][0-9a-fA-F]{40}') THEN lower(address) END AS a, prediction,
             timezone('UTC', try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) AS t FROM prediction_log),
m AS (SELECT r.request_id, r.received_at, p.t, p.prediction,
             row_number() OVER (PARTITION BY r.request_id
                                ORDER BY p.t > r.received_at, abs(epoch_us(p.t) - epoch_us(r.received_at)), p.prediction NULLS LAST) AS n
      FROM r JOIN p ON p.a = r.a AND p.t <= r.received_at + INTERVAL 7 DAY)
SELECT r.request_id,
       CASE WHEN m.t IS NULL THEN 'Not Found' WHEN m.prediction IN ('0', '1') THEN 'Completed' ELSE 'Error' END AS status,
       CASE m.prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' END AS verdict,
       CASE WHEN m.t IS NOT NULL THEN greatest(r.received_at, m.t) END AS answered_at
FROM r LEFT JOIN m ON m.request_id = r.request_id AND m.n = 1
"""
