"""The keyed index: partial updates, writers at the same time, and lookups of one key."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainrisk.plans.results import PREDICTION_COLUMNS, contract_verdict_lookup, indexed_verdict, update_prediction_index
from chainrisk.sinks.keyed_index import KeyedIndex
from chainrisk.sinks.versions import create_once
from chainrisk.sources.tables import read_table


def _record(spark, prediction, day, address="0x" + "a" * 40):
    values = {"prediction": prediction, "timestamp": f"2024-01-0{day} 00:00:00.000000", "TxList": ["1"]}
    values |= {"supply": "0", "num_transactions": 1, "num_internal_transactions": 0}
    types = {"TxList": "array<string>", "num_transactions": "int", "num_internal_transactions": "int"}
    schema = "address string, " + ", ".join(f"{c} {types.get(c, 'string')}" for c in PREDICTION_COLUMNS)
    return spark.createDataFrame([(address, *(values[c] for c in PREDICTION_COLUMNS))], schema)


def _folders(index: KeyedIndex, number: int) -> set[str]:
    return {f.rpartition("/")[0] for f in index.read(number).inputFiles()}


def _largest(rows):
    return rows.groupBy("address").agg(F.max("n").alias("n"))


def test_an_update_writes_only_the_buckets_it_touches(spark, scratch):
    index = KeyedIndex(spark, scratch, buckets=16)
    rows = spark.range(500).select(F.col("id").cast("string").alias("address"), F.lit(1).alias("n"))
    first = index.merge(rows, _largest)
    second = index.merge(rows.where("address IN ('7', '9')").withColumn("n", F.lit(2)), _largest)
    assert len(_folders(index, first)) == 16 and len(_folders(index, first) & _folders(index, second)) >= 14
    assert {r.address: r.n for r in index.read().collect()} == {str(i): 2 if i in (7, 9) else 1 for i in range(500)}
    assert index.read(first).agg(F.sum("n")).first()[0] == 500
    assert index.merge(rows.where("false"), _largest) == second


def test_a_key_is_read_from_its_bucket(spark, scratch):
    index = KeyedIndex(spark, scratch, buckets=8)
    index.merge(spark.range(100).select(F.col("id").cast("string").alias("address"), F.lit(1).alias("n")), _largest)
    found = index.read_key("42")
    assert len({f.rpartition("/")[0] for f in found.inputFiles()}) == 1
    assert [r.address for r in found.collect()] == ["42"] and not index.read_key("no such key").collect()


def test_no_update_is_lost_between_two_writers(spark, scratch):
    one, other = (KeyedIndex(spark, scratch, buckets=4) for _ in range(2))
    row = lambda address, n: spark.createDataFrame([(address, n)], "address string, n int")
    one.merge(row("a", 1), _largest)
    meanwhile = [row("a", 3), row("b", 1)]

    def interrupted(rows):
        if meanwhile:
            other.merge(meanwhile.pop(), _largest)
        return _largest(rows)

    assert one.merge(row("a", 2), interrupted) == 4
    assert sorted(map(tuple, one.read().collect())) == [("a", 3), ("b", 1)]


def test_a_file_is_created_once(spark, scratch):
    assert create_once(spark, f"{scratch}/x", "first") and not create_once(spark, f"{scratch}/x", "second")
    assert [r.value for r in spark.read.text(scratch).collect()] == ["first"]


def test_repeated_and_late_predictions_change_nothing(spark, scratch):
    for prediction, day in (("0", 1), ("0", 3), ("1", 2), ("0", 3)):
        update_prediction_index(spark, scratch, _record(spark, prediction, day))
    update_prediction_index(spark, scratch, _record(spark, "1", 4, "no address"))
    (row,) = KeyedIndex(spark, scratch).read().collect()
    assert (row["prediction"], row["timestamp"][:10]) == ("0", "2024-01-03")


def test_indexed_verdicts_are_those_of_the_log(spark, odd, scratch):
    log = read_table(spark, odd, "prediction_log")
    update_prediction_index(spark, scratch, log)
    asked = [r.address for r in log.select("address").where("address IS NOT NULL").distinct().limit(5).collect()]
    for address in [*asked, "0x" + "0" * 40, "nonsense"]:
        assert indexed_verdict(spark, scratch, address).collect() == contract_verdict_lookup(spark, odd, address).collect()
