"""Jobs that write outputs: what they write equals the query results."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainrisk.plans import discovery, extraction, results
from chainrisk.functions.messages import decode_value
from chainrisk.sinks.files import write_address_set
from chainrisk.sinks.keyed_index import KeyedIndex
from chainrisk.sources.documents import read_address_set
from chainrisk.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_address_set_round_trip(spark, scratch):
    addresses = spark.createDataFrame([(f"0x{i:040x}",) for i in range(25)] + [(None,), ("0x1",)], "address string")
    n = write_address_set(addresses, f"{scratch}/set", per_line=4)
    back = read_address_set(spark, f"{scratch}/set")
    assert n == 26 and back.count() == 26
    assert same(back, addresses.where("address IS NOT NULL").distinct())
    assert spark.read.text(f"{scratch}/set").count() == 7


def test_extraction_stages(spark, sf001, scratch):
    wallets = extraction.run_extract_wallets(spark, sf001, scratch)
    activity = extraction.run_extract_chain_activity(spark, sf001, wallets["wallet_addresses"], scratch)
    txs = extraction.extract_wallet_transactions(spark, sf001)
    written = spark.read.schema(txs.drop("chain_id").schema.add("chain_id", "string")).json(activity["transactions"])
    assert same(written.select(*txs.columns), txs)
    contracts = extraction.run_extract_contracts(spark, sf001, scratch)
    path = extraction.run_extract_contract_transfers(spark, sf001, contracts["contract_addresses"], scratch)
    transfers = extraction.extract_contract_transfers(spark, sf001)
    csv = spark.read.option("header", True).schema(transfers.drop("chain_id").schema.add("chain_id", "string")).csv(path)
    assert same(csv.select(*transfers.columns), transfers)


def test_index_versions_are_never_overwritten(spark, sf001, scratch):
    log = read_table(spark, sf001, "prediction_log")
    older = log.where(F.col("timestamp") < "2023-12-01")
    first = results.update_prediction_index(spark, f"{scratch}/index", older)
    before = KeyedIndex(spark, f"{scratch}/index").read(first)
    kept = before.collect()
    second = results.update_prediction_index(spark, f"{scratch}/index", log.exceptAll(older))
    assert KeyedIndex(spark, f"{scratch}/index").versions() == [first, second]
    assert before.collect() == kept
    assert same(KeyedIndex(spark, f"{scratch}/index").read(), results.upsert_prediction_index(spark, sf001))


def test_published_messages_decode(spark, sf001, scratch):
    messages = discovery.discover_new_contracts(spark, sf001, f"{scratch}/topic")
    values = spark.read.text(f"{scratch}/topic")
    decoded = values.select(decode_value(F.col("value").cast("binary")).alias("m")).select("m.*")
    assert same(decoded, messages)
    built = discovery.newest_contract_messages(spark, sf001)
    assert same(decoded.drop("timestamp"), built.select(decoded.columns).drop("timestamp"))


def test_verdict_flips_hot_address_spans_partitions(spark, scratch):
    import random

    rng = random.Random(3)
    hot = "0x" + "ab" * 20
    rows = []
    for i in range(400):
        ts = f"2023-11-{1 + i // 24:02d} {i % 24:02d}:00:00.000000"
        rows.append((str(i), hot.upper() if i % 5 == 0 else hot, [], rng.choice(["0", "1", "1", "2", None]), i % 3, 0, ts))
    cold = "0x" + "cd" * 20
    rows += [("0", cold, [], "0", 1, 0, "2023-11-01 00:00:00.000000"), ("0", cold, [], "1", 1, 0, "2023-11-02 00:00:00.000000")]
    schema = ("supply string, address string, TxList array<string>, prediction string, num_transactions int, "
              "num_internal_transactions int, timestamp string")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/prediction_log.parquet")
    labelled = [r[3] for r in rows[:400] if r[3] in ("0", "1")]
    want_flips = sum(1 for a, b in zip(labelled, labelled[1:]) if a != b)
    got = {r.address: (r.scorings, r.flips, r.last_prediction) for r in results.verdict_flips(spark, scratch).collect()}
    assert got == {hot: (400, want_flips, labelled[-1]), cold: (2, 1, "1")}
