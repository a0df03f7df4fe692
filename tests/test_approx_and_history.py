"""Approximate dashboards within their error bounds; histories and discovery against brute force."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from chainrisk.functions.messages import decode_value
from chainrisk.operators.enrich import encode_messages
from chainrisk.operators.rows import first_n_per_key
from chainrisk.plans import chain_stats, contracts, discovery
from chainrisk.sources.tables import read_table


def within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approx_senders(spark, sf001, odd):
    for tables in (sf001, odd):
        txs = read_table(spark, tables, "chain_transactions")
        exact = {
            (r.chain_id, r.day): r.n
            for r in txs.groupBy("chain_id", F.to_date(F.timestamp_seconds("block_timestamp")).alias("day"))
            .agg(F.countDistinct("from_address").alias("n"))
            .collect()
        }
        approx = {(r.chain_id, r.day): r.approx_senders for r in chain_stats.approx_daily_active_senders(spark, tables).collect()}
        assert set(exact) == set(approx)
        assert all(within(approx[k], exact[k]) for k in exact)


def test_approx_counterparties(spark, odd):
    exact = {r.address: r.counterparties for r in contracts.contract_history_spans(spark, odd).collect()}
    approx = {r.address: r.approx_counterparties for r in contracts.approx_contract_counterparties(spark, odd).collect()}
    assert set(exact) == set(approx)
    assert all(within(approx[a], exact[a]) for a in exact)


def test_gas_quantiles_rank_bounds(spark, odd):
    pdf = read_table(spark, odd, "chain_transactions").distinct().toPandas()
    pdf["day"] = pd.to_datetime(pdf.block_timestamp, unit="s").dt.date
    for r in chain_stats.gas_price_quantiles(spark, odd).collect():
        g = pdf[(pdf.chain_id == r.chain_id) & (pdf.day == r.day)].gas_price
        assert r.rows == len(g) and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in set(g)
            assert (g < v).sum() <= (q + 0.01) * len(g) and (g <= v).sum() >= (q - 0.01) * len(g)


def test_first_n_per_key_hot_key(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = first_n_per_key(df, ["k"], [F.col("v").desc()], 7, salt_buckets=8)
    result = sorted((r.k, r.seq, r.v) for r in got.collect())
    assert result == sorted([("hot", i + 1, 499 - i) for i in range(7)] + [("cold", i + 1, 2 - i) for i in range(3)])


def test_nest_history_matches_page(spark, odd):
    page = contracts.earliest_history(spark, odd).toPandas()
    nested = {r.address: r for r in contracts.nest_history(spark, odd).collect()}
    assert set(nested) == set(page.address)
    for address, g in page.groupby("address"):
        for kind in ("tx", "itx"):
            rows = g[g.kind == kind].sort_values("seq")
            assert [e.hash for e in getattr(nested[address], kind)] == list(rows.hash)


def test_discover_new_contracts(spark, sf001):
    newest = contracts.newest_creations(spark, sf001).where(F.col("contract").isNotNull()).collect()
    msgs = {r.address: r for r in discovery.discover_new_contracts(spark, sf001).collect()}
    assert sorted(msgs) == sorted(r.contract for r in newest)
    nested = {r.address: r for r in contracts.nest_history(spark, sf001).collect()}
    lookups = {r.address.lower(): r for r in read_table(spark, sf001, "contract_lookups").collect()}
    for address, m in msgs.items():
        n = nested.get(address)
        assert [e.hash for e in m.tx] == ([e.hash for e in n.tx] if n else [])
        look = lookups.get(address)
        assert m.bytecode == ((look.bytecode if look else None) or "0x")
        assert m.supply == (look.supply_result if look is not None and look.supply_status == "1" else "0")
    values = encode_messages(discovery.discover_new_contracts(spark, sf001)).select("value")
    decoded = values.select(decode_value(F.col("value").cast("binary")).alias("m")).select("m.address")
    assert sorted(r.address for r in decoded.collect()) == sorted(msgs)


def test_backfill_covers_every_creation(spark, sf001):
    creations = contracts.contract_creations(spark, sf001)
    want = {
        r.c for r in creations.where((F.col("chain_id") == "0x38") & F.col("contract").isNotNull())
        .select(F.lower("contract").alias("c")).collect()
    }
    got = [r.address for r in discovery.backfill_contract_messages(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_scheduled_runs_brute_force(spark, sf001):
    n, interval = 5, 86400
    got = discovery.scheduled_discovery_runs(spark, sf001, n=n, interval=interval).toPandas()
    creations = contracts.contract_creations(spark, sf001).where(F.col("chain_id") == "0x38").toPandas()
    first = -(-creations.block_timestamp.min() // interval) * interval
    last = -(-creations.block_timestamp.max() // interval) * interval
    for run in range(first, last + interval, interval):
        seen = creations[creations.block_timestamp <= run].sort_values(
            ["block_number", "transaction_index", "hash"], ascending=[False, True, True]
        )
        want = list(seen.hash[:n])
        at = got[got.run_at == pd.Timestamp(run, unit="s")].sort_values("rank")
        assert list(at.hash) == want
        assert list(at["rank"]) == list(range(1, len(want) + 1))
    sent = got[got.message.notna()].sort_values("run_at")
    assert list(sent.run_at) == list(got.dropna(subset="contract").groupby("contract").run_at.min().loc[sent.contract])
    assert sorted(sent.contract) == sorted(got.contract.dropna().unique())
    built = {r.address: r for r in discovery.backfill_contract_messages(spark, sf001).collect()}
    for r in sent.itertuples():
        message = json.loads(r.message)
        assert message["timestamp"] == f"{r.run_at:%Y-%m-%d %H:%M:%S.%f}" and message["supply"] == built[r.contract].supply
        assert [x["hash"] for x in message["tx"]] == [x.hash for x in built[r.contract].tx]


def test_submit_publishes_only_submitted(spark, sf001):
    statuses = discovery.submit_score_requests(spark, sf001).collect()
    submitted = {r.address.lower() for r in statuses if r.status == "submitted"}
    msgs = [r.address for r in discovery.submitted_messages(spark, sf001).collect()]
    assert len(msgs) == len(set(msgs)) and set(msgs) == submitted
