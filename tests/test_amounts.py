"""Exact totals against Python integers."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from chainrisk.plans import exposure
from chainrisk.sources.tables import read_table


def amount(text: str | None) -> int:
    return int(text) if text and text.isascii() and text.isdigit() else 0


def expected(rows: list[dict]) -> dict[tuple, tuple[str, str, str]]:
    received, sent = defaultdict(int), defaultdict(int)
    for r in rows:
        for holder, sums in ((r["to_address"], received), (r["from_address"], sent)):
            if holder:
                key = r["chain_id"], r["contract_address"].lower(), holder.lower()
                sums[key] += amount(r["value"])
    return {k: (str(received[k]), str(sent[k]), str(received[k] - sent[k])) for k in {*received, *sent}}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_token_balances(spark, dataset):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    rows = exposure.token_balances_from_transfers(spark, tables).collect()
    transfers = [r.asDict() for r in read_table(spark, tables, "token_transfers").collect()]
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected(transfers)


def test_balances_keep_every_digit_and_borrow_across_parts(spark, scratch):
    # Made-up transfers around the borders of the summed parts.
    values = ["9" * 78, "1", str(10**18), str(10**36), "000", "-5", "1e3", None, str(10**77 + 1)]
    schema = "chain_id string, contract_address string, from_address string, to_address string, value string"
    rows = [("0x1", "0xT", "a", "B", v) for v in values] + [("0x1", "0xt", "b", to, "7") for to in ("a", None, "", "b")]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/token_transfers.parquet")
    found = exposure.token_balances_from_transfers(spark, scratch).collect()
    names = ["chain_id", "contract_address", "from_address", "to_address", "value"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected([dict(zip(names, r)) for r in rows])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_risky_contract_exposure(spark, dataset):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    from chainrisk.plans.results import latest_prediction_per_address

    risky = {r.address for r in latest_prediction_per_address(spark, tables).where("prediction = '0'").collect()}
    want = defaultdict(list)
    for t in set(read_table(spark, tables, "chain_transactions").where("receipt_status = 1").collect()):
        if (t.to_address or "").lower() in risky:
            want[t.chain_id, t.from_address].append((t.to_address.lower(), amount(t.value), t.block_timestamp))
    got = {tuple(r[:2]): tuple(r[2:]) for r in exposure.risky_contract_exposure(spark, tables).collect()}
    assert got == {
        k: (len(v), len({a for a, _, _ in v}), str(sum(n for _, n, _ in v)), max(at for _, _, at in v)) for k, v in want.items()
    }
