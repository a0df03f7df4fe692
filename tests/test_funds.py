"""Trails of payments against a walk over all transactions in their order."""

from __future__ import annotations

import re

import pytest

from chainrisk.plans.exposure import trace_risky_funds
from chainrisk.plans.results import risky_addresses
from chainrisk.sources.tables import read_table


def _expected(txs, risky) -> dict:
    """For each address the earliest position at which it is reached by at most that many payments."""
    lower = lambda a: a and a.lower()
    created, paid = {}, []
    for t in txs:
        at = (t.block_number, t.transaction_index)
        if t.to_address is None and t.input != "0x" and lower(t.receipt_contract_address) in risky:
            key = (t.chain_id, lower(t.from_address))
            created[key] = min(at, created.get(key, at))
        if t.receipt_status == 1 and t.to_address and re.fullmatch("[0-9]+", t.value) and int(t.value) > 0:
            paid.append((at, t.chain_id, lower(t.from_address), lower(t.to_address)))
    result, known = {k: 0 for k in created}, dict(created)
    for hops in range(1, 10_000):
        following = dict(known)
        for at, chain, sender, receiver in paid:
            if (since := known.get((chain, sender))) and since < at:
                key = (chain, receiver)
                following[key] = min(at, following.get(key, at))
                result.setdefault(key, hops)
        if following == known:
            return {k: (result[k], at[0]) for k, at in known.items()}
        known = following


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_tables(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    risky = {r.address for r in risky_addresses(read_table(spark, tables, "prediction_log")).collect()}
    expected = _expected(read_table(spark, tables, "chain_transactions").collect(), risky)
    found = trace_risky_funds(spark, tables).collect()
    assert {(r.chain_id, r.address): (r.hops, r.first_block) for r in found} == expected
    assert len(found) == len(expected) > 0
