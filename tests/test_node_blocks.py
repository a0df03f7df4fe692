"""The transaction table from node blocks against a walk along the chain, one block at a time."""

from __future__ import annotations

import random

import pytest

from chainrisk.operators import block_chain
from chainrisk.plans import node_blocks
from chainrisk.sources.tables import read_table


def _walk(headers: list[tuple[str, int, str]]) -> set[str]:
    by_hash = {h: (number, parent) for h, number, parent in headers}
    below = lambda limit: min((-n, h) for h, (n, _) in by_hash.items() if n < limit)[1]
    at, chain = below(float("inf")), set()
    while True:
        chain.add(at)
        number, parent = by_hash[at]
        if parent in by_hash and by_hash[parent][0] < number:
            at = parent
        elif any(n < number for n, _ in by_hash.values()):
            at = below(number)
        else:
            return chain


def _expected(spark, tables) -> list[tuple]:
    blocks = read_table(spark, tables, "blocks").collect()
    receipts = {(r.transaction_hash, r.block_hash): r for r in read_table(spark, tables, "receipts").collect()}
    lower = lambda text: text and text.lower()
    chain, rows = _walk([(b.hash, b.number, b.parent_hash) for b in blocks]), []
    for b in blocks:
        for i, tx in enumerate(b.transactions or [] if b.hash in chain else []):
            if tx is not None:
                r = receipts.get((tx["hash"], b.hash))
                rows.append((tx["hash"], b.number, i, b.timestamp, lower(tx["from"]), lower(tx["to"]), tx["value"], tx["gas"],
                             tx["gasPrice"], r and r.gas_used, r and r.status, tx["input"], r and lower(r.contract_address)))
    return sorted(rows, key=lambda row: row[1:3])


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: row[1:3])


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_tables(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    assert _rows(node_blocks.load_node_blocks(spark, tables)) == _expected(spark, tables) != []


@pytest.mark.parametrize("seed", range(3))
def test_random_branches_and_gaps(spark, monkeypatch, seed):
    monkeypatch.setattr(block_chain, "NUMBERS_IN_SPAN", 7)
    rng, headers = random.Random(seed), [("h0", 3, "none")]
    for i in range(1, 90):
        parent, number, _ = rng.choice(headers[-4:])
        headers.append((f"h{i}", number + rng.choice([1, 1, 1, 2, 9]), parent if rng.random() < 0.8 else "never fetched"))
    headers.append(("odd", 2, headers[50][0]))  # its parent has a larger number
    table = spark.createDataFrame(headers, "hash string, number long, parent_hash string")
    assert {r.hash for r in block_chain.main_chain(table).collect()} == _walk(headers)
    assert block_chain.main_chain(table.where("false")).collect() == []


def test_newer_blocks_replace_abandoned_ones_and_old_ranges_stay(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(node_blocks, "BLOCKS_IN_RANGE", 10)
    blocks, receipts = read_table(spark, odd, "blocks"), read_table(spark, odd, "receipts")
    first = node_blocks.load_blocks(spark, blocks.where("number < 35299240"), receipts, scratch)
    old = set(node_blocks.read_transactions(spark, scratch).inputFiles())
    second = node_blocks.load_blocks(spark, blocks, receipts, scratch)
    table = node_blocks.read_transactions(spark, scratch)
    assert _rows(table) == _expected(spark, odd) and second == first + 1
    assert old & set(table.inputFiles())
    assert node_blocks.load_blocks(spark, blocks, receipts, scratch) == second


def test_the_walk_from_the_head_reads_no_older_ranges(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(node_blocks, "BLOCKS_IN_RANGE", 5)
    node_blocks.load_blocks(spark, read_table(spark, odd, "blocks"), read_table(spark, odd, "receipts"), scratch)
    made = [r for r in _expected(spark, odd) if r[5] is None and r[11] not in (None, "0x")]
    made.sort(key=lambda r: (-r[1], r[2]))
    head = made[3][1]
    for n, limit in ((2, None), (2, head), (10_000, None)):
        found = node_blocks.newest_created(spark, scratch, n, limit)
        assert [tuple(r) for r in found.collect()] == [r for r in made if limit is None or r[1] <= limit][:n]
    few = node_blocks.newest_created(spark, scratch, 1)
    assert len(few.inputFiles()) < len(node_blocks.read_transactions(spark, scratch).inputFiles())
