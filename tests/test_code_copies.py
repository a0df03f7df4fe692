"""Copies of risky code against a comparison of all pairs. All codes are made up."""

from __future__ import annotations

import random

import pytest

from chainrisk.plans.code_copies import comparable_code, copies_of_risky_code


def _sequences(digits: str) -> set[str]:
    return {digits[i : i + 16] for i in range(0, len(digits) - 15, 2)}


def _codes() -> dict[str, str]:
    """Families of copies with more and more changed bytes, around one frequent passage, and short codes."""
    rng = random.Random(8)
    passage, codes = rng.randbytes(150), {}
    for family in range(12):
        base = bytearray(rng.randbytes(rng.randint(40, 500)) + passage)
        for copy in range(25):
            changed = bytearray(base)
            for _ in range(copy // 4):
                changed[rng.randrange(len(base))] = rng.randrange(256)
            codes[f"0x{family:02x}{copy:02x}"] = bytes(changed + rng.randbytes(copy % 3 * 4)).hex()
    codes |= {"0xAA": "00" * 40, "0xab": "00" * 900, "0xac": "6001" * 30, "0xad": "6001" * 31}
    return codes


def test_no_similar_code_is_missed(spark):
    codes = _codes()
    rng = random.Random(9)
    risky = {a for a in codes if rng.random() < 0.3} | {"0xAA", "0xac"}
    table = spark.createDataFrame(list(codes.items()), "address string, digits string").repartition(4)
    judged = spark.createDataFrame([(a.lower(),) for a in [*risky, "0xffff"]], "address string")
    found = {r.address: (r.risky_address, r.similarity) for r in copies_of_risky_code(table, judged).collect()}
    sets = {a: _sequences(d) for a, d in codes.items()}
    similarity = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    due = {a for a in codes if a not in risky and any(similarity(a, b) >= 0.9 for b in risky)}
    assert set(found) == due and 50 < len(due) < len(codes) - len(risky)
    for address, (known, value) in found.items():
        assert known in risky and value == similarity(address, known) >= 0.9


def test_nothing_is_found_without_risky_code(spark):
    table = spark.createDataFrame([("0x1", "ab" * 50)], "address string, digits string")
    nobody = spark.createDataFrame([], "address string")
    assert copies_of_risky_code(table, nobody).collect() == []
    assert copies_of_risky_code(table.where("false"), nobody).collect() == []


@pytest.mark.parametrize(
    "bytecode, digits",
    [("0x" + "Ab" * 40, "ab" * 40), ("ab" * 40 + "c", "ab" * 40), ("0x" + "ab" * 39 + "c", None), ("0X" + "ab" * 40, None), ("zz" * 50, None), (None, None)],
)
def test_comparable_code(spark, bytecode, digits):
    found = comparable_code(spark.createDataFrame([("0x1", bytecode)], "address string, bytecode string")).collect()
    assert [r.digits for r in found] == ([digits] if digits else [])
