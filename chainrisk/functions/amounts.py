"""Exact sums of token and wei amounts, which have more digits than a decimal column.

An amount is cut into parts of 18 digits that are summed apart; the carries are
settled once per group, when the total is written as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.maps import is_digit_text

PART_DIGITS = 18
PARTS = 5  # 90 digits; single amounts have up to 78
_BASE = Decimal(10**PART_DIGITS)


def part_sums(value: Column, name: str) -> list[Column]:
    """Aggregates ``name_0`` (most significant) to ``name_4``; text other than ASCII digits counts as 0."""
    digits = F.when(is_digit_text(value), F.regexp_replace(value, "^0+", "")).otherwise(F.lit(""))
    padded = F.lpad(digits, PARTS * PART_DIGITS, "0")
    return [
        F.sum(F.substring(padded, 1 + i * PART_DIGITS, PART_DIGITS).cast("decimal(18,0)")).alias(f"{name}_{i}")
        for i in range(PARTS)
    ]


def _settled(parts: Sequence[Column]) -> tuple[Column, Column]:
    """What is carried out of the first part (negative for a negative total), and all digits."""
    carry, texts = F.lit(0).cast("decimal(20,0)"), []
    for part in reversed(parts):
        total = part + carry
        rest = F.pmod(total, F.lit(_BASE))
        carry = ((total - rest) / F.lit(_BASE)).cast("decimal(20,0)")
        texts.insert(0, F.lpad(rest.cast("decimal(18,0)").cast("string"), PART_DIGITS, "0"))
    return carry, F.regexp_replace(F.concat(*texts), "^0+(?=[0-9])", "")


def total_text(plus: str, minus: str | None = None) -> Column:
    """The total of the parts summed as ``plus``, less those summed as ``minus``, without leading zeros."""
    parts = [F.col(f"{plus}_{i}") for i in range(PARTS)]
    if minus is None:
        return _settled(parts)[1]
    others = [F.col(f"{minus}_{i}") for i in range(PARTS)]
    carry, digits = _settled([a - b for a, b in zip(parts, others)])
    opposite = _settled([b - a for a, b in zip(parts, others)])[1]
    return F.when(carry < 0, F.concat(F.lit("-"), opposite)).otherwise(digits)
