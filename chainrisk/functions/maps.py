"""Helpers for the per-day and per-chain maps of wallet documents.

Daily maps are keyed by the epoch second of a UTC day as text.  Keys that are
not made only of ASCII digits (``undefined``) are ignored, and digit keys are
compared as integers, not as text: ``999`` is older than ``1696896000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.columns import as_col
from chainrisk.functions.times import SECONDS_PER_DAY

_DIGITS = r"^[0-9]+\z"


def is_digit_text(c: Column) -> Column:
    """True for text made only of ASCII digits."""
    return c.rlike(_DIGITS)


def _integer_order(k: Column) -> Column:
    """Order key for digit text that compares as an integer of any length."""
    stripped = F.regexp_replace(k, r"^0+(?=[0-9])", "")
    return F.struct(F.length(stripped).alias("digits"), stripped.alias("text"))


def latest_digit_key(m: Column | str) -> Column:
    """Largest all-digit key of a map as an order struct ``(digits, text)``; NULL when none."""
    keys = F.filter(F.map_keys(as_col(m)), is_digit_text)
    return F.array_max(F.transform(keys, _integer_order))


def latest_digit_key_value(m: Column | str) -> Column:
    """Largest all-digit key of a map as a bigint (NULL when none or out of range)."""
    return latest_digit_key(m)["text"].try_cast("bigint")


def active_since(m: Column | str, since: int) -> Column:
    """True when the largest all-digit key, compared as an integer, is at least ``since``.

    A map without such a key (an empty map included) gives False.
    """
    bound = F.struct(F.lit(len(str(since))).alias("digits"), F.lit(str(since)).alias("text"))
    return F.coalesce(latest_digit_key(m) >= bound, F.lit(False))


def value_total(m: Column | str) -> Column:
    """Sum of a map's values with NULL values as 0; an empty map sums to 0."""
    return F.aggregate(
        F.map_values(as_col(m)), F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0))
    )


def has_any_key(m: Column | str, keys: tuple[str, ...]) -> Column:
    """True when any of ``keys`` is a key of the map (whatever its value)."""
    wanted = set(keys)
    return F.coalesce(F.exists(F.map_keys(as_col(m)), lambda k: k.isin(*wanted)), F.lit(False))


def is_day_start_key(k: Column) -> Column:
    """Digit key that is a whole number of UTC days (a day start)."""
    n = k.try_cast("bigint")
    return is_digit_text(k) & n.isNotNull() & (n % SECONDS_PER_DAY == 0)
