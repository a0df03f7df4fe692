"""Mapping between model clusters and the user-facing verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.columns import as_col

RISKY = "RISKY"
SAFE = "SAFE"
OTHER = "OTHER"


def verdict(prediction: Column | str) -> Column:
    """'0' is RISKY (the smaller cluster), '1' is SAFE, anything else NULL."""
    p = as_col(prediction)
    return F.when(p == "0", F.lit(RISKY)).when(p == "1", F.lit(SAFE))


def verdict_or_other(prediction: Column | str) -> Column:
    """Like :func:`verdict`, but every other value, NULL included, is OTHER."""
    return F.coalesce(verdict(prediction), F.lit(OTHER))
