"""Address spelling rules.

Addresses arrive in several spellings (checksum casing, upper case, with
surrounding spaces).  Lookups and joins that must not depend on letter case use
the canonical form: the lower case of ``0x``/``0X`` followed by exactly 40 ASCII
hex digits.  Anything else has no canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.columns import as_col

# '0x' or '0X', then exactly 40 ASCII hex digits and nothing else; '\z' rather
# than '$' because '$' also matches before a trailing newline.
ADDRESS_PATTERN = r"^0[xX][0-9a-fA-F]{40}\z"


def canonical_address(c: Column | str) -> Column:
    """Lower-cased address when it is well formed, otherwise NULL.

    Nothing is trimmed: spaces, short values, non-ASCII digits, empty text and
    NULL all give NULL.  The rule is idempotent and ignores letter case.
    """
    c = as_col(c)
    return F.when(c.rlike(ADDRESS_PATTERN), F.lower(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or the empty string (spaces are not blank)."""
    c = as_col(c)
    return F.coalesce(c, F.lit("")) == F.lit("")
