"""Time conversions, independent of the session time zone.

Chain data carries UTC epoch seconds as integers or text; the scoring side
stamps wall-clock times as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, which is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.columns import as_col

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_PER_DAY = 86400
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def epoch_day(c: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    c = as_col(c)
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def parse_wall_clock(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; NULL when it does not parse.

    A point and one to six digits may follow: clocks leave the fraction out on a whole second.
    """
    text = F.concat(as_col(c), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] xx"))


def wall_clock(c: Column | str | None = None) -> Column:
    """Format a timestamp (default: the current time) as UTC wall-clock text."""
    ts = F.current_timestamp() if c is None else as_col(c)
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), WALL_CLOCK_FORMAT)
