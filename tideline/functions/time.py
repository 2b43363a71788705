"""Epoch arithmetic for event times held as bigint seconds or milliseconds.

Window bounds are computed with integer arithmetic on the epoch value rather
than through timestamps: it is exact, stays in whole-stage code generation,
and tolerates implausible times (a millisecond value stored as seconds) that
would overflow a timestamp conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds used by the jobs' plausibility checks, in epoch seconds.
YEAR_2000_S = 946684800
YEAR_2100_S = 4102444800
# Last second of 9999-12-31, the largest time that renders with a four-digit year.
MAX_RENDERABLE_S = 253402300799

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(value: Column, width: int, offset: int = 0) -> Column:
    """Start of the ``width``-wide bucket holding ``value``, aligned to ``offset``.

    Works for negative values too: ``pmod`` keeps the remainder non-negative.
    """
    shifted = value - F.lit(offset)
    return shifted - F.pmod(shifted, F.lit(width)) + F.lit(offset)


def bucket_index(value: Column, width: int) -> Column:
    """Index of the ``width``-wide epoch-aligned bucket holding ``value``."""
    return ((value - F.pmod(value, F.lit(width))) / F.lit(width)).cast("long")


def seconds_ts(seconds: Column) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(seconds)


def millis_ts(millis: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(millis)


def in_range(value: Column, low: int, high: int) -> Column:
    """``low <= value < high``, false for null."""
    return value.isNotNull() & (value >= F.lit(low)) & (value < F.lit(high))


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds (exact integer day arithmetic)."""
    days = bucket_index(seconds, 86400)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
