"""Event-time watermarks replayed over a table in arrival order.

A streaming job's watermark is the largest event time seen so far minus a
delay. Over a table with an arrival column (``seq``) the same definition is
exact and deterministic: the watermark *before* a row is the largest event
time among earlier rows, minus the delay, and null for the first row. It
decides whether a row is on time, late but accepted, or dropped.

That prefix maximum runs over the whole table, with no key. It is computed
with the bucketed scan of ``tideline.operators.scan``: one maximum per
``seq`` bucket, a scan of that small table, and a finishing window inside
each bucket, so no task ever holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import Measure, running

# Arrival-order values per scan bucket.
SEQ_BUCKET = 1 << 16


def max_before(
    df: DataFrame,
    value: Column,
    *,
    name: str,
    order_col: str = "seq",
    bucket_width: int = SEQ_BUCKET,
) -> DataFrame:
    """Add ``name``: the largest ``value`` over rows earlier in ``order_col``.

    Null ``value`` rows do not count; the first row gets null.
    """
    return running(
        df,
        keys=[],
        order=[order_col],
        bucket=(order_col, bucket_width),
        measures=[Measure(name, "max", value)],
        inclusive=False,
    )


def watermark_before(
    df: DataFrame,
    time_col: str,
    *,
    delay: int = 0,
    name: str = "wm_before",
    order_col: str = "seq",
    bucket_width: int = SEQ_BUCKET,
) -> DataFrame:
    """Add ``name``: the largest earlier ``time_col`` minus ``delay`` (same unit)."""
    out = max_before(
        df, F.col(time_col), name="_max_before", order_col=order_col, bucket_width=bucket_width
    )
    return out.withColumn(name, F.col("_max_before") - F.lit(delay)).drop("_max_before")


def is_dropped(wm: Column, window_end: Column, lateness: int = 0) -> Column:
    """True when the watermark has passed ``window_end + lateness``."""
    return F.coalesce(wm >= window_end + F.lit(lateness), F.lit(False))


def is_on_time(wm: Column, window_end: Column) -> Column:
    """True when there is no watermark yet or it is before ``window_end``."""
    return wm.isNull() | (wm < window_end)
