"""Gap-based sessions that stay parallel when one key holds most rows.

A row at time ``t`` with gap ``g`` covers ``[t, t + g]``; a key's rows whose
covers overlap or touch form one session (transitively). In time order, a row
starts a new session exactly when its time is past the largest cover end of
all earlier rows of the key. Both "largest earlier cover end" and "sessions
started so far" are running aggregates, so both are computed with
``tideline.operators.scan.running`` over time buckets: a key with a third of
all rows is still cut into bounded tasks, unlike ``session_window`` or a
window partitioned by the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import Measure, running


def assign_sessions(
    df: DataFrame,
    *,
    key: str,
    time_col: str,
    gap: Column,
    tie: str,
    bucket_width: int,
) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per key in time order) and ``cover_end``.

    ``time_col`` and ``gap`` share one unit; ``tie`` orders rows of equal time
    (any unique column); ``bucket_width`` is the time span of one scan bucket.
    """
    staged = df.withColumn("cover_end", F.col(time_col) + gap)
    bucket = F.floor(F.col(time_col) / F.lit(bucket_width)).cast("long")
    with_prev = running(
        staged,
        keys=[key],
        order=[time_col, tie],
        bucket=bucket,
        measures=[Measure("_prev_end", "max", F.col("cover_end"))],
        inclusive=False,
    )
    starts = with_prev.withColumn(
        "_starts", F.col("_prev_end").isNull() | (F.col(time_col) > F.col("_prev_end"))
    )
    numbered = running(
        starts,
        keys=[key],
        order=[time_col, tie],
        bucket=bucket,
        measures=[Measure("session_no", "count", F.col("_starts"))],
    )
    return numbered.drop("_prev_end", "_starts")
