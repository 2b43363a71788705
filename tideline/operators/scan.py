"""Keyed running aggregates that stay parallel under key skew.

A running aggregate (running total, running maximum, "largest value so far",
the watermark as a running maximum of event time) is usually written as a
window function partitioned by key and ordered by arrival. Spark evaluates such
a window with every row of one key in one task, so a key that holds a third of
the data puts a third of the data in one task.

``running`` splits the ordering into buckets (ranges of the order column, for
example ``seq div 65536``) and works in two levels:

1. one partial aggregate per key and bucket (map-side combined, small);
2. a running combine of those partials over the buckets of a key, giving each
   bucket the value carried in from all earlier buckets;
3. the carry rows are unioned into the data as the first row of their key and
   bucket, and a single window over ``(key, bucket)`` finishes the job.

Every task therefore holds at most one bucket of one key, whatever the skew,
and the data is shuffled once. The measures must be associative and
commutative over buckets: sum, count, min and max (max of a struct gives
"the row holding the largest value").
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_scan_bucket"
_SOURCE = "_scan_source"

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}

# Upper bound on the number of ordering buckets. With N rows per key, a key
# gets about N / 2^20 rows per finishing task and at most 2^20 partial rows in
# its carry scan, so both levels stay bounded up to about 10^12 rows per key.
TARGET_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Measure:
    """One running aggregate: ``kind`` is sum, count, min or max of ``expr``.

    For ``count`` the expression is a condition; the measure counts rows where
    it is true (``F.lit(True)`` counts all rows).
    """

    name: str
    kind: str
    expr: Column


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_bucket(df: DataFrame, order_col: str, min_width: int) -> Column:
    """Ranges of ``order_col`` as buckets: at least ``min_width`` values wide,
    and wide enough that the column's span gives at most ``TARGET_BUCKETS``.

    The span comes from one small aggregate over the column.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return F.lit(0).cast("long")
    width = max(min_width, -(-(int(hi) - int(lo) + 1) // TARGET_BUCKETS))
    return F.floor((F.col(order_col) - F.lit(int(lo))) / F.lit(width)).cast("long")


def running(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    bucket: Column | tuple[str, int],
    measures: list[Measure],
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per measure: its running value over ``order`` per key.

    ``bucket`` must be non-decreasing in ``order`` (a range of the order
    column). A ``(column, min_width)`` pair asks for ``range_bucket`` over
    that column, sized from the data. With ``inclusive=False`` the value
    covers only earlier rows. Null keys form one key, as in ``groupBy``.
    """
    if isinstance(bucket, tuple):
        bucket = range_bucket(df, *bucket)
    inputs = {m.name: f"_scan_in_{m.name}" for m in measures}
    staged = df.withColumn(_BUCKET, bucket)
    for m in measures:
        value = F.when(m.expr, F.lit(1)).otherwise(F.lit(0)) if m.kind == "count" else m.expr
        staged = staged.withColumn(inputs[m.name], value)
    staged = staged.withColumn(_SOURCE, F.lit(1))

    # 1. one partial per key and bucket
    partial_aggs = []
    for m in measures:
        agg = F.sum if m.kind in ("sum", "count") else _AGG[m.kind]
        partial_aggs.append(agg(inputs[m.name]).alias(inputs[m.name]))
    partials = staged.groupBy(*keys, _BUCKET).agg(*partial_aggs)

    # 2. carry-in: combine of the partials of all earlier buckets of the key
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_cols = []
    for m in measures:
        agg = F.sum if m.kind in ("sum", "count") else _AGG[m.kind]
        carry_cols.append(agg(inputs[m.name]).over(before).alias(inputs[m.name]))
    carry = partials.select(*keys, _BUCKET, *carry_cols).withColumn(_SOURCE, F.lit(0))

    # 3. carry rows lead their bucket; one window over (key, bucket) finishes
    merged = staged.unionByName(carry, allowMissingColumns=True)
    order_cols = [F.col(_SOURCE)] + [_as_column(o) for o in order]
    frame_end = 0 if inclusive else -1
    within = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    out = merged
    for m in measures:
        agg = F.sum if m.kind in ("sum", "count") else _AGG[m.kind]
        value = agg(inputs[m.name]).over(within)
        if m.kind == "count":
            value = F.coalesce(value, F.lit(0)).cast("long")
        out = out.withColumn(m.name, value)
    out = out.where(F.col(_SOURCE) == 1)
    return out.drop(_BUCKET, _SOURCE, *inputs.values())


def seq_bucket(order_col: str, width: int) -> Column:
    """Bucket of a non-negative ordering column: ranges of ``width`` values."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")
