"""Window assignment on bigint epoch times: tumbling, sliding, offset, calendar.

Sliding windows whose size is a multiple of the slide are computed from
panes: rows are first aggregated per key and pane (one pane is one slide
long). A key's result changes only where a pane enters or leaves the window,
so the panes are summed once for each such change, and the sums hold for
every window up to the next one. That keeps a 60-minute window sliding by 5
minutes from turning every row, or every pane, into 12 to be grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import bucket_index, floor_to
from tideline.operators.partitioning import task_count

#: Counts of windows that one task makes and ranks; so many fit its memory.
COPIES_PER_TASK = 2_000_000


def tumbling_start(time_col: Column, size: int, offset: int = 0) -> Column:
    """Start of the tumbling window of ``size`` holding ``time_col``.

    ``offset`` shifts the alignment, e.g. ``-8 * 3600 * 1000`` for days that
    begin at midnight UTC+8 on a millisecond column.
    """
    return floor_to(time_col, size, offset)


def pane_counts_to_sliding(
    panes: DataFrame,
    *,
    keys: list[str],
    pane_col: str,
    slide: int,
    size: int,
    sums: list[str],
    end_col: str = "window_end",
    last_end_col: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Roll per-pane sums up into sliding windows.

    ``panes`` holds one row per key and pane index with additive columns
    ``sums``. Each pane belongs to the ``size // slide`` windows ending at
    ``(pane + i) * slide`` for ``i`` in ``1 .. size // slide``.

    The pane rows are first placed by key, so the shuffle moves one row per key
    and pane instead of ``size // slide`` rows per key and window. A key holds at
    most one row per pane of the time span, so even the hottest key is a small group.
    ``tasks`` is the number of partitions they are placed in.

    With ``last_end_col``, consecutive windows between two changes of the sums stay
    one row, from ``end_col`` to ``last_end_col``; ``each_window`` splits it up.
    """
    if size % slide:
        raise ValueError("pane roll-up needs a size that is a multiple of the slide")
    copies = size // slide
    if keys:
        panes = panes.repartition(tasks, *keys) if tasks else panes.repartition(*keys)
    # A pane changes the sums twice: in the first window that holds it, and in the first after those.
    entry, exit_ = F.lit(1).cast("long"), F.lit(copies + 1).cast("long")
    changes = panes.select(*keys, pane_col, F.explode(F.array(entry, exit_)).alias("_step"), *sums)
    enters = F.col("_step") == entry
    changes = changes.select(
        *keys,
        (F.col(pane_col) + F.col("_step")).alias("_first"),
        F.when(enters, True).alias("_enters"),
        *[F.when(enters, F.col(c)).alias(c) for c in sums],
    )
    in_order = Window.partitionBy(*keys).orderBy("_first")
    held = in_order.rangeBetween(1 - copies, Window.currentRow)
    runs = changes.select(
        *keys,
        "_first",
        (F.lead("_first").over(in_order) - 1).alias("_last"),
        F.count("_enters").over(held).alias("_panes"),
        *[F.sum(c).over(held).alias(c) for c in sums],
    ).where((F.col("_panes") > 0) & (F.col("_first") <= F.col("_last")))
    last = last_end_col or "_last_end"
    runs = runs.select((F.col("_first") * slide).alias(end_col), (F.col("_last") * slide).alias(last), *keys, *sums)
    return runs if last_end_col else each_window(runs, slide=slide, end_col=end_col, last_end_col=last)


def each_window(runs: DataFrame, *, slide: int, end_col: str, last_end_col: str) -> DataFrame:
    """One row per window from rows for the windows ending at ``end_col`` to ``last_end_col``."""
    ends = F.sequence(F.col(end_col), F.col(last_end_col), F.lit(slide).cast("long"))
    return runs.withColumn(end_col, F.explode(ends)).drop(last_end_col)


def sliding_counts(
    df: DataFrame,
    *,
    keys: list[str],
    time_col: str,
    size: int,
    slide: int,
    count_col: str = "count",
    end_col: str = "window_end",
    last_end_col: str | None = None,
) -> DataFrame:
    """Row counts per key and sliding window, keyed by the window end.

    With ``last_end_col``, a row holds for all windows from ``end_col`` to that end.
    The number of rows sets the number of tasks: a task gets so few rows to count,
    and then so few panes, that it counts, sums and ranks them in memory.
    """
    tasks = task_count(df, max(COPIES_PER_TASK * slide // size, 1))
    rows = df.select(*keys, bucket_index(F.col(time_col), slide).alias("_pane"))
    panes = rows.repartition(tasks, *keys, "_pane").groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias(count_col))
    return pane_counts_to_sliding(
        panes,
        keys=keys,
        pane_col="_pane",
        slide=slide,
        size=size,
        sums=[count_col],
        end_col=end_col,
        last_end_col=last_end_col,
        tasks=tasks,
    )


def iso_week_start(d: Column) -> Column:
    """Monday of the week holding date ``d``."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    """First day of the calendar month holding date ``d``."""
    return F.trunc(d, "month")
