"""Late data over the behaviour log: drops, refires, side outputs and audits.

All jobs replay the event-time watermark in arrival order (``seq``) with
``tideline.operators.watermark``: rows whose ``ts_s`` is missing or outside
the years 2000 to 2099 take no part at all, and the watermark before a row is
the largest ``ts_s`` of earlier taking-part rows minus the job's delay. A row
whose watermark has reached the end of its window is late; with allowed
lateness ``L`` it is still accepted while the watermark is below ``end + L``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import YEAR_2000_S, YEAR_2100_S
from tideline.operators.ranking import top_n
from tideline.operators.scan import Measure, running
from tideline.operators.watermark import (
    is_dropped,
    is_on_time,
    max_before,
    watermark_before,
)
from tideline.sources.tables import read_table

WINDOW_S = 600
DELAY_S = 60
LATENESS_S = 300
# Candidate watermark delays for the audit, in seconds.
AUDIT_DELAYS_S = [0, 10, 60, 300, 1800]


def taking_part(df: DataFrame) -> DataFrame:
    """Rows with a plausible event time (years 2000 to 2099)."""
    ts = F.col("ts_s")
    return df.where(ts.isNotNull() & (ts >= YEAR_2000_S) & (ts < YEAR_2100_S))


def _window_start(width: int = WINDOW_S):
    return F.col("ts_s") - F.pmod(F.col("ts_s"), F.lit(width))


def classified_views(spark: SparkSession, base_dir: str, delay: int = DELAY_S) -> DataFrame:
    """Views with their watermark and 10-minute window bounds."""
    rows = taking_part(read_table(spark, base_dir, "behavior_log")).select(
        "seq", "category_id", "behavior", "ts_s"
    )
    marked = watermark_before(rows, "ts_s", delay=delay)
    views = marked.where(F.col("behavior") == "pv")
    return views.withColumn("w_start", _window_start()).withColumn(
        "w_end", F.col("w_start") + F.lit(WINDOW_S)
    )


def late_row_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per category and 10-minute window, without rows behind the watermark."""
    v = classified_views(spark, base_dir)
    kept = v.where(~is_dropped(F.col("wm_before"), F.col("w_end")))
    return kept.groupBy("category_id", F.timestamp_seconds("w_start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("views")
    )


def late_row_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The views that the 10-minute window count drops as too late."""
    v = classified_views(spark, base_dir)
    late = v.where(is_dropped(F.col("wm_before"), F.col("w_end")))
    return late.select(
        "seq",
        F.timestamp_seconds("w_start").alias("window_start"),
        F.col("wm_before").alias("wm_before_s"),
    )


def late_window_refire(
    spark: SparkSession, base_dir: str, lateness: int = LATENESS_S
) -> DataFrame:
    """On-time count as firing 0, then one updated count per accepted late view.

    Late rows are few and grouped by (category, window), so numbering them
    with a window function partitioned by that pair stays small per task.
    """
    v = classified_views(spark, base_dir)
    wm, end = F.col("wm_before"), F.col("w_end")
    on_time = v.where(is_on_time(wm, end))
    late = v.where(~is_on_time(wm, end) & ~is_dropped(wm, end, lateness))
    keys = ["category_id", "w_start"]
    first = on_time.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))
    by_seq = Window.partitionBy(*keys).orderBy("seq")
    numbered = late.select(*keys, F.row_number().over(by_seq).alias("firing"))
    base = first.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.col("views").alias("_base")
    )
    cond = [numbered[k].eqNullSafe(base[f"_b_{k}"]) for k in keys]
    refires = numbered.join(base, cond, "left").select(
        *keys,
        "firing",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("firing")).alias("views"),
    )
    out = first.select(*keys, F.lit(0).alias("firing"), "views").unionByName(refires)
    return out.select(
        "category_id",
        F.timestamp_seconds("w_start").alias("window_start"),
        F.col("firing").cast("int").alias("firing"),
        F.col("views").cast("long").alias("views"),
    )


def lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each candidate delay: rows, rows lost, their share and the largest lag.

    One replay of the running maximum serves every delay; the per-delay
    counts are conditional counts of a single global aggregate.
    """
    rows = taking_part(read_table(spark, base_dir, "behavior_log")).select("seq", "ts_s")
    marked = max_before(rows, F.col("ts_s"), name="_max_before")
    end = _window_start() + F.lit(WINDOW_S)
    lag = F.greatest(F.coalesce(F.col("_max_before") - F.col("ts_s"), F.lit(0)), F.lit(0))
    lost = [
        F.count_if(is_dropped(F.col("_max_before") - F.lit(d), end)).alias(f"lost_{d}")
        for d in AUDIT_DELAYS_S
    ]
    totals = marked.agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_s"), *lost)
    per_delay = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("delay_s"), F.col(f"lost_{d}").alias("lost"))
                for d in AUDIT_DELAYS_S
            ]
        )
    ).alias("d")
    exploded = totals.select("rows", "max_lag_s", per_delay)
    return exploded.select(
        F.col("d.delay_s").cast("int").alias("delay_s"),
        "rows",
        F.col("d.lost").cast("long").alias("lost"),
        F.try_divide("d.lost", "rows").alias("lost_share"),
        F.coalesce(F.col("max_lag_s"), F.lit(0)).cast("long").alias("max_lag_s"),
    )


def marker_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark moved only by purchases: the largest earlier ``buy`` time minus 1 s."""
    rows = taking_part(read_table(spark, base_dir, "behavior_log")).select(
        "seq", "behavior", "ts_s"
    )
    marker = F.when(F.col("behavior") == "buy", F.col("ts_s") - F.lit(1))
    marked = max_before(rows, marker, name="wm_before_s")
    return marked.select("seq", "wm_before_s")


# --- the hot-items ranking under a watermark ------------------------------

HOT_WINDOW_S = 3600
HOT_SLIDE_S = 300


def watermarked_window_counts(
    views: DataFrame, *, size: int = HOT_WINDOW_S, slide: int = HOT_SLIDE_S
) -> DataFrame:
    """Counts per item and sliding window of views that beat the watermark.

    A view at pane ``p`` (``ts div slide``) belongs to the windows ending at
    ``(p + i) * slide`` for ``i`` in 1 .. size/slide, and counts only in those
    ending after its watermark: ``i >= i_min``. Views are first counted per
    item, pane and ``i_min`` (almost all on-time, so ``i_min`` is mostly 1),
    and only those counts are copied into their windows.
    """
    copies = size // slide
    pane = F.floor(F.col("ts_s") / F.lit(slide)).cast("long")
    first_open = F.floor(F.col("wm_before") / F.lit(slide)).cast("long") - pane + F.lit(1)
    i_min = F.greatest(F.lit(1), F.coalesce(first_open, F.lit(1)))
    partial = views.groupBy(
        "item_id", pane.alias("pane"), i_min.cast("int").alias("i_min")
    ).agg(F.count(F.lit(1)).alias("n"))
    # placed by item, so the copies below are summed without another shuffle
    spread = partial.where(F.col("i_min") <= copies).repartition("item_id").select(
        "item_id",
        "pane",
        "n",
        F.explode(F.sequence(F.col("i_min"), F.lit(copies))).alias("i"),
    )
    ends = spread.withColumn("window_end_s", (F.col("pane") + F.col("i")) * F.lit(slide))
    return ends.groupBy("window_end_s", "item_id").agg(F.sum("n").alias("view_count"))


def hot_items_watermarked(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The hot-items ranking with an ascending watermark (no delay).

    This is the result a streaming run gives when every row is its own
    micro-batch: views that arrive after a window has closed do not count.
    """
    rows = taking_part(read_table(spark, base_dir, "behavior_log")).select(
        "seq", "item_id", "behavior", "ts_s"
    )
    marked = watermark_before(rows, "ts_s", delay=0)
    counts = watermarked_window_counts(marked.where(F.col("behavior") == "pv"))
    ranked = top_n(
        counts,
        group=["window_end_s"],
        order=[F.col("view_count").desc(), F.col("item_id").asc()],
        n=n,
    )
    return ranked.select(
        (F.col("window_end_s") * F.lit(1000)).alias("window_end_ms"),
        "item_id",
        F.col("view_count").cast("long").alias("view_count"),
        F.col("rnk").cast("int").alias("rnk"),
    )


# Plain SQL statements of the replayed watermark with ordinary window
# functions over the whole table in arrival order, used to check the
# bucketed scan.
_REPLAYED = """
r AS (SELECT seq, category_id, item_id, behavior, ts_s FROM behavior_log
      WHERE ts_s >= 946684800 AND ts_s < 4102444800),
m AS (SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS max_before FROM r),
v AS (SELECT *, max_before - 60 AS wm, ts_s - ts_s % 600 AS ws FROM m WHERE behavior = 'pv')
"""

LATE_ROW_DROP_SQL = "WITH " + _REPLAYED + """
SELECT category_id, make_timestamp(ws * 1000000) AS window_start, count(*) AS views
FROM v WHERE wm IS NULL OR wm < ws + 600 GROUP BY category_id, ws
"""

LATE_ROW_SIDE_OUTPUT_SQL = "WITH " + _REPLAYED + """
SELECT seq, make_timestamp(ws * 1000000) AS window_start, wm AS wm_before_s
FROM v WHERE wm >= ws + 600
"""

LATE_WINDOW_REFIRE_SQL = "WITH " + _REPLAYED + """,
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 600 THEN 0
                     WHEN wm < ws + 900 THEN 1 ELSE 2 END AS cls FROM v),
base AS (SELECT category_id, ws, count(*) AS n FROM c WHERE cls = 0 GROUP BY category_id, ws),
late AS (SELECT category_id, ws,
                row_number() OVER (PARTITION BY category_id, ws ORDER BY seq) AS firing
         FROM c WHERE cls = 1)
SELECT category_id, make_timestamp(ws * 1000000) AS window_start, 0 AS firing, n AS views
FROM base
UNION ALL
SELECT l.category_id, make_timestamp(l.ws * 1000000), CAST(l.firing AS INTEGER),
       coalesce(b.n, 0) + l.firing
FROM late l LEFT JOIN base b
  ON l.category_id IS NOT DISTINCT FROM b.category_id AND l.ws = b.ws
"""

LATENESS_AUDIT_SQL = "WITH " + _REPLAYED + """,
d AS (SELECT * FROM (VALUES (0), (10), (60), (300), (1800)) t(delay_s))
SELECT CAST(delay_s AS INTEGER) AS delay_s, count(*) AS rows,
       count(*) FILTER (WHERE max_before - delay_s >= ts_s - ts_s % 600 + 600) AS lost,
       count(*) FILTER (WHERE max_before - delay_s >= ts_s - ts_s % 600 + 600) / count(*)
         AS lost_share,
       max(greatest(coalesce(max_before - ts_s, 0), 0)) AS max_lag_s
FROM m, d GROUP BY delay_s
"""

MARKER_WATERMARK_SQL = "WITH " + _REPLAYED + """
SELECT seq, max(CASE WHEN behavior = 'buy' THEN ts_s - 1 END)
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before_s
FROM r
"""

HOT_ITEMS_WATERMARKED_SQL = """
WITH r AS (SELECT seq, item_id, behavior, ts_s FROM behavior_log
           WHERE ts_s >= 946684800 AND ts_s < 4102444800),
m AS (SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS wm FROM r),
w AS (SELECT item_id, (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, wm
      FROM m, range(1, 13) t(i) WHERE behavior = 'pv'),
c AS (SELECT end_s, item_id, count(*) AS view_count FROM w
      WHERE wm IS NULL OR wm < end_s GROUP BY end_s, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rnk
      FROM c)
SELECT end_s * 1000 AS window_end_ms, item_id, view_count, CAST(rnk AS INTEGER) AS rnk
FROM k WHERE rnk <= 3
"""


# --- views that a stream of micro-batches drops ------------------------------------


def late_in_micro_batches(behavior: DataFrame, batches: int = 20, delay_s: int = 60) -> DataFrame:
    """The views that a 10-minute count drops when the log arrives in ``batches`` equal parts.

    A stream moves its watermark between micro-batches: a batch is judged by the highest
    time of all earlier ones, less ``delay_s``; nothing is late in the first. With
    the rows cut by their rank in ``seq``, the drops are the same however files are cut.
    """
    total = behavior.count()
    rank = Measure("_rank", "count", F.lit(True))
    ranked = running(
        behavior.select("seq", "behavior", "ts_s"), keys=[], order=["seq"], bucket=("seq", 1 << 16), measures=[rank]
    )
    batch = F.floor((F.col("_rank") - 1) * batches / F.lit(max(1, total))).cast("int")
    kept = ranked.withColumn("batch", batch).where(F.col("ts_s").between(YEAR_2000_S, YEAR_2100_S - 1))
    # One row a batch.
    highest = kept.groupBy("batch").agg(F.max("ts_s").alias("_highest"))
    earlier = highest.select((F.col("batch")).alias("_earlier"), "_highest")
    marks = (
        behavior.sparkSession.range(1, batches)
        .select(F.col("id").cast("int").alias("batch"))
        .join(F.broadcast(earlier), F.col("_earlier") < F.col("batch"))
        .groupBy("batch")
        .agg((F.max("_highest") - delay_s).alias("watermark_s"))
    )
    start = F.col("ts_s") - F.pmod(F.col("ts_s"), F.lit(600))
    return (
        kept.where(F.col("behavior") == "pv")
        .join(F.broadcast(marks), "batch")
        .where(F.col("watermark_s") >= start + 600)
        .select("seq", F.timestamp_seconds(start).alias("window_start"), "watermark_s")
    )


def late_view_stream_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The views that a stream of 20 micro-batches drops as late."""
    return late_in_micro_batches(read_table(spark, base_dir, "behavior_log"))


LATE_VIEW_STREAM_SIDE_OUTPUT_CHECK_SQL = """
WITH r AS (SELECT *, CAST(floor(20 * (row_number() OVER (ORDER BY seq) - 1) / count(*) OVER ()) AS INTEGER) AS batch
           FROM behavior_log),
k AS (SELECT * FROM r WHERE ts_s >= 946684800 AND ts_s < 4102444800),
m AS (SELECT b.batch, max(k.ts_s) - 60 AS watermark_s FROM range(1, 20) b(batch) JOIN k ON k.batch < b.batch GROUP BY b.batch)
SELECT seq, make_timestamp((ts_s - ts_s % 600) * 1000000) AS window_start, watermark_s
FROM k JOIN m ON k.batch = m.batch WHERE behavior = 'pv' AND watermark_s >= ts_s - ts_s % 600 + 600
"""
