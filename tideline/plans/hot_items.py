"""Trending items: view counts per item in time windows, and their top three.

The flagship job counts page views (``behavior = 'pv'``) per item in
60-minute windows sliding by 5 minutes and keeps the three most viewed items
of each window. Plan shape: a Parquet scan with the behaviour filter pushed
down, a shuffle of the views by item and 5-minute pane, a count per item and
pane, a shuffle of the pane counts by item, their roll-up into runs of windows
in which an item's count stays the same, a ``WindowGroupLimit`` top-3 of the
items with the same run, and another one per window end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import HOUR_MS, MINUTE_MS, bucket_index, millis_ts
from tideline.operators.ranking import top_n
from tideline.operators.windows import each_window, sliding_counts
from tideline.sources.tables import read_table

WINDOW_S = 3600
SLIDE_S = 300
TOP_N = 3


def views(behavior: DataFrame) -> DataFrame:
    """Page views: behaviour exactly ``pv`` with a known time."""
    return behavior.where((F.col("behavior") == "pv") & F.col("ts_s").isNotNull())


def rank_window_items(
    views_df: DataFrame, *, size_s: int = WINDOW_S, slide_s: int = SLIDE_S, n: int = TOP_N
) -> DataFrame:
    """Top ``n`` items by view count per sliding window, ties by smaller id.

    Most items keep their count over several windows. They are ranked among the
    items that do so over the same windows first: one that ``n`` of those beat is
    beaten in each of the windows, and isn't copied into them.
    """
    order = [F.col("view_count").desc(), F.col("item_id").asc()]
    runs = sliding_counts(
        views_df.select("item_id", "ts_s"),
        keys=["item_id"],
        time_col="ts_s",
        size=size_s,
        slide=slide_s,
        count_col="view_count",
        end_col="window_end_s",
        last_end_col="last_end_s",
    )
    leaders = top_n(runs, group=["window_end_s", "last_end_s"], order=order, n=n)
    counts = each_window(leaders, slide=slide_s, end_col="window_end_s", last_end_col="last_end_s")
    ranked = top_n(counts, group=["window_end_s"], order=order, n=n)
    return ranked.select(
        (F.col("window_end_s") * F.lit(1000)).alias("window_end_ms"),
        "item_id",
        F.col("view_count").cast("long").alias("view_count"),
        F.col("rnk").cast("int").alias("rnk"),
    )


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three items by views in every 60-minute window sliding by 5 minutes."""
    return rank_window_items(views(read_table(spark, base_dir, "behavior_log")))


def render_report(ranked: DataFrame) -> DataFrame:
    """One leaderboard line per window from ranked rows.

    The line is ``window end <yyyy-MM-dd HH:mm:ss>`` followed by
    ``; No<rank> item=<id> views=<count>`` for each rank in order. A window
    has at most ``n`` ranked rows, so gathering them is bounded.
    """
    grouped = ranked.groupBy("window_end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "item_id", "view_count"))).alias("top")
    )
    entries = F.transform(
        "top",
        lambda r: F.format_string("; No%d item=%d views=%d", r["rnk"], r["item_id"], r["view_count"]),
    )
    header = F.concat(
        F.lit("window end "),
        F.date_format(millis_ts(F.col("window_end_ms")), "yyyy-MM-dd HH:mm:ss"),
    )
    return grouped.select("window_end_ms", F.concat(header, F.array_join(entries, "")).alias("report"))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text leaderboard line per hot-items window."""
    return render_report(hot_items(spark, base_dir))


def write_report(report: DataFrame, path: str) -> None:
    """Write the leaderboard as text files, one line per window."""
    report.select("report").write.mode("overwrite").text(path)


def category_hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three viewed items per category and 1-hour tumbling window."""
    v = views(read_table(spark, base_dir, "behavior_log"))
    counts = v.groupBy(
        "category_id",
        (F.col("ts_s") - F.pmod(F.col("ts_s"), F.lit(WINDOW_S))).alias("window_start_s"),
        "item_id",
    ).agg(F.count(F.lit(1)).alias("view_count"))
    ranked = top_n(
        counts,
        group=["category_id", "window_start_s"],
        order=[F.col("view_count").desc(), F.col("item_id").asc()],
        n=TOP_N,
    )
    return ranked.select(
        "category_id",
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.col("rnk").cast("int").alias("rnk"),
        "item_id",
        F.col("view_count").cast("long").alias("view_count"),
    )


def salted_window_counts(
    df: DataFrame, *, key: str, time_col: str, size: int, salts: int = 16
) -> DataFrame:
    """Counts per key and tumbling window, computed through salted partials.

    Each row gets a salt from a hash of the whole row, so one hot key is
    counted by ``salts`` independent partial groups (``salts`` tasks after the
    shuffle), and a second, small aggregate adds the partials up. The result
    equals the unsalted count.
    """
    start = F.col(time_col) - F.pmod(F.col(time_col), F.lit(size))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    partial = df.groupBy(key, start.alias("_start"), salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return partial.groupBy(key, "_start").agg(F.sum("_n").cast("long").alias("views"))


def hot_item_salted_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly view counts per item with hot items spread over salted partials."""
    v = views(read_table(spark, base_dir, "behavior_log")).select("seq", "item_id", "ts_s")
    counts = salted_window_counts(v, key="item_id", time_col="ts_s", size=WINDOW_S)
    return counts.select("item_id", F.timestamp_seconds("_start").alias("window_start"), "views")


def consecutive_window_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute item view counts fed into hourly windows that keep the top three.

    A 5-minute result is stamped with its window end minus 1 ms, so it lands in
    the hourly window that holds its 5-minute window.
    """
    v = views(read_table(spark, base_dir, "behavior_log"))
    five = v.groupBy(
        "item_id", (bucket_index(F.col("ts_s"), 300) + 1).alias("_end_pane")
    ).agg(F.count(F.lit(1)).alias("view_count"))
    five = five.withColumn("window_end_ms", F.col("_end_pane") * F.lit(5 * MINUTE_MS))
    stamped = F.col("window_end_ms") - F.lit(1)
    five = five.withColumn("hour_start_ms", stamped - F.pmod(stamped, F.lit(HOUR_MS)))
    ranked = top_n(
        five,
        group=["hour_start_ms"],
        order=[F.col("view_count").desc(), F.col("item_id").asc(), F.col("window_end_ms").asc()],
        n=TOP_N,
    )
    return ranked.select(
        millis_ts(F.col("hour_start_ms")).alias("hour_start"),
        F.col("rnk").cast("int").alias("rnk"),
        "item_id",
        "window_end_ms",
        F.col("view_count").cast("long").alias("view_count"),
    )


# Plain SQL statement of the flagship over the raw table, used to check the
# pane roll-up: every window holding a view is enumerated directly.
HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts_s FROM behavior_log WHERE behavior = 'pv' AND ts_s IS NOT NULL),
w AS (SELECT item_id, (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s
      FROM v, range(1, 13) t(i)),
c AS (SELECT end_s, item_id, count(*) AS view_count FROM w GROUP BY end_s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rnk
      FROM c)
SELECT end_s * 1000 AS window_end_ms, item_id, view_count, CAST(rnk AS INTEGER) AS rnk
FROM r WHERE rnk <= 3
"""

CATEGORY_HOT_ITEMS_CHECK_SQL = """
WITH c AS (SELECT category_id, ts_s - ts_s % 3600 AS ws, item_id, count(*) AS view_count
           FROM behavior_log WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id, ws ORDER BY view_count DESC, item_id)
                AS rnk FROM c)
SELECT category_id, make_timestamp(ws * 1000000) AS window_start, CAST(rnk AS INTEGER) AS rnk,
       item_id, view_count
FROM r WHERE rnk <= 3
"""

HOT_ITEM_SALTED_COUNTS_CHECK_SQL = """
SELECT item_id, make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start, count(*) AS views
FROM behavior_log WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY item_id, ts_s - ts_s % 3600
"""

CONSECUTIVE_WINDOW_TOP_CHECK_SQL = """
WITH f AS (SELECT item_id, (ts_s - ts_s % 300 + 300) * 1000 AS window_end_ms, count(*) AS view_count
           FROM behavior_log WHERE behavior = 'pv' AND ts_s IS NOT NULL GROUP BY ALL),
h AS (SELECT *, (window_end_ms - 1) - (window_end_ms - 1) % 3600000 AS hour_ms FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_ms
                                   ORDER BY view_count DESC, item_id, window_end_ms) AS rnk FROM h)
SELECT make_timestamp(hour_ms * 1000) AS hour_start, CAST(rnk AS INTEGER) AS rnk, item_id,
       window_end_ms, view_count
FROM r WHERE rnk <= 3
"""
