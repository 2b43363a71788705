"""Per-user activity: sessions, view/purchase joins and co-groups.

Views are behaviour ``pv`` and purchases ``buy``, both exact. Joins are keyed
by user plus a time bucket, so a very active user is spread over many join
partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.partitioning import task_count
from tideline.sources.tables import read_table

HOUR_S = 3600
#: Rows whose sessions one task merges.
ROWS_PER_TASK = 500_000
SESSION_GAP_S = 30 * 60


def _timed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log").where(F.col("ts_s").isNotNull())


def _hour_start(col: str = "ts_s"):
    return F.col(col) - F.pmod(F.col(col), F.lit(HOUR_S))


def view_buy_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view and purchase of one user in the same hourly window."""
    df = _timed(spark, base_dir).select("seq", "user_id", "behavior", "ts_s")
    v = df.where(F.col("behavior") == "pv").select(
        "user_id", _hour_start().alias("w"), F.col("seq").alias("view_seq")
    )
    b = df.where(F.col("behavior") == "buy").select(
        "user_id", _hour_start().alias("w"), F.col("seq").alias("buy_seq")
    )
    pairs = v.join(b, ["user_id", "w"])
    return pairs.select(
        "user_id", F.timestamp_seconds("w").alias("window_start"), "view_seq", "buy_seq"
    )


def interval_pairs(
    left: DataFrame, right: DataFrame, *, key: str, time_col: str, lower: int, upper: int
) -> DataFrame:
    """Pairs with equal key and ``left.t + lower <= right.t <= left.t + upper``.

    Both sides carry ``key`` and ``time_col``; other columns must not clash.
    A time bucket of width ``upper - lower`` joins the equi-key: every right
    row lies in the bucket of ``left.t + lower`` or the next one, so the left
    side is copied twice and each pair is found exactly once.
    """
    width = max(upper - lower, 1)
    lt = F.col("l_t")
    left_b = left.withColumnRenamed(time_col, "l_t").withColumn(
        "_b0", F.floor((lt + F.lit(lower)) / F.lit(width)).cast("long")
    ).select("*", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_b")).drop("_b0")
    right_b = right.withColumnRenamed(time_col, "r_t").withColumn(
        "_b", F.floor(F.col("r_t") / F.lit(width)).cast("long")
    )
    joined = left_b.join(right_b, [key, "_b"]).where(
        (F.col("r_t") >= lt + F.lit(lower)) & (F.col("r_t") <= lt + F.lit(upper))
    )
    return joined.drop("_b")


def view_then_buy_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each view and each purchase by the same user up to six hours after it."""
    df = _timed(spark, base_dir).select("seq", "user_id", "behavior", "ts_s")
    v = df.where(F.col("behavior") == "pv").select("user_id", F.col("seq").alias("view_seq"), "ts_s")
    b = df.where(F.col("behavior") == "buy").select("user_id", F.col("seq").alias("buy_seq"), "ts_s")
    pairs = interval_pairs(v, b, key="user_id", time_col="ts_s", lower=0, upper=6 * HOUR_S)
    return pairs.select(
        "user_id", "view_seq", "buy_seq", (F.col("r_t") - F.col("l_t")).alias("gap_s")
    )


def view_buy_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and hour: views, purchases and the first purchase's seq."""
    df = _timed(spark, base_dir).where(F.col("behavior").isin("pv", "buy"))
    is_buy = F.col("behavior") == "buy"
    grouped = df.groupBy("user_id", _hour_start().alias("w")).agg(
        F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(is_buy).alias("buys"),
        F.min(F.when(is_buy, F.col("seq"))).alias("first_buy_seq"),
    )
    return grouped.select(
        "user_id", F.timestamp_seconds("w").alias("window_start"), "views", "buys", "first_buy_seq"
    )


def _sessions(df: DataFrame, gap_s: Column) -> DataFrame:
    """Sessions per user: rows whose ``[ts_s, ts_s + gap_s]`` overlap or touch.

    Rows are counted per user, second and gap first, so the task that merges a
    very active user's sessions gets at most a few rows per second. Both steps
    place their rows in tasks of bounded size before they build any groups.
    """
    tasks = task_count(df, ROWS_PER_TASK)
    rows = df.select("user_id", "ts_s", gap_s.alias("gap_s"), (F.col("behavior") == "pv").alias("view"))
    seconds = (
        rows.repartition(tasks, "user_id", "ts_s")
        .groupBy("user_id", "ts_s", "gap_s")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("view").alias("views"))
        .repartition(tasks, "user_id")
    )
    gap = F.concat(F.col("gap_s").cast("string"), F.lit(" seconds"))
    session = F.session_window(F.timestamp_seconds("ts_s"), gap)
    return (
        seconds.groupBy("user_id", session.alias("session"))
        .agg(F.sum("events").alias("events"), F.sum("views").alias("views"))
        .select(
            "user_id",
            F.col("session.start").alias("session_start"),
            F.col("session.end").alias("session_end"),
            "events",
            "views",
        )
    )


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per user split by 30 minutes of inactivity, with their views."""
    return _sessions(_timed(spark, base_dir), F.lit(SESSION_GAP_S))


def behavior_gap() -> Column:
    """Inactivity gap set by a row's behaviour, in seconds."""
    b = F.col("behavior")
    return (
        F.when(b == "pv", F.lit(10 * 60))
        .when(b.isin("cart", "fav", "buy"), F.lit(30 * 60))
        .otherwise(F.lit(5 * 60))
    )


def dynamic_gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per user where each behaviour sets its own inactivity gap."""
    return _sessions(_timed(spark, base_dir), behavior_gap()).drop("views")


# DuckDB statements of the same results, used to check the Spark ones.
VIEW_BUY_WINDOW_JOIN_CHECK_SQL = """
SELECT v.user_id, make_timestamp((v.ts_s - v.ts_s % 3600) * 1000000) AS window_start,
       v.seq AS view_seq, b.seq AS buy_seq
FROM behavior_log v JOIN behavior_log b
  ON v.user_id = b.user_id AND v.ts_s - v.ts_s % 3600 = b.ts_s - b.ts_s % 3600
WHERE v.behavior = 'pv' AND b.behavior = 'buy'
"""

VIEW_THEN_BUY_WITHIN_CHECK_SQL = """
SELECT v.user_id, v.seq AS view_seq, b.seq AS buy_seq, b.ts_s - v.ts_s AS gap_s
FROM behavior_log v JOIN behavior_log b
  ON v.user_id = b.user_id AND b.ts_s BETWEEN v.ts_s AND v.ts_s + 21600
WHERE v.behavior = 'pv' AND b.behavior = 'buy'
"""

VIEW_BUY_COGROUP_CHECK_SQL = """
SELECT user_id, make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       min(seq) FILTER (WHERE behavior = 'buy') AS first_buy_seq
FROM behavior_log WHERE ts_s IS NOT NULL AND behavior IN ('pv', 'buy')
GROUP BY user_id, ts_s - ts_s % 3600
"""

_SESSIONS = """
p AS (SELECT *, max(ts_s + gap) OVER (PARTITION BY user_id ORDER BY ts_s, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR ts_s > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS sid FROM p)
"""

USER_SESSIONS_CHECK_SQL = """
WITH r AS (SELECT seq, user_id, behavior, ts_s, 1800 AS gap FROM behavior_log
           WHERE ts_s IS NOT NULL),""" + _SESSIONS + """
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start,
       make_timestamp(max(ts_s + gap) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views
FROM s GROUP BY user_id, sid
"""

DYNAMIC_GAP_SESSIONS_CHECK_SQL = """
WITH r AS (SELECT seq, user_id, behavior, ts_s,
                  CASE WHEN behavior = 'pv' THEN 600
                       WHEN behavior IN ('cart', 'fav', 'buy') THEN 1800 ELSE 300 END AS gap
           FROM behavior_log WHERE ts_s IS NOT NULL),""" + _SESSIONS + """
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start,
       make_timestamp(max(ts_s + gap) * 1000000) AS session_end, count(*) AS events
FROM s GROUP BY user_id, sid
"""


# --- abandoned carts --------------------------------------------------------

DAY_S = 86_400


def unsettled_carts(behavior: DataFrame, within_s: int = DAY_S) -> DataFrame:
    """Cart rows whose user does not buy the item within ``within_s`` seconds.

    Rows are compared within a user, an item and a span of ``within_s`` seconds, so
    that no task holds a pair's whole history; each purchase also counts in the span
    before its own, whose cart rows it may settle.
    """
    bought = F.col("behavior") == "buy"
    span = F.floor(F.col("ts_s") / F.lit(within_s))
    spans = F.when(bought, F.array(span, span - 1)).otherwise(F.array(span))
    ahead = Window.partitionBy("user_id", "item_id", "_span").orderBy("ts_s").rangeBetween(0, within_s)
    rows = behavior.where(F.col("behavior").isin("cart", "buy") & F.col("ts_s").between(946684800, 4102444799))
    return (
        rows.withColumn("_span", F.explode(spans))
        .withColumn("_settled", F.max(bought).over(ahead))
        .where((F.col("behavior") == "cart") & ~F.col("_settled"))
        .drop("_span", "_settled")
    )


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items put in the cart and not bought within a day, for reminders."""
    carts = unsettled_carts(read_table(spark, base_dir, "behavior_log"))
    return carts.select("seq", "user_id", "item_id", "category_id", "ts_s")


ABANDONED_CARTS_CHECK_SQL = """
SELECT seq, user_id, item_id, category_id, ts_s FROM behavior_log c
WHERE behavior = 'cart' AND ts_s >= 946684800 AND ts_s < 4102444800 AND NOT EXISTS (
  SELECT 1 FROM behavior_log b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
  AND b.ts_s >= c.ts_s AND b.ts_s <= c.ts_s + 86400 AND b.ts_s < 4102444800)
"""
