"""Jobs over the shop's behaviour log: cleaning, profiles, conversion, buckets.

Each function takes the session and the folder holding the tables and
returns a DataFrame; writers that persist a result take an output path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import (
    MAX_RENDERABLE_S,
    YEAR_2000_S,
    YEAR_2100_S,
    in_range,
    utc_date_of_seconds,
)
from tideline.operators.windows import iso_week_start, month_start
from tideline.session import checkpointed, job_folder
from tideline.sources.tables import read_table

# The four behaviour values a valid record may hold, exactly as written.
BEHAVIORS = ["pv", "cart", "fav", "buy"]

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log")


def _calendar_rows(df: DataFrame) -> DataFrame:
    """Rows whose time renders as a calendar date with a four-digit year."""
    return df.where(F.col("ts_s").between(0, MAX_RENDERABLE_S))


# --- cleaning -------------------------------------------------------------


def dedup_events(df: DataFrame) -> DataFrame:
    """Keep the first delivery (lowest ``seq``) of every distinct event.

    Deliveries of one event agree on all event columns, nulls included, so the
    event columns are the grouping key and the first delivery is ``min(seq)``.
    The aggregate combines map-side, so a hot event costs one row per task.
    """
    first = df.groupBy(*EVENT_COLUMNS).agg(F.min("seq").alias("seq"))
    return first.select("seq", *EVENT_COLUMNS)


def dedup_redelivered_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour events without redeliveries: the first delivery of each."""
    return dedup_events(_behavior(spark, base_dir))


def validation_reason(df: DataFrame) -> Column:
    """The first failing check of a behaviour record, null when it is valid."""
    ts = F.col("ts_s")
    return (
        F.when(ts.isNull(), F.lit("missing_time"))
        .when((ts < YEAR_2000_S) | (ts >= YEAR_2100_S), F.lit("bad_time"))
        .when(~F.coalesce(F.col("behavior").isin(BEHAVIORS), F.lit(False)), F.lit("bad_behavior"))
    )


def classify_behavior(df: DataFrame) -> DataFrame:
    """All columns plus ``status`` (valid or quarantine) and ``reason``."""
    reason = validation_reason(df)
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )


def behavior_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity verdict per behaviour record: seq, status and reason."""
    return classify_behavior(_behavior(spark, base_dir)).select("seq", "status", "reason")


def write_validated(classified: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid rows and quarantined rows (with their reason) to two tables.

    The classified rows are checkpointed once so that both writes read the
    source a single time.
    """
    staged = checkpointed(classified)
    staged.where(F.col("status") == "valid").drop("status", "reason").write.mode(
        "overwrite"
    ).parquet(valid_path)
    staged.where(F.col("status") == "quarantine").drop("status").write.mode("overwrite").parquet(
        quarantine_path
    )


# --- rendering ------------------------------------------------------------


def event_time_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds to milliseconds, rendered as UTC text with milliseconds."""
    df = _calendar_rows(_behavior(spark, base_dir))
    ts_ms = F.col("ts_s") * F.lit(1000)
    return df.select(
        "seq",
        ts_ms.alias("ts_ms"),
        F.date_format(F.timestamp_millis(ts_ms), "yyyy-MM-dd HH:mm:ss.SSS").alias("rendered"),
    )


# --- profiles and rates ---------------------------------------------------


def user_behavior_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: row count, counts per behaviour value, distinct items, time span.

    Two aggregates keyed by user (one of them per user and behaviour value)
    are joined on the user; both are hash-partitioned by user, so the join
    adds no exchange of its own.
    """
    df = _behavior(spark, base_dir).select("user_id", "item_id", "behavior", "ts_s")
    totals = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.min("ts_s").alias("first_ts_s"),
        F.max("ts_s").alias("last_ts_s"),
    )
    per_value = (
        df.where(F.col("behavior").isNotNull())
        .groupBy("user_id", "behavior")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("behavior", "n"))).alias("by_behavior"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    return totals.join(per_value, "user_id", "left").select(
        "user_id",
        "events",
        F.coalesce("by_behavior", empty).alias("by_behavior"),
        "distinct_items",
        "first_ts_s",
        "last_ts_s",
    )


def daily_conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and UTC day: viewers, buyers, users who did both, and the rate."""
    df = _calendar_rows(_behavior(spark, base_dir)).where(F.col("behavior").isin("pv", "buy"))
    per_user = df.groupBy(
        "category_id", utc_date_of_seconds(F.col("ts_s")).alias("day"), "user_id"
    ).agg(
        F.max(F.col("behavior") == "pv").alias("viewed"),
        F.max(F.col("behavior") == "buy").alias("bought"),
    )
    daily = per_user.groupBy("category_id", "day").agg(
        F.count_if("viewed").alias("viewers"),
        F.count_if("bought").alias("buyers"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("converted"),
    )
    rate = F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers"))
    return daily.select("category_id", "day", "viewers", "buyers", "converted", rate.alias("rate"))


# --- calendar buckets -----------------------------------------------------


def calendar_bucket_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per category in ISO-week and calendar-month buckets.

    Views are first counted per category and day; only those daily counts
    are copied into the week and month holding each day.
    """
    v = _calendar_rows(_behavior(spark, base_dir)).where(F.col("behavior") == "pv")
    daily = v.groupBy("category_id", utc_date_of_seconds(F.col("ts_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    buckets = daily.select(
        "category_id",
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("week").alias("kind"), iso_week_start(F.col("day")).alias("start")),
                F.struct(F.lit("month").alias("kind"), month_start(F.col("day")).alias("start")),
            )
        ).alias("b"),
    )
    return buckets.groupBy(
        F.col("b.kind").alias("bucket_kind"), F.col("b.start").alias("bucket_start"), "category_id"
    ).agg(F.sum("n").cast("long").alias("views"))


# --- routing --------------------------------------------------------------


def behavior_tags() -> Column:
    """Sub-stream names of a row, in a fixed order: view, intent, purchase, night.

    Night is the UTC hours 0 to 5, taken from the time of day in seconds.
    """
    b = F.col("behavior")
    second_of_day = F.pmod(F.col("ts_s"), F.lit(86400))
    return F.array_compact(
        F.array(
            F.when(b == "pv", F.lit("view")),
            F.when(b.isin("cart", "fav"), F.lit("intent")),
            F.when(b == "buy", F.lit("purchase")),
            F.when(F.col("ts_s").isNotNull() & (second_of_day < 6 * 3600), F.lit("night")),
        )
    )


def select_streams(tagged: DataFrame, names: list[str], tags_col: str = "tags") -> DataFrame:
    """Rows carrying at least one of ``names``; each row appears once."""
    wanted = F.array(*[F.lit(n) for n in names])
    return tagged.where(F.arrays_overlap(F.col(tags_col), wanted))


def behavior_stream_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the intent and purchase streams with their full tag lists."""
    tagged = _behavior(spark, base_dir).select("seq", behavior_tags().alias("tags"))
    return select_streams(tagged, ["intent", "purchase"])


# --- message records ------------------------------------------------------


def encode_behavior_records(df: DataFrame) -> DataFrame:
    """Behaviour rows as keyed message records with a per-row topic.

    topic is ``behavior.<behavior>``, key the user id as UTF-8 decimal bytes
    and value the row as a JSON object without its null fields.
    """
    valid = df.where(F.col("behavior").isin(BEHAVIORS))
    return valid.select(
        F.concat(F.lit("behavior."), F.col("behavior")).alias("topic"),
        F.col("user_id").cast("string").cast("binary").alias("key"),
        F.to_json(F.struct("seq", *EVENT_COLUMNS)).cast("binary").alias("value"),
    )


def behavior_record_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid behaviour rows as keyed JSON message records with a topic per behaviour."""
    return encode_behavior_records(_behavior(spark, base_dir))


def write_records(records: DataFrame, path: str) -> None:
    """Append keyed records to Parquet files, one folder per topic.

    A streaming run with a checkpoint writes each record at least once; a
    replayed batch is skipped by the file sink's commit log.
    """
    records.write.mode("append").partitionBy("topic").parquet(path)


def in_plausible_years(col: str = "ts_s") -> Column:
    """Event time within the years 2000 to 2099."""
    return in_range(F.col(col), YEAR_2000_S, YEAR_2100_S)


# DuckDB statements of the same results, used to check the Spark ones.
DEDUP_REDELIVERED_BEHAVIOR_CHECK_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts_s FROM behavior_log
GROUP BY user_id, item_id, category_id, behavior, ts_s
"""

BEHAVIOR_INGEST_VALIDATE_CHECK_SQL = """
SELECT seq, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantine' END AS status, reason
FROM (SELECT seq, CASE WHEN ts_s IS NULL THEN 'missing_time'
                       WHEN ts_s < 946684800 OR ts_s >= 4102444800 THEN 'bad_time'
                       WHEN behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')
                         THEN 'bad_behavior' END AS reason
      FROM behavior_log)
"""

EVENT_TIME_RENDER_CHECK_SQL = """
SELECT seq, ts_s * 1000 AS ts_ms, strftime(make_timestamp(ts_s * 1000000), '%Y-%m-%d %H:%M:%S.%g')
       AS rendered
FROM behavior_log WHERE ts_s BETWEEN 0 AND 253402300799
"""

DAILY_CONVERSION_RATE_CHECK_SQL = """
WITH r AS (SELECT category_id, CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, user_id, behavior
           FROM behavior_log WHERE ts_s BETWEEN 0 AND 253402300799 AND behavior IN ('pv', 'buy')),
u AS (SELECT category_id, day, user_id, bool_or(behavior = 'pv') AS viewed,
             bool_or(behavior = 'buy') AS bought FROM r GROUP BY ALL)
SELECT category_id, day, count(*) FILTER (WHERE viewed) AS viewers,
       count(*) FILTER (WHERE bought) AS buyers,
       count(*) FILTER (WHERE viewed AND bought) AS converted,
       CASE WHEN count(*) FILTER (WHERE viewed) > 0
            THEN count(*) FILTER (WHERE viewed AND bought) / count(*) FILTER (WHERE viewed) END
         AS rate
FROM u GROUP BY category_id, day
"""

CALENDAR_BUCKET_VIEWS_CHECK_SQL = """
WITH d AS (SELECT category_id, CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day FROM behavior_log
           WHERE behavior = 'pv' AND ts_s BETWEEN 0 AND 253402300799)
SELECT 'week' AS bucket_kind, CAST(date_trunc('week', day) AS DATE) AS bucket_start, category_id,
       count(*) AS views FROM d GROUP BY ALL
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), category_id, count(*) FROM d GROUP BY ALL
"""

USER_BEHAVIOR_PROFILE_CHECK_SQL = """
WITH t AS (SELECT user_id, count(*) AS events, count(DISTINCT item_id) AS distinct_items,
                  min(ts_s) AS first_ts_s, max(ts_s) AS last_ts_s FROM behavior_log GROUP BY user_id),
b AS (SELECT user_id, map_from_entries(list({'k': behavior, 'v': n})) AS by_behavior
      FROM (SELECT user_id, behavior, count(*) AS n FROM behavior_log WHERE behavior IS NOT NULL
            GROUP BY ALL) GROUP BY user_id)
SELECT t.user_id, events, coalesce(by_behavior, MAP {}) AS by_behavior, distinct_items,
       first_ts_s, last_ts_s
FROM t LEFT JOIN b USING (user_id)
"""

BEHAVIOR_STREAM_SPLIT_CHECK_SQL = """
WITH t AS (SELECT seq, list_filter([CASE WHEN behavior = 'pv' THEN 'view' END,
                                   CASE WHEN behavior IN ('cart', 'fav') THEN 'intent' END,
                                   CASE WHEN behavior = 'buy' THEN 'purchase' END,
                                   CASE WHEN ts_s IS NOT NULL AND ((ts_s % 86400) + 86400) % 86400 < 21600
                                        THEN 'night' END], lambda x: x IS NOT NULL) AS tags
           FROM behavior_log)
SELECT seq, tags FROM t WHERE list_contains(tags, 'intent') OR list_contains(tags, 'purchase')
"""


def behavior_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rows written as CSV and read back with the fixed schema.

    The CSV files go to a new folder under the session's checkpoint root.
    """
    from tideline.sources.tables import read_csv_table, write_csv_table

    folder = job_folder(spark, "behavior-csv")
    write_csv_table(_behavior(spark, base_dir), folder)
    return read_csv_table(spark, folder, "behavior_log")


BEHAVIOR_CSV_ROUNDTRIP_CHECK_SQL = "SELECT * FROM behavior_log"


# --- weekly reach -------------------------------------------------------------

# Buckets of a distinct-count sketch, as a power of two: a standard error of about 0.7%.
SKETCH_BITS = 14


def daily_reach(behavior: DataFrame) -> DataFrame:
    """A mergeable sketch of the different users per category and UTC day.

    Returns category_id, day and visitors_sketch, at most 16 kB each, small enough to
    keep as a table that later days are merged from.
    """
    dated = behavior.where(F.col("ts_s").between(946684800, 4102444799))
    day = F.to_date(F.timestamp_seconds("ts_s")).alias("day")
    return dated.groupBy("category_id", day).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors_sketch"))


def reach_over_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per category and day of ``daily``, about how many users it had in the last ``days`` days.

    Each day's sketch is merged into the following days; a day without rows of its own gives none.
    """
    ahead = F.sequence(F.lit(0), F.lit(days - 1))
    spread = daily.select("category_id", "day", "visitors_sketch", F.explode(ahead).alias("_later"))
    merged = spread.groupBy("category_id", F.date_add("day", F.col("_later")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors_sketch")).alias("visitors"),
        F.min("_later").alias("_nearest"),
    )
    return merged.where("_nearest = 0").drop("_nearest")


def weekly_category_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and day, about how many users were active in the last seven days."""
    return reach_over_days(daily_reach(read_table(spark, base_dir, "behavior_log")))


WEEKLY_CATEGORY_REACH_SQL = """
WITH d AS (SELECT DISTINCT category_id, CAST(to_timestamp(ts_s) AS DATE) AS day, user_id FROM behavior_log
           WHERE ts_s >= 946684800 AND ts_s < 4102444800),
k AS (SELECT DISTINCT category_id, day FROM d)
SELECT k.category_id, k.day, count(DISTINCT user_id) AS visitors
FROM k JOIN d ON k.category_id IS NOT DISTINCT FROM d.category_id AND d.day BETWEEN k.day - 6 AND k.day
GROUP BY k.category_id, k.day
"""
