"""Streaming jobs over the table folders: archive, early results, state reads.

Each function streams a table of ``base_dir`` with the file source, runs the
stream over everything available into a new folder under the session's
checkpoint root, and returns the written result read back as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.time import HOUR_MS, floor_to
from tideline.session import job_folder
from tideline.streaming import jobs


def daily_behavior_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rows archived exactly once into files per event date, read back."""
    folder = job_folder(spark, "daily-archive")
    stream = jobs.table_stream(spark, base_dir, "behavior_log")
    jobs.run_daily_archive(stream, f"{folder}/archive", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/archive").select(
        "seq", "user_id", "item_id", "category_id", "behavior", "ts_s", "event_date"
    )


def early_window_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provisional view counts per category and 10-minute window, per firing."""
    folder = job_folder(spark, "early-results")
    stream = jobs.table_stream(spark, base_dir, "behavior_log")
    jobs.run_early_results(jobs.early_view_counts(stream), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out").select(
        "firing", "category_id", "window_start", "views"
    )


USER_EVENT_STATE_SQL = """
SELECT user_id, count(*) AS events, max(ts_s) AS last_ts_s
FROM behavior_log GROUP BY user_id
"""


def state_snapshot_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's running event count and latest time, read from the stream's state."""
    folder = job_folder(spark, "user-event-state")
    stream = jobs.table_stream(spark, base_dir, "behavior_log")
    jobs.run_user_events(stream, f"{folder}/checkpoint")
    return jobs.state_snapshot(spark, f"{folder}/checkpoint").select(
        "user_id", F.col("count").alias("events"), F.col("max").alias("last_ts_s")
    )


# The new state layout of the user events: the count is kept, the latest time is
# dropped, and a number of alerts is added that starts at 0.
USER_STATE_V2 = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("alerts", T.LongType()),
    ]
)

MIGRATED_USER_STATE_SQL = """
SELECT user_id, count(*) AS events, CAST(0 AS BIGINT) AS alerts
FROM behavior_log GROUP BY user_id
"""


def state_schema_migrate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved state of the users' event counts carried to the new layout."""
    return jobs.migrate_state(state_snapshot_read(spark, base_dir), USER_STATE_V2, {"alerts": 0})


def hot_items_stream_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot-items ranking computed by the streaming job, read back."""
    folder = job_folder(spark, "hot-items-stream")
    stream = jobs.table_stream(spark, base_dir, "behavior_log")
    jobs.run_to_parquet(jobs.hot_items_stream(stream), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out").where(F.col("rnk").isNotNull())


def emit_at_deadline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's hours of behaviour, emitted once when they are over.

    The end of the input closes the hours that are still held.
    """
    folder = job_folder(spark, "held-hours")
    stream = jobs.table_stream(spark, base_dir, "behavior_log")
    jobs.run_to_parquet(jobs.emit_at_deadline(stream), f"{folder}/out", f"{folder}/checkpoint")
    emitted = spark.read.schema(jobs.HELD_SCHEMA).parquet(f"{folder}/out")
    hours = emitted.unionByName(jobs.still_held(spark, f"{folder}/checkpoint"))
    return hours.select("user_id", F.timestamp_millis("hour_start_ms").alias("hour_start"), "events", "views")


USER_HOURS_SQL = """
SELECT user_id, make_timestamp((ts_s - ts_s % 3600) * 1000000) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views
FROM behavior_log WHERE ts_s >= 946684800 AND ts_s < 4102444800
GROUP BY user_id, ts_s - ts_s % 3600
"""


def hourly_output_totals(outputs: DataFrame) -> DataFrame:
    """Records and the sum of ``attr`` per output and hour of a controlled log."""
    hour = floor_to(F.col("ts_ms"), HOUR_MS).alias("window_start_ms")
    return outputs.groupBy("output", hour).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("attr").cast("long")).alias("attr_sum")
    )


def log_control_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business logs gated by the control stream, with the totals of each output per hour."""
    folder = job_folder(spark, "log-control")
    streams = (jobs.table_stream(spark, base_dir, name) for name in ("biz_logs", "config_updates"))
    version = jobs.run_log_control(*streams, folder)
    return hourly_output_totals(jobs.read_version(spark, f"{folder}/outputs", version))


LOG_CONTROL_SUMMARY_SQL = """
WITH c AS (SELECT * FROM config_updates
           QUALIFY row_number() OVER (PARTITION BY effective_ms ORDER BY seq DESC) = 1),
g AS (SELECT l.*, coalesce(config IN ('0', '1'), false) AS passed
      FROM biz_logs l ASOF LEFT JOIN c ON l.ts_ms >= c.effective_ms),
o AS (SELECT CASE WHEN passed THEN 'pass' ELSE 'reject' END AS output, ts_ms, attr FROM g
      UNION ALL SELECT 'side', ts_ms, attr FROM g WHERE biz_id = 1)
SELECT output, ts_ms - ts_ms % 3600000 AS window_start_ms, count(*) AS records, CAST(sum(attr) AS BIGINT) AS attr_sum
FROM o GROUP BY output, ts_ms - ts_ms % 3600000
"""
