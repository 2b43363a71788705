"""Page views per region and time window, stated in SQL over an event-time view.

The access table is exposed to SQL with ``access_ms`` turned into the event
time column ``access_time``; the windowed counts are plain ``GROUP BY
window(...)`` statements that Catalyst plans as a partial and a final
aggregate. On a stream the same view carries a watermark and closed windows
are appended to CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import CSV_OPTIONS, read_table

ACCESS_VIEW = "page_access_events"


def access_events(access: DataFrame) -> DataFrame:
    """Access rows with an event time: rows without ``access_ms`` are dropped."""
    return access.where(F.col("access_ms").isNotNull()).withColumn(
        "access_time", F.timestamp_millis("access_ms")
    )


def register_access_view(spark: SparkSession, access: DataFrame, name: str = ACCESS_VIEW) -> str:
    """Expose access rows as a SQL view with ``access_time`` as event time."""
    events = access_events(access)
    if events.isStreaming:
        events = events.withWatermark("access_time", "0 seconds")
    events.createOrReplaceTempView(name)
    return name


# Views per region in 2-minute tumbling windows; a null region counts 0.
REGION_PAGE_VIEWS_SQL = """
SELECT window.start AS window_start, window.end AS window_end, region, count(region) AS pv
FROM {view}
GROUP BY window(access_time, '2 minutes'), region
"""


def region_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per region and 2-minute window."""
    view = register_access_view(spark, read_table(spark, base_dir, "page_access"))
    return spark.sql(REGION_PAGE_VIEWS_SQL.format(view=view))


def write_csv(result: DataFrame, path: str) -> None:
    """Append a windowed result to CSV files, strings kept exactly."""
    result.write.mode("append").options(**CSV_OPTIONS).csv(path)


# Views per region and calendar day at UTC+8: day windows start 8 hours
# before UTC midnight.
LOCAL_DAY_PAGE_VIEWS_SQL = """
SELECT window.start AS day_start, region, count(*) AS views
FROM {view}
GROUP BY window(access_time, '1 day', '1 day', '-8 hours'), region
"""


def local_day_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per region and local (UTC+8) calendar day."""
    view = register_access_view(spark, read_table(spark, base_dir, "page_access"))
    return spark.sql(LOCAL_DAY_PAGE_VIEWS_SQL.format(view=view))


# The user function: last day of the month of a date, as a SQL function that
# Catalyst inlines into the plan.
MONTH_END_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION month_end(d DATE) RETURNS DATE RETURN last_day(d)"
)

MONTH_END_DATES_SQL = """
SELECT access_date, month_end(access_date) AS month_end, count(*) AS accesses
FROM (SELECT to_date(access_time) AS access_date FROM {view})
GROUP BY access_date
"""


def register_month_end(spark: SparkSession) -> None:
    spark.sql(MONTH_END_FUNCTION)


def month_end_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accesses per UTC date with the month's last day from the SQL function."""
    register_month_end(spark)
    view = register_access_view(spark, read_table(spark, base_dir, "page_access"))
    return spark.sql(MONTH_END_DATES_SQL.format(view=view))


# DuckDB statements of the same results, used to check the Spark ones.
REGION_PAGE_VIEWS_CHECK_SQL = """
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 120000) * 1000) AS window_end,
       region, count(region) AS pv
FROM (SELECT access_ms - access_ms % 120000 AS w, region FROM page_access
      WHERE access_ms IS NOT NULL)
GROUP BY w, region
"""

LOCAL_DAY_PAGE_VIEWS_CHECK_SQL = """
SELECT make_timestamp(d * 1000) AS day_start, region, count(*) AS views
FROM (SELECT access_ms + 28800000 - (access_ms + 28800000) % 86400000 - 28800000 AS d, region
      FROM page_access WHERE access_ms IS NOT NULL)
GROUP BY d, region
"""

MONTH_END_DATES_CHECK_SQL = """
SELECT access_date, last_day(access_date) AS month_end, count(*) AS accesses
FROM (SELECT CAST(make_timestamp(access_ms * 1000) AS DATE) AS access_date FROM page_access
      WHERE access_ms IS NOT NULL)
GROUP BY access_date
"""
