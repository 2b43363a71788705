"""Raw ``code,epoch_ms`` lines typed into a socket: parsing and event-time windows.

A line is cut at runs of characters other than ASCII letters, digits and
underscore. It is valid when it has at least two pieces and the second is a
run of digits that fits a bigint; the first piece is the code (kept as
typed), the second the event time in milliseconds. Everything else goes to a
reject table with its ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import non_word_pieces
from tideline.functions.time import floor_to
from tideline.operators.watermark import is_dropped, watermark_before
from tideline.session import checkpointed
from tideline.sources.tables import read_table

WINDOW_MS = 3000
DELAY_MS = 10_000
# The largest millisecond time that a timestamp, kept in microseconds, can hold.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def parse_fields(line: Column) -> tuple[Column, Column]:
    """``(code, time_ms)`` of a line; ``time_ms`` is null when the line is invalid."""
    pieces = non_word_pieces(line)
    second = F.get(pieces, 1)
    time_ms = F.when(second.rlike("^[0-9]+$"), second.try_cast("bigint"))
    return F.get(pieces, 0), time_ms


def to_timestamp_ms(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null for times that it cannot hold."""
    return F.when(F.abs(ms) <= F.lit(MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``code`` and ``time_ms`` (null ``time_ms``: invalid)."""
    code, time_ms = parse_fields(F.col("line"))
    return lines.select("seq", "line", code.alias("code"), time_ms.alias("time_ms"))


def parse_events(lines: DataFrame) -> DataFrame:
    """Valid lines as typed events: seq, code, time_ms and event_second."""
    parsed = parsed_lines(lines).where(F.col("time_ms").isNotNull())
    second = floor_to(F.col("time_ms"), 1000)
    return parsed.select("seq", "code", "time_ms", to_timestamp_ms(second).alias("event_second"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with their seq."""
    return parsed_lines(lines).where(F.col("time_ms").isNull()).select("seq", "line")


def write_parsed(lines: DataFrame, events_path: str, rejects_path: str) -> None:
    """Write parsed events and rejected lines; the lines are parsed once."""
    staged = checkpointed(parsed_lines(lines))
    second = floor_to(F.col("time_ms"), 1000)
    staged.where(F.col("time_ms").isNotNull()).select(
        "seq", "code", "time_ms", to_timestamp_ms(second).alias("event_second")
    ).write.mode("overwrite").parquet(events_path)
    staged.where(F.col("time_ms").isNull()).select("seq", "line").write.mode(
        "overwrite"
    ).parquet(rejects_path)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "code_lines")


def event_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events from the valid raw lines."""
    return parse_events(_lines(spark, base_dir))


def out_of_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code and 3-second window: count and first and last event time.

    Event time is the parsed time floored to the second. The watermark
    before a row is the largest earlier event time minus 10 seconds, replayed
    in ``seq`` order; rows behind it are dropped.
    """
    events = parsed_lines(_lines(spark, base_dir)).where(F.col("time_ms").isNotNull())
    events = events.withColumn("et", floor_to(F.col("time_ms"), 1000))
    marked = watermark_before(events.select("seq", "code", "et"), "et", delay=DELAY_MS)
    start = floor_to(F.col("et"), WINDOW_MS)
    kept = marked.withColumn("ws", start).where(
        # Taken from the watermark, as a window's end may not fit a bigint.
        ~is_dropped(F.col("wm_before") - F.lit(WINDOW_MS), F.col("ws"))
    )
    g = kept.groupBy("code", "ws").agg(
        F.count(F.lit(1)).alias("event_count"), F.min("et").alias("_first"), F.max("et").alias("_last")
    )
    return g.select(
        "code",
        to_timestamp_ms(F.col("ws")).alias("window_start"),
        to_timestamp_ms(F.try_add("ws", F.lit(WINDOW_MS))).alias("window_end"),
        "event_count",
        to_timestamp_ms(F.col("_first")).alias("first_time"),
        to_timestamp_ms(F.col("_last")).alias("last_time"),
    )


def window_sorted_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code and 3-second window, its event times in order (ties by seq).

    A window's list is the output itself, so gathering it is what the job
    asks for; the sort happens inside each group's array.
    """
    events = parsed_lines(_lines(spark, base_dir)).where(F.col("time_ms").isNotNull())
    g = events.groupBy("code", floor_to(F.col("time_ms"), WINDOW_MS).alias("window_start_ms")).agg(
        F.sort_array(F.collect_list(F.struct("time_ms", "seq"))).alias("_rows")
    )
    return g.select(
        "code",
        "window_start_ms",
        F.col("_rows.time_ms").alias("times"),
        F.col("_rows.seq").alias("seqs"),
    )


# Plain SQL statement of the parse, used to check the column expressions.
EVENT_LINE_PARSE_SQL = """
WITH p AS (SELECT seq, list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '')
                       AS pieces FROM code_lines),
v AS (SELECT seq, pieces[1] AS code, TRY_CAST(pieces[2] AS BIGINT) AS time_ms FROM p
      WHERE len(pieces) >= 2 AND regexp_full_match(pieces[2], '[0-9]+'))
SELECT seq, code, time_ms,
       make_timestamp((time_ms - (time_ms % 1000 + 1000) % 1000) * 1000) AS event_second
FROM v WHERE time_ms IS NOT NULL
"""

OUT_OF_ORDER_SUMMARY_SQL = """
WITH p AS (SELECT seq, list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '')
                       AS pieces FROM code_lines),
v AS (SELECT seq, pieces[1] AS code, TRY_CAST(pieces[2] AS BIGINT) AS time_ms FROM p
      WHERE len(pieces) >= 2 AND regexp_full_match(pieces[2], '[0-9]+')),
e AS (SELECT seq, code, time_ms - (time_ms % 1000 + 1000) % 1000 AS et FROM v
      WHERE time_ms IS NOT NULL),
m AS (SELECT *, max(et) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 10000 AS wm,
             et - (et % 3000 + 3000) % 3000 AS ws FROM e)
SELECT code, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000)
       AS window_end, count(*) AS event_count, make_timestamp(min(et) * 1000) AS first_time,
       make_timestamp(max(et) * 1000) AS last_time
FROM m WHERE wm IS NULL OR wm < ws + 3000 GROUP BY code, ws
"""
