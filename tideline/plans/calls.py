"""API call analytics over message-queue call records.

Each record's ``value`` is UTF-8 JSON. Decoding parses it once into a
``VARIANT`` inside the JVM and checks every required field's JSON type
(an integer must be a JSON integer, a string a JSON string), so a status sent
as ``"200"`` or a service sent as a number is rejected rather than coerced.

The window jobs aggregate with mergeable built-ins (count, sum, min, max,
``min`` of a struct for "the row holding the extreme", ``percentile_approx``),
so every aggregate is combined map-side and the hot interface costs one
partial row per task and window. Sliding windows go through one-minute panes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import MINUTE_MS, floor_to
from tideline.operators.asof import asof_lookup, range_join, version_ranges
from tideline.operators.fold import rolling_fold
from tideline.session import checkpointed
from tideline.sources.tables import read_table, spread_for_cpu

# JSON field types as the variant reports them.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PREFIXES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL"]

FULL_CALL = ("call_id", "ts_ms", "status", "service", "interface", "latency_ms")
INTEGER_FIELDS = ("call_id", "ts_ms", "status")
STRING_FIELDS = ("service", "interface")

RECORD_COLUMNS = ["topic", "partition", "offset"]
CALL_COLUMNS = [
    "call_id", "service", "interface", "ts_ms", "status", "latency_ms",
]


def _type_ok(kind: Column, field: str) -> Column:
    """Whether a field's JSON type (as the variant reports it) is acceptable."""
    if field in INTEGER_FIELDS:
        ok = kind.isin(INTEGER_TYPES)
    elif field in STRING_FIELDS:
        ok = kind == F.lit("STRING")
    else:  # latency_ms: a number, a JSON null or absent
        ok = kind.isNull() | (kind == F.lit("VOID"))
        for prefix in NUMBER_PREFIXES:
            ok = ok | kind.startswith(prefix)
    return F.coalesce(ok, F.lit(False))


def _computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``name`` through a one-row generator so the optimizer cannot copy it.

    A filter on a column derived from ``name`` would otherwise be pushed below
    the projection with the (costly) expression inlined into it once per use.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def decode_calls(records: DataFrame, required: tuple[str, ...] = FULL_CALL) -> DataFrame:
    """Records with the typed call fields and ``error`` (null when decoded).

    The JSON text is parsed once per record into a variant; ``required``
    lists the fields whose JSON type is checked, the others are decoded when
    present but do not make a record fail.
    """
    text = F.col("value").cast("string")
    # The parser stops after the first value, so the text is put before its own
    # hash in a list: only if nothing else follows is the hash the second entry.
    mark = F.xxhash64(text).cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = _computed_once(records, "_list", F.when(F.is_valid_utf8(text), listed))
    alone = F.try_variant_get("_list", "$[1]", "string") == mark
    parsed = whole.withColumn("_v", F.when(alone, F.variant_get("_list", "$[0]", "variant")))
    kinds = F.struct(
        F.schema_of_variant("_v").alias("_object"),
        *[
            F.schema_of_variant(F.variant_get("_v", f"$.{f}", "variant")).alias(f)
            for f in FULL_CALL
        ],
    )
    typed = _computed_once(parsed, "_k", kinds)
    status = F.try_variant_get("_v", "$.status", "int")
    errors = [
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty_value")),
        F.when(~F.is_valid_utf8(text), F.lit("invalid_utf8")),
        F.when(F.col("_v").isNull(), F.lit("invalid_json")),
        F.when(~F.col("_k._object").startswith("OBJECT"), F.lit("not_an_object")),
    ]
    errors += [F.when(~_type_ok(F.col(f"_k.{f}"), f), F.lit(f"bad_{f}")) for f in required]
    if "status" in required:
        errors.append(F.when(status.isNull(), F.lit("bad_status")))
    key_text = F.col("key").cast("string")
    decoded = typed.select(
        *records.columns,
        F.when(F.is_valid_utf8(key_text), key_text).alias("key_text"),
        F.try_variant_get("_v", "$.call_id", "bigint").alias("call_id"),
        F.try_variant_get("_v", "$.service", "string").alias("service"),
        F.try_variant_get("_v", "$.interface", "string").alias("interface"),
        F.try_variant_get("_v", "$.ts_ms", "bigint").alias("ts_ms"),
        status.alias("status"),
        F.try_variant_get("_v", "$.latency_ms", "double").alias("latency_ms"),
        F.coalesce(*errors).alias("error"),
    )
    return decoded


def calls(records: DataFrame, required: tuple[str, ...] = FULL_CALL) -> DataFrame:
    """The decoded calls only."""
    return decode_calls(records, required).where(F.col("error").isNull()).drop("error")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, base_dir, "call_records"))


def call_record_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded call records with their topic, partition and offset."""
    return calls(_records(spark, base_dir)).select(*RECORD_COLUMNS, "key_text", *CALL_COLUMNS)


def decode_rejects(records: DataFrame) -> DataFrame:
    """Records that do not decode: topic, partition, offset and error."""
    return decode_calls(records).where(F.col("error").isNotNull()).select(*RECORD_COLUMNS, "error")


def write_decoded(records: DataFrame, decoded_path: str, rejects_path: str) -> None:
    """Write decoded calls and the reject table; records are decoded once."""
    staged = checkpointed(decode_calls(records))
    staged.where(F.col("error").isNull()).select(
        *RECORD_COLUMNS, "key_text", *CALL_COLUMNS
    ).write.mode("overwrite").parquet(decoded_path)
    staged.where(F.col("error").isNotNull()).select(*RECORD_COLUMNS, "error").write.mode(
        "overwrite"
    ).parquet(rejects_path)


# --- reading from chosen positions ----------------------------------------


def scan_topics(
    spark: SparkSession, records: DataFrame, topics: list[str], start
) -> DataFrame:
    """Records of ``topics`` from a start position per partition.

    ``start`` is ``"earliest"``, ``"latest"`` (none of the existing records)
    or a dict from ``(topic, partition)`` to the first offset to read;
    partitions not in the dict read from the earliest. An int is the same
    first offset for every partition. The start table is one row per
    partition, joined by broadcast.
    """
    chosen = records.where(F.col("topic").isin(topics))
    if start == "earliest":
        return chosen
    if start == "latest":
        return chosen.where(F.lit(False))
    if isinstance(start, int):
        return chosen.where(F.col("offset") >= F.lit(start))
    starts = spark.createDataFrame(
        [(t, int(p), int(o)) for (t, p), o in start.items()],
        "topic string, partition int, start_offset bigint",
    )
    joined = chosen.join(F.broadcast(starts), ["topic", "partition"], "left")
    kept = joined.where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    )
    return kept.select(*records.columns)


def topic_offset_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of ``svc.calls`` from offset 1000 of every partition."""
    records = _records(spark, base_dir)
    topics = ["svc.calls"]
    return scan_topics(spark, records, topics, 1000)


# --- window metrics -------------------------------------------------------


def _window_start(width_ms: int) -> Column:
    return floor_to(F.col("ts_ms"), width_ms)


def interface_window_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and latency sum, minimum and maximum per interface and minute."""
    c = calls(_records(spark, base_dir))
    return c.groupBy("interface", _window_start(MINUTE_MS).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("latency_ms").alias("latency_sum"),
        F.min("latency_ms").alias("latency_min"),
        F.max("latency_ms").alias("latency_max"),
    )


def slowest_call_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The slowest call per interface and minute; ties by call id, then record."""
    c = calls(_records(spark, base_dir)).where(F.col("latency_ms").isNotNull())
    best = F.min(
        F.struct(
            (-F.col("latency_ms")).alias("neg_latency"),
            "call_id",
            "topic",
            "partition",
            "offset",
        )
    )
    g = c.groupBy("interface", _window_start(MINUTE_MS).alias("window_start_ms")).agg(
        best.alias("b")
    )
    return g.select(
        "interface",
        "window_start_ms",
        F.col("b.call_id").alias("call_id"),
        (-F.col("b.neg_latency")).alias("latency_ms"),
        F.col("b.topic").alias("topic"),
        F.col("b.partition").alias("partition"),
        F.col("b.offset").alias("offset"),
    )


def service_latency_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean latency per service and 5-minute window, true and truncated."""
    c = calls(_records(spark, base_dir)).where(F.col("latency_ms").isNotNull())
    g = c.groupBy("service", _window_start(5 * MINUTE_MS).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("latency_ms").alias("avg_latency"),
        F.sum(F.col("latency_ms").try_cast("bigint")).alias("_trunc_sum"),
    )
    return g.select(
        "service",
        "window_start_ms",
        "calls",
        "avg_latency",
        F.expr("_trunc_sum div calls").cast("bigint").alias("avg_latency_trunc"),
    )


# Rank accuracy of the approximate percentiles: 1 / 10000 of the row count.
PERCENTILE_ACCURACY = 10_000


def window_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per interface and minute.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate combines map-side like a count.
    """
    c = calls(_records(spark, base_dir)).where(F.col("latency_ms").isNotNull())
    g = c.groupBy("interface", _window_start(MINUTE_MS).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return g.select(
        "interface",
        "window_start_ms",
        "calls",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p95"),
        F.col("p")[2].alias("p99"),
    )


# --- smoothed latency -------------------------------------------------------


def exponential_smoothing(previous: float, latency: float) -> float:
    """Nine tenths of the previous value and one tenth of the new one."""
    return 0.9 * previous + 0.1 * latency


def rolling_latency(
    records: DataFrame, fn: Callable[[float, float], float], start: float | None = None
) -> DataFrame:
    """Each call with ``smoothed_ms``, the fold of its interface's latencies so far.

    Calls follow each other by their record's time, topic, partition and offset.
    Those without a latency are left out.
    """
    timed = calls(records).where(F.col("latency_ms").isNotNull())
    return rolling_fold(
        timed.select("ts", *RECORD_COLUMNS, "interface", "latency_ms"),
        fn,
        keys=["interface"],
        order=["ts", *RECORD_COLUMNS],
        value="latency_ms",
        result="smoothed_ms",
        start=start,
    )


def smoothed_call_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exponentially smoothed latency of each interface after every call."""
    smoothed = rolling_latency(_records(spark, base_dir), exponential_smoothing)
    return smoothed.select(*RECORD_COLUMNS, "interface", "smoothed_ms")


# --- alerts ---------------------------------------------------------------

ALERT_FIELDS = ("call_id", "ts_ms", "status", "interface")


def failure_windows(records: DataFrame, window_min: int = 5) -> DataFrame:
    """Calls and failures per interface and window of ``window_min`` minutes, sliding by one.

    Calls are counted per interface and minute pane first; only those pane
    counts are copied into the ``window_min`` windows holding each pane.
    ``own_calls`` and ``own_failures`` count the window's first minute alone.
    """
    c = calls(records, ALERT_FIELDS)
    panes = c.groupBy("interface", F.floor(F.col("ts_ms") / F.lit(MINUTE_MS)).alias("pane")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") >= 500).alias("failures")
    )
    spread = panes.select(
        "interface",
        "calls",
        "failures",
        "pane",
        F.explode(F.sequence(F.lit(1), F.lit(window_min))).alias("_i"),
    ).withColumn("window_end_ms", (F.col("pane") + F.col("_i")) * F.lit(MINUTE_MS))
    first = F.col("_i") == window_min
    return spread.groupBy("interface", "window_end_ms").agg(
        F.sum("calls").alias("calls"),
        F.sum("failures").alias("failures"),
        F.sum(F.when(first, F.col("calls")).otherwise(0)).alias("own_calls"),
        F.sum(F.when(first, F.col("failures")).otherwise(0)).alias("own_failures"),
    )


def failure_rate_alert(
    spark: SparkSession,
    base_dir: str,
    *,
    window_min: int = 5,
    min_calls: int = 20,
    threshold: float = 0.2,
) -> DataFrame:
    """Interface windows (5 minutes, sliding by 1) with a failure share >= 20%."""
    windows = failure_windows(_records(spark, base_dir), window_min)
    rate = F.col("failures") / F.col("calls")
    return windows.where((F.col("calls") >= min_calls) & (rate >= F.lit(threshold))).select(
        "interface", "window_end_ms", "calls", "failures", rate.alias("failure_rate")
    )


def incidents(windows: DataFrame, window_min: int = 5, min_calls: int = 20, threshold: float = 0.2) -> DataFrame:
    """Alerting windows that overlap or touch, joined into one incident per outage.

    ``windows`` are those of ``failure_windows``: at most one row per interface and
    minute, however many calls there are. Every minute of an incident is counted once,
    through the window that begins with it.
    """
    rate = F.col("failures") / F.col("calls")
    alerting = (F.col("calls") >= min_calls) & (rate >= F.lit(threshold))
    minute = (F.col("window_end_ms") / F.lit(MINUTE_MS)).cast("long") - window_min
    marked = windows.withColumn("minute", minute).withColumn("alert", F.when(alerting, F.col("minute")))
    in_order = Window.partitionBy("interface").orderBy("minute")
    before = F.max("alert").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    covered = F.max("alert").over(in_order.rangeBetween(1 - window_min, 0)).isNotNull()
    opens = F.col("alert").isNotNull() & (before.isNull() | (F.col("alert") - before > window_min))
    numbered = (
        marked.withColumn("covered", covered)
        .withColumn("opens", opens.cast("int"))
        .withColumn("incident", F.sum("opens").over(in_order))
    )
    joined = numbered.where("covered").groupBy("interface", "incident").agg(
        (F.min("alert") * MINUTE_MS).alias("start_ms"),
        ((F.max("alert") + window_min) * MINUTE_MS).alias("end_ms"),
        F.count("alert").alias("alerts"),
        F.sum("own_calls").alias("calls"),
        F.sum("own_failures").alias("failures"),
        F.max(F.when(F.col("alert").isNotNull(), rate)).alias("peak_rate"),
    )
    return joined.drop("incident")


def failure_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages: each interface's joined failure alerts with start, end, size and peak."""
    return incidents(failure_windows(_records(spark, base_dir)))


# --- rule-driven metrics --------------------------------------------------

# The metrics a rule may ask for.
RULE_METRICS = ["call_count", "success_rate", "avg_latency", "max_latency", "p95_latency"]


def rule_segments(rules: DataFrame) -> DataFrame:
    """Time segments between rule changes: ``segment`` and its start ``seg_from``."""
    return rules.select(F.col("updated_ms").alias("seg_from")).distinct()


def applicable_rules(rules: DataFrame) -> DataFrame:
    """The time ranges ``[_from, _to)`` of the rule versions that apply to calls.

    A version holds until the rule's next change (of changes at one time, the
    highest seq counts). Inactive versions, periods outside 1 to 60 minutes and
    unknown metrics are dropped.
    """
    ranges = version_ranges(
        rules,
        entity=["rule_name"],
        time_col="updated_ms",
        tie="seq",
        payload=["service", "interface", "metric", "period_min", "active"],
    )
    return ranges.where(
        F.coalesce(F.col("active"), F.lit(False))
        & F.col("period_min").between(1, 60)
        & F.col("metric").isin(RULE_METRICS)
    ).select(
        "_from",
        "_to",
        "rule_name",
        F.col("service").alias("rule_service"),
        F.col("interface").alias("rule_interface"),
        "metric",
        "period_min",
    )


RULE_KEYS = ["rule_name", "metric", "period_min", "bucket_start_ms"]


def rule_metrics(calls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, metric, period and bucket: calls and the metric value.

    Calls are first reduced to counts per (service, interface, minute, rule
    segment, latency, success); only these partials meet the rule versions,
    joined by the time ranges in which these hold. The exact 95th
    percentile comes from per-latency counts and a running sum within each
    bucket, whose size is the number of distinct latencies, not of calls.
    """
    return finish_rule_metrics(rule_partials(calls_df, rules))


def rule_partials(calls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Mergeable partial counts per rule, metric, period, bucket, latency and success.

    Partials of separate batches of calls add up to the partials of all of
    them, so a stream can keep them as its state.
    """
    segments = rule_segments(rules)
    with_seg = _segment_of(
        calls_df.select("service", "interface", "ts_ms", "status", "latency_ms"), segments
    )
    partial = with_seg.groupBy(
        "service",
        "interface",
        F.floor(F.col("ts_ms") / F.lit(MINUTE_MS)).alias("minute"),
        "seg_from",
        "latency_ms",
        F.col("status").between(200, 399).alias("ok"),
    ).agg(F.count(F.lit(1)).alias("n"))
    matched = range_join(partial, applicable_rules(rules), fact_time="seg_from").where(
        "(rule_service is null or rule_service = service)"
        " and (rule_interface is null or rule_interface = interface)"
    )
    tagged = matched.select(
        "rule_name",
        "metric",
        "period_min",
        (F.col("minute") * F.lit(MINUTE_MS)).alias("_minute_ms"),
        "latency_ms",
        "ok",
        "n",
    )
    minute_ms = F.col("_minute_ms")
    tagged = tagged.withColumn(
        "bucket_start_ms", minute_ms - F.pmod(minute_ms, F.col("period_min") * F.lit(MINUTE_MS))
    ).drop("_minute_ms")
    return tagged.groupBy(*RULE_KEYS, "latency_ms", "ok").agg(F.sum("n").alias("n"))


def merge_rule_partials(previous: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Add new partial counts to earlier ones."""
    if previous is None:
        return partials
    both = previous.unionByName(partials)
    return both.groupBy(*RULE_KEYS, "latency_ms", "ok").agg(F.sum("n").alias("n"))


def finish_rule_metrics(tagged: DataFrame) -> DataFrame:
    """Metric values from partial counts."""
    keys = RULE_KEYS
    has_latency = F.col("latency_ms").isNotNull()
    summary = tagged.groupBy(*keys).agg(
        F.sum("n").alias("calls"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(F.lit(0))).alias("_ok"),
        F.sum(F.col("latency_ms") * F.col("n")).alias("_lat_sum"),
        F.sum(F.when(has_latency, F.col("n"))).alias("_lat_n"),
        F.max("latency_ms").alias("_lat_max"),
    )
    p95 = _bucket_p95(tagged.where(F.col("metric") == "p95_latency"), keys)
    joined = summary.join(p95, keys, "left")
    metric = F.col("metric")
    value = (
        F.when(metric == "call_count", F.col("calls").cast("double"))
        .when(metric == "success_rate", F.col("_ok") / F.col("calls"))
        .when(metric == "avg_latency", F.col("_lat_sum") / F.col("_lat_n"))
        .when(metric == "max_latency", F.col("_lat_max"))
        .when(metric == "p95_latency", F.col("_p95"))
    )
    return joined.select(*keys, F.col("calls").cast("bigint").alias("calls"), value.alias("value"))


def _segment_of(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Tag rows with the start of their rule segment (latest ``seg_from <= ts_ms``)."""
    tagged = asof_lookup(
        df,
        segments.withColumn("_seg", F.col("seg_from")).withColumn("_tie", F.lit(0)),
        fact_time="ts_ms",
        version_time="seg_from",
        tie="_tie",
        payload=["_seg"],
    )
    return tagged.withColumn("seg_from", F.col("_seg")).drop("_seg")


def _bucket_p95(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Smallest latency with at least 95% of a bucket's latencies at or below it."""
    counts = tagged.where(F.col("latency_ms").isNotNull()).groupBy(*keys, "latency_ms").agg(
        F.sum("n").alias("n")
    )
    upto = Window.partitionBy(*keys).orderBy("latency_ms").rowsBetween(
        Window.unboundedPreceding, 0
    )
    everything = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        "latency_ms",
        F.sum("n").over(upto).alias("_cum"),
        F.sum("n").over(everything).alias("_total"),
    )
    reached = ranked.where(F.col("_cum") * F.lit(100) >= F.col("_total") * F.lit(95))
    return reached.groupBy(*keys).agg(F.min("latency_ms").alias("_p95"))


def dynamic_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-rule call metrics per time bucket under rules that change over time."""
    return rule_metrics(
        calls(_records(spark, base_dir)), read_table(spark, base_dir, "metric_rules")
    )


# DuckDB statements of the same results, used to check the Spark ones. The
# decoding checks each field's JSON type with json_type.
_DECODED = """
r AS (SELECT topic, "partition", "offset", key, value, try(decode(value)) AS txt FROM call_records),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN txt END AS doc FROM r),
t AS (SELECT *,
             json_type(doc, '$.call_id') AS t_call_id, json_type(doc, '$.ts_ms') AS t_ts_ms,
             json_type(doc, '$.status') AS t_status, json_type(doc, '$.service') AS t_service,
             json_type(doc, '$.interface') AS t_interface, json_type(doc, '$.latency_ms') AS t_latency
      FROM j WHERE doc IS NOT NULL),
c AS (SELECT topic, "partition", "offset", try(decode(key)) AS key_text,
             t_call_id, t_ts_ms, t_status, t_interface,
             TRY_CAST(json_extract(doc, '$.call_id') AS BIGINT) AS call_id,
             json_extract_string(doc, '$.service') AS service,
             json_extract_string(doc, '$.interface') AS interface,
             TRY_CAST(json_extract(doc, '$.ts_ms') AS BIGINT) AS ts_ms,
             TRY_CAST(json_extract(doc, '$.status') AS INTEGER) AS status,
             TRY_CAST(json_extract(doc, '$.latency_ms') AS DOUBLE) AS latency_ms,
             t_call_id IN ('UBIGINT', 'BIGINT') AND t_ts_ms IN ('UBIGINT', 'BIGINT')
               AND t_status IN ('UBIGINT', 'BIGINT') AS ints_ok,
             t_service = 'VARCHAR' AND t_interface = 'VARCHAR' AS strings_ok,
             t_latency IS NULL OR t_latency IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') AS latency_ok
      FROM t)
"""

_FULL_CALLS = "WITH " + _DECODED + """,
calls AS (SELECT * FROM c WHERE ints_ok AND strings_ok AND latency_ok AND call_id IS NOT NULL
          AND ts_ms IS NOT NULL AND status IS NOT NULL)
"""

CALL_RECORD_DECODE_CHECK_SQL = _FULL_CALLS + """
SELECT topic, "partition", "offset", key_text, call_id, service, interface, ts_ms, status, latency_ms
FROM calls
"""

INTERFACE_WINDOW_LATENCY_CHECK_SQL = _FULL_CALLS + """
SELECT interface, ts_ms - ts_ms % 60000 AS window_start_ms, count(*) AS calls,
       sum(latency_ms) AS latency_sum, min(latency_ms) AS latency_min, max(latency_ms) AS latency_max
FROM calls GROUP BY interface, ts_ms - ts_ms % 60000
"""

SLOWEST_CALL_PER_WINDOW_CHECK_SQL = _FULL_CALLS + """
SELECT interface, window_start_ms, call_id, latency_ms, topic, "partition", "offset"
FROM (SELECT *, ts_ms - ts_ms % 60000 AS window_start_ms FROM calls WHERE latency_ms IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY interface, window_start_ms
                           ORDER BY latency_ms DESC, call_id, topic, "partition", "offset") = 1
"""

SERVICE_LATENCY_AVERAGE_CHECK_SQL = _FULL_CALLS + """
SELECT service, ts_ms - ts_ms % 300000 AS window_start_ms, count(*) AS calls,
       avg(latency_ms) AS avg_latency,
       CAST(trunc(sum(CAST(trunc(latency_ms) AS BIGINT)) / count(*)) AS BIGINT) AS avg_latency_trunc
FROM calls WHERE latency_ms IS NOT NULL GROUP BY service, ts_ms - ts_ms % 300000
"""

FAILURE_RATE_ALERT_CHECK_SQL = "WITH " + _DECODED + """,
calls AS (SELECT * FROM c WHERE t_call_id IN ('UBIGINT', 'BIGINT') AND t_ts_ms IN ('UBIGINT', 'BIGINT')
          AND t_status IN ('UBIGINT', 'BIGINT') AND t_interface = 'VARCHAR' AND call_id IS NOT NULL
          AND ts_ms IS NOT NULL AND status IS NOT NULL),
w AS (SELECT interface, (CAST(floor(ts_ms / 60000) AS BIGINT) + i) * 60000 AS window_end_ms,
             status FROM calls, range(1, 6) s(i))
SELECT interface, window_end_ms, count(*) AS calls, count(*) FILTER (WHERE status >= 500) AS failures,
       count(*) FILTER (WHERE status >= 500) / count(*) AS failure_rate
FROM w GROUP BY interface, window_end_ms
HAVING count(*) >= 20 AND count(*) FILTER (WHERE status >= 500) / count(*) >= 0.2
"""

FAILURE_INCIDENTS_CHECK_SQL = FAILURE_RATE_ALERT_CHECK_SQL.split("SELECT interface, window_end_ms, count(*) AS calls")[0] + """,
a AS (SELECT interface, window_end_ms - 300000 AS s, window_end_ms AS e,
             count(*) FILTER (WHERE status >= 500) / count(*) AS rate
      FROM w GROUP BY interface, window_end_ms HAVING count(*) >= 20 AND rate >= 0.2),
n AS (SELECT *, CASE WHEN s <= lag(e) OVER (PARTITION BY interface ORDER BY s) THEN 0 ELSE 1 END AS opens FROM a),
g AS (SELECT *, sum(opens) OVER (PARTITION BY interface ORDER BY s) AS id FROM n),
i AS (SELECT interface, id, min(s) AS start_ms, max(e) AS end_ms, count(*) AS alerts, max(rate) AS peak_rate
      FROM g GROUP BY interface, id)
SELECT i.interface, start_ms, end_ms, alerts, count(*) AS calls,
       count(*) FILTER (WHERE status >= 500) AS failures, any_value(peak_rate) AS peak_rate
FROM i JOIN calls c ON c.interface = i.interface AND c.ts_ms >= start_ms AND c.ts_ms < end_ms
GROUP BY i.interface, start_ms, end_ms, alerts
"""

TOPIC_OFFSET_SCAN_CHECK_SQL = """
SELECT * FROM call_records WHERE topic = 'svc.calls' AND "offset" >= 1000
"""
