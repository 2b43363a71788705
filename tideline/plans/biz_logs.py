"""Keyed rolling and windowed jobs over business log records.

Rows are keyed by ``biz_id`` (a null id is one key of its own) and ordered by
arrival, ``seq``. There are only a handful of ids, so one key may hold a
large share of all rows: every running aggregate goes through the bucketed
scan of ``tideline.operators.scan`` (buckets of ``SEQ_BUCKET`` consecutive
``seq`` values), never through a window partitioned by the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.modular import mod_inverse, mod_pow
from tideline.functions.time import HOUR_MS
from tideline.operators.asof import asof_lookup
from tideline.operators.iterate import iterate
from tideline.operators.ranking import top_n
from tideline.operators.scan import Measure, range_bucket, running
from tideline.operators.udf import register_table_function
from tideline.sources.tables import read_table

SEQ_BUCKET = 1 << 14
KEY = ["biz_id"]

# The seeded checksum fold: acc = (acc * 31 + attr + 1000) mod 1000000007, from 17.
FOLD_SEED = 17
FOLD_MULTIPLIER = 31
FOLD_OFFSET = 1000
FOLD_MODULUS = 1_000_000_007


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "biz_logs")


def _scan(df: DataFrame, measures: list[Measure], keys=None, inclusive=True) -> DataFrame:
    return running(
        df,
        keys=KEY if keys is None else keys,
        order=["seq"],
        bucket=("seq", SEQ_BUCKET),
        measures=measures,
        inclusive=inclusive,
    )


# --- routing and gating ---------------------------------------------------


def route_by_biz_id(df: DataFrame) -> DataFrame:
    """``route`` is ``side`` for business id 1, else ``main`` (null id included)."""
    return df.withColumn(
        "route", F.when(F.coalesce(F.col("biz_id") == 1, F.lit(False)), "side").otherwise("main")
    )


def biz_id_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log record's route: the side output for business id 1, else main."""
    return route_by_biz_id(_logs(spark, base_dir)).select("seq", "route")


def write_routes(routed: DataFrame, path: str) -> None:
    """Write the main and side outputs in one pass, as ``route=main`` and
    ``route=side`` folders of one table."""
    routed.write.mode("overwrite").partitionBy("route").parquet(path)


# Settings under which a log record passes, compared exactly.
PASSING_CONFIGS = ["0", "1"]


def gate_by_config(logs: DataFrame, config: DataFrame) -> DataFrame:
    """Logs with the config in force at their time and ``pass`` or ``reject``."""
    joined = asof_lookup(
        logs,
        config.withColumnRenamed("seq", "config_seq"),
        fact_time="ts_ms",
        version_time="effective_ms",
        tie="config_seq",
        payload=["config"],
    )
    passes = F.coalesce(F.col("config").isin(PASSING_CONFIGS), F.lit(False))
    return joined.withColumn("outcome", F.when(passes, "pass").otherwise("reject"))


def write_gated(gated: DataFrame, path: str) -> None:
    """Write passed and rejected records in one pass, as ``outcome=pass`` and
    ``outcome=reject`` folders of one table."""
    gated.write.mode("overwrite").partitionBy("outcome").parquet(path)


def config_gated_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log record's config in force and whether it passes the gate."""
    gated = gate_by_config(
        _logs(spark, base_dir).select("seq", "ts_ms"),
        read_table(spark, base_dir, "config_updates"),
    )
    return gated.select("seq", "config", "outcome")


# --- rolling per key ------------------------------------------------------


def rolling_reduce_attr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of attr per business id after every row (null before any)."""
    out = _scan(_logs(spark, base_dir), [Measure("reduced", "sum", F.col("attr").cast("long"))])
    return out.select("seq", "biz_id", "reduced")


def rolling_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minimum and maximum of attr per business id."""
    out = _scan(
        _logs(spark, base_dir),
        [Measure("running_min", "min", F.col("attr")), Measure("running_max", "max", F.col("attr"))],
    )
    return out.select("seq", "biz_id", "running_min", "running_max")


def rolling_max_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every row, the record with the largest attr so far (earliest on ties)."""
    best = F.when(
        F.col("attr").isNotNull(),
        F.struct(F.col("attr"), (-F.col("seq")).alias("neg_seq"), F.col("ts_ms")),
    )
    out = _scan(_logs(spark, base_dir), [Measure("_best", "max", best)])
    return out.select(
        "seq",
        (-F.col("_best.neg_seq")).alias("max_seq"),
        F.col("_best.attr").alias("max_attr"),
        F.col("_best.ts_ms").alias("max_ts_ms"),
    )


def prior_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of attr over the key's earlier rows (null attr counts 0)."""
    out = _scan(
        _logs(spark, base_dir),
        [Measure("_prior", "sum", F.coalesce(F.col("attr"), F.lit(0)).cast("long"))],
        inclusive=False,
    )
    return out.select("seq", "biz_id", F.coalesce("_prior", F.lit(0)).cast("long").alias("prior_total"))


def affine_checksum(df: DataFrame, keys: list[str]) -> DataFrame:
    """Running seeded fold ``acc = (acc*31 + attr + 1000) mod p`` per key.

    Uses the closed form of ``tideline.functions.modular``: with ``k`` the
    number of non-null attr so far and ``i`` each term's index,
    ``acc = 31^k * (17 + sum c_i * 31^-i)``. The index and the sum are two
    bucketed running aggregates, so the fold is parallel within a key.
    """
    has = F.col("attr").isNotNull()
    bucket = range_bucket(df, "seq", SEQ_BUCKET)
    indexed = running(
        df,
        keys=keys,
        order=["seq"],
        bucket=bucket,
        measures=[Measure("_k", "count", has)],
    )
    inverse = mod_inverse(FOLD_MULTIPLIER, FOLD_MODULUS)
    term = F.when(
        has,
        (F.pmod(F.col("attr").cast("long") + F.lit(FOLD_OFFSET), F.lit(FOLD_MODULUS))
         * mod_pow(inverse, F.col("_k"), FOLD_MODULUS)) % F.lit(FOLD_MODULUS),
    ).cast("decimal(20,0)")
    summed = running(
        indexed.withColumn("_term", term),
        keys=keys,
        order=["seq"],
        bucket=bucket,
        measures=[Measure("_s", "sum", F.col("_term"))],
    )
    inner = (F.lit(FOLD_SEED) + F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(38,0)")) % F.lit(
        FOLD_MODULUS
    )
    acc = (mod_pow(FOLD_MULTIPLIER, F.col("_k"), FOLD_MODULUS) * inner.cast("long")) % F.lit(
        FOLD_MODULUS
    )
    return summed.withColumn("acc", acc.cast("long")).drop("_k", "_term", "_s")


def rolling_fold_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every prefix of the seeded order-sensitive fold of attr per business id."""
    out = affine_checksum(_logs(spark, base_dir).select("seq", "biz_id", "attr"), KEY)
    return out.select("seq", "biz_id", "acc")


def pairwise_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer mean of each two consecutive non-null values per key, then reset."""
    df = _logs(spark, base_dir).where(F.col("attr").isNotNull()).select("seq", "biz_id", "attr")
    out = _scan(
        df,
        [
            Measure("_before", "count", F.lit(True)),
            Measure("_prev", "max", F.struct("seq", "attr")),
        ],
        inclusive=False,
    )
    n = F.col("_before") + F.lit(1)
    closing = out.where(n % 2 == 0)
    return closing.select(
        "biz_id",
        (n / 2).cast("long").alias("pair_no"),
        F.col("seq").alias("last_seq"),
        F.expr("(_prev.attr + attr) div 2").cast("long").alias("avg_attr"),
    )


def parity_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Double attr, drop zeros, running sum per parity (sign of attr kept)."""
    df = _logs(spark, base_dir).where(F.col("attr").isNotNull())
    doubled = df.select(
        "seq", (F.col("attr").cast("long") * 2).alias("v"), (F.col("attr") % 2).alias("parity")
    ).where(F.col("v") != 0)
    out = _scan(doubled, [Measure("running_sum", "sum", F.col("v"))], keys=["parity"])
    return out.select("seq", F.col("parity").cast("int").alias("parity"), "running_sum")


# --- firing and eviction in hourly windows --------------------------------

WINDOW_KEYS = ["biz_id", "window_start_ms"]
FIRE_EVERY = 5


def _windowed(spark: SparkSession, base_dir: str, window_ms: int | None = HOUR_MS) -> DataFrame:
    """Log rows with ``window_start_ms``: the start of their tumbling window, or
    null for one global window per key (``window_ms`` None) that never closes."""
    if window_ms is None:
        start = F.lit(None).cast("long")
    else:
        start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms))
    return _logs(spark, base_dir).select("seq", "biz_id", "ts_ms", "attr", start.alias("window_start_ms"))


def _numbered(df: DataFrame, extra: list[Measure] | None = None) -> DataFrame:
    return _scan(df, [Measure("_n", "count", F.lit(True))] + (extra or []), keys=WINDOW_KEYS)


def every_n_running_counts(
    spark: SparkSession, base_dir: str, n: int = FIRE_EVERY, window_ms: int | None = HOUR_MS
) -> DataFrame:
    """Cumulative window result fired on every ``n``-th row of a key and hour.

    With ``window_ms`` None the window is global: one per key, fired only by
    the row count.
    """
    out = _numbered(
        _windowed(spark, base_dir, window_ms), [Measure("attr_sum", "sum", F.col("attr").cast("long"))]
    )
    fired = out.where(F.col("_n") % F.lit(n) == 0)
    return fired.select(
        "biz_id",
        "window_start_ms",
        (F.col("_n") / F.lit(n)).cast("int").alias("firing"),
        F.col("_n").cast("long").alias("rows_so_far"),
        "attr_sum",
    )


def purged_firings(
    spark: SparkSession, base_dir: str, n: int = FIRE_EVERY, window_ms: int | None = HOUR_MS
) -> DataFrame:
    """Fire every ``n``-th row; each firing covers only rows since the last one."""
    out = _numbered(_windowed(spark, base_dir, window_ms))
    firing = (F.floor((F.col("_n") - 1) / F.lit(n)) + 1).cast("int")
    groups = out.groupBy(*WINDOW_KEYS, firing.alias("firing")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("attr").cast("long")).alias("attr_sum")
    )
    return groups.where(F.col("_rows") == n).select(*WINDOW_KEYS, "firing", "attr_sum")


def evict_after_firing(
    spark: SparkSession, base_dir: str, n: int = FIRE_EVERY, keep: int = 3
) -> DataFrame:
    """Fire every ``n``-th row, then evict all but the last ``keep`` buffered rows.

    Because eviction follows the firing, a firing sees the ``keep`` rows left by
    the previous one plus the ``n`` new rows: rows ``k*n - n - keep + 1 .. k*n``.
    Its sum is a difference of two running sums, found by joining each firing
    row to the row ``n + keep`` places earlier in the same key and hour.
    """
    sums = [
        Measure("_s", "sum", F.col("attr").cast("long")),
        Measure("_values", "count", F.col("attr").isNotNull()),
    ]
    out = _numbered(_windowed(spark, base_dir), sums)
    span = n + keep
    fired = out.where(F.col("_n") % F.lit(n) == 0)
    earlier = out.where((F.col("_n") + F.lit(span)) % F.lit(n) == 0).select(
        *[F.col(k).alias(f"_e_{k}") for k in WINDOW_KEYS],
        (F.col("_n") + F.lit(span)).alias("_e_n"),
        F.col("_s").alias("_e_s"),
        F.col("_values").alias("_e_values"),
    )
    cond = [fired[k].eqNullSafe(earlier[f"_e_{k}"]) for k in WINDOW_KEYS] + [
        fired["_n"] == earlier["_e_n"]
    ]
    joined = fired.join(earlier, cond, "left")
    buffered = F.least(F.col("_n"), F.lit(span))
    # A buffer without any value has no sum.
    has_value = F.col("_values") > F.coalesce(F.col("_e_values"), F.lit(0))
    window_sum = F.when(has_value, F.col("_s") - F.coalesce(F.col("_e_s"), F.lit(0)))
    return joined.select(
        *WINDOW_KEYS,
        (F.col("_n") / F.lit(n)).cast("int").alias("firing"),
        buffered.cast("long").alias("buffered"),
        window_sum.alias("attr_sum"),
    )


def last_n_per_window(spark: SparkSession, base_dir: str, keep: int = 3) -> DataFrame:
    """Per key and hour, the result over only the ``keep`` highest-seq rows."""
    df = _windowed(spark, base_dir)
    kept = top_n(df, group=WINDOW_KEYS, order=[F.col("seq").desc()], n=keep)
    return kept.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("kept"), F.sum(F.col("attr").cast("long")).alias("attr_sum")
    )


def _with_group_stat(df: DataFrame, stat: Column, name: str) -> DataFrame:
    """Join a per-(key, hour) aggregate back to the rows (null-safe on the key)."""
    stats = df.groupBy(*WINDOW_KEYS).agg(stat.alias(name))
    stats = stats.select(*[F.col(k).alias(f"_g_{k}") for k in WINDOW_KEYS], name)
    cond = [df[k].eqNullSafe(stats[f"_g_{k}"]) for k in WINDOW_KEYS]
    return df.join(stats, cond).drop(*[f"_g_{k}" for k in WINDOW_KEYS])


def window_delta_evict(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """Drop rows whose attr differs from the last row's by ``threshold`` or more."""
    df = _windowed(spark, base_dir).where(F.col("attr").isNotNull())
    with_last = _with_group_stat(df, F.max(F.struct("seq", "attr")), "_last")
    keep = (F.col("seq") == F.col("_last.seq")) | (
        F.abs(F.col("attr") - F.col("_last.attr")) < F.lit(threshold)
    )
    return with_last.where(keep).groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("kept"), F.sum(F.col("attr").cast("long")).alias("attr_sum")
    )


def window_recent_rows(spark: SparkSession, base_dir: str, span_ms: int = 300_000) -> DataFrame:
    """Keep rows within ``span_ms`` of the latest row of their key and hour."""
    df = _windowed(spark, base_dir)
    with_max = _with_group_stat(df, F.max("ts_ms"), "_max_ts")
    kept = with_max.where(F.col("ts_ms") >= F.col("_max_ts") - F.lit(span_ms))
    return kept.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("kept"), F.sum(F.col("attr").cast("long")).alias("attr_sum")
    )


def window_attr_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and hour, the seeded fold of attr in arrival order, and row count."""
    df = _windowed(spark, base_dir)
    folded = affine_checksum(df, WINDOW_KEYS)
    # The fold's value after the window's last row is the window result.
    last = folded.groupBy(*WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct("seq", "acc")).alias("_last")
    )
    return last.select(*WINDOW_KEYS, "rows", F.col("_last.acc").alias("acc"))


def iterate_until_settled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtract 1 from each attr until the result is at or below 0.

    Each value takes at least one step; results above 0 loop back.
    """
    df = _logs(spark, base_dir).where(F.col("attr").isNotNull()).select("seq", "attr")
    settled = iterate(df, "attr", lambda v: v - F.lit(1), lambda v: v > F.lit(0))
    return settled.select(
        "seq", F.col("attr").cast("int").alias("final_value"), F.col("rounds").cast("int")
    )


# DuckDB statements of the same results with ordinary window functions over
# whole keys, used to check the bucketed scans.
_KEYED = "PARTITION BY biz_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

ROLLING_REDUCE_ATTR_CHECK_SQL = f"""
SELECT seq, biz_id, CAST(sum(attr) OVER ({_KEYED}) AS BIGINT) AS reduced FROM biz_logs
"""

ROLLING_MIN_MAX_CHECK_SQL = f"""
SELECT seq, biz_id, min(attr) OVER ({_KEYED}) AS running_min,
       max(attr) OVER ({_KEYED}) AS running_max FROM biz_logs
"""

ROLLING_MAX_ROW_CHECK_SQL = f"""
SELECT seq, m.s AS max_seq, m.a AS max_attr, m.t AS max_ts_ms
FROM (SELECT seq, arg_max({{'s': seq, 'a': attr, 't': ts_ms}},
                              CASE WHEN attr IS NOT NULL THEN [attr, -seq] END) OVER ({_KEYED}) AS m
      FROM biz_logs)
"""

PRIOR_RUNNING_TOTAL_CHECK_SQL = """
SELECT seq, biz_id, CAST(coalesce(sum(coalesce(attr, 0)) OVER (PARTITION BY biz_id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prior_total
FROM biz_logs
"""

PAIRWISE_AVERAGE_CHECK_SQL = """
WITH r AS (SELECT biz_id, seq, attr, row_number() OVER w AS k, lag(attr) OVER w AS prev
           FROM biz_logs WHERE attr IS NOT NULL WINDOW w AS (PARTITION BY biz_id ORDER BY seq))
SELECT biz_id, CAST(k // 2 AS BIGINT) AS pair_no, seq AS last_seq,
       CAST(trunc((attr + prev) / 2) AS BIGINT) AS avg_attr
FROM r WHERE k % 2 = 0
"""

PARITY_RUNNING_SUM_CHECK_SQL = """
SELECT seq, CAST(attr % 2 AS INTEGER) AS parity,
       CAST(sum(attr * 2) OVER (PARTITION BY attr % 2 ORDER BY seq) AS BIGINT) AS running_sum
FROM biz_logs WHERE attr IS NOT NULL AND attr <> 0
"""

_HOURLY = """
h AS (SELECT biz_id, ts_ms - ts_ms % 3600000 AS window_start_ms, seq, ts_ms, attr FROM biz_logs)
"""

EVERY_N_RUNNING_COUNTS_CHECK_SQL = "WITH " + _HOURLY + """,
r AS (SELECT *, row_number() OVER w AS k, sum(attr) OVER w AS s FROM h
      WINDOW w AS (PARTITION BY biz_id, window_start_ms ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT biz_id, window_start_ms, CAST(k // 5 AS INTEGER) AS firing, CAST(k AS BIGINT) AS rows_so_far,
       CAST(s AS BIGINT) AS attr_sum
FROM r WHERE k % 5 = 0
"""

PURGED_FIRINGS_CHECK_SQL = "WITH " + _HOURLY + """,
r AS (SELECT *, (row_number() OVER (PARTITION BY biz_id, window_start_ms ORDER BY seq) - 1) // 5 + 1
                AS firing FROM h)
SELECT biz_id, window_start_ms, CAST(firing AS INTEGER) AS firing, CAST(sum(attr) AS BIGINT) AS attr_sum
FROM r GROUP BY biz_id, window_start_ms, firing HAVING count(*) = 5
"""

LAST_N_PER_WINDOW_CHECK_SQL = "WITH " + _HOURLY + """
SELECT biz_id, window_start_ms, count(*) AS kept, CAST(sum(attr) AS BIGINT) AS attr_sum
FROM (SELECT * FROM h
      QUALIFY row_number() OVER (PARTITION BY biz_id, window_start_ms ORDER BY seq DESC) <= 3)
GROUP BY biz_id, window_start_ms
"""

WINDOW_DELTA_EVICT_CHECK_SQL = "WITH " + _HOURLY + """,
r AS (SELECT *, last_value(attr) OVER (PARTITION BY biz_id, window_start_ms ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_attr
      FROM h WHERE attr IS NOT NULL)
SELECT biz_id, window_start_ms, count(*) AS kept, CAST(sum(attr) AS BIGINT) AS attr_sum
FROM r WHERE abs(attr - last_attr) < 50 GROUP BY biz_id, window_start_ms
"""

WINDOW_RECENT_ROWS_CHECK_SQL = "WITH " + _HOURLY + """,
r AS (SELECT *, max(ts_ms) OVER (PARTITION BY biz_id, window_start_ms) AS latest FROM h)
SELECT biz_id, window_start_ms, count(*) AS kept, CAST(sum(attr) AS BIGINT) AS attr_sum
FROM r WHERE ts_ms >= latest - 300000 GROUP BY biz_id, window_start_ms
"""

CONFIG_GATED_LOGS_CHECK_SQL = """
WITH j AS (SELECT l.seq, (SELECT c.config FROM config_updates c WHERE c.effective_ms <= l.ts_ms
                          ORDER BY c.effective_ms DESC, c.seq DESC LIMIT 1) AS config
           FROM biz_logs l)
SELECT seq, config, CASE WHEN config IN ('0', '1') THEN 'pass' ELSE 'reject' END AS outcome FROM j
"""

BIZ_ID_SIDE_OUTPUT_CHECK_SQL = """
SELECT seq, CASE WHEN biz_id = 1 THEN 'side' ELSE 'main' END AS route FROM biz_logs
"""

ITERATE_UNTIL_SETTLED_CHECK_SQL = """
SELECT seq, CAST(least(attr - 1, 0) AS INTEGER) AS final_value,
       CAST(greatest(attr, 1) AS INTEGER) AS rounds
FROM biz_logs WHERE attr IS NOT NULL
"""


def global_every_n_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business id in one global window: the running result on every 5th row."""
    out = every_n_running_counts(spark, base_dir, window_ms=None)
    return out.drop("window_start_ms")


def window_reduce_attr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business id and hour, the sum reduction of attr (null if no value)."""
    df = _windowed(spark, base_dir)
    return df.groupBy(*WINDOW_KEYS).agg(F.sum(F.col("attr").cast("long")).alias("reduced"))


def connect_logs_and_config(logs: DataFrame, config: DataFrame) -> DataFrame:
    """Log records and config updates as one time-ordered, tagged stream.

    Each row keeps its own side's fields in a struct (the other side's struct
    is null), so both inputs keep their types in one table.
    """
    log_side = logs.select(
        F.lit("log").alias("side"),
        F.col("ts_ms").alias("time_ms"),
        "seq",
        F.struct("biz_name", "biz_id", "attr", "data").alias("log"),
    )
    config_side = config.select(
        F.lit("config").alias("side"),
        F.col("effective_ms").alias("time_ms"),
        "seq",
        F.struct("config").alias("config"),
    )
    return log_side.unionByName(config_side, allowMissingColumns=True)


def log_config_connect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business logs and config updates connected into one tagged table."""
    return connect_logs_and_config(_logs(spark, base_dir), read_table(spark, base_dir, "config_updates"))


WINDOW_REDUCE_ATTR_CHECK_SQL = """
SELECT biz_id, ts_ms - ts_ms % 3600000 AS window_start_ms, CAST(sum(attr) AS BIGINT) AS reduced
FROM biz_logs GROUP BY biz_id, ts_ms - ts_ms % 3600000
"""

LOG_CONFIG_CONNECT_CHECK_SQL = """
SELECT 'log' AS side, ts_ms AS time_ms, seq,
       {'biz_name': biz_name, 'biz_id': biz_id, 'attr': attr, 'data': data} AS log,
       CAST(NULL AS STRUCT(config VARCHAR)) AS config
FROM biz_logs
UNION ALL
SELECT 'config', effective_ms, seq, NULL, {'config': config} FROM config_updates
"""

GLOBAL_EVERY_N_COUNTS_CHECK_SQL = """
WITH r AS (SELECT biz_id, seq, attr, row_number() OVER w AS k, sum(attr) OVER w AS s FROM biz_logs
           WINDOW w AS (PARTITION BY biz_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT biz_id, CAST(k // 5 AS INTEGER) AS firing, CAST(k AS BIGINT) AS rows_so_far,
       CAST(s AS BIGINT) AS attr_sum
FROM r WHERE k % 5 = 0
"""


# --- packed payloads ------------------------------------------------------------


class PayloadFields:
    """The fields of a payload like ``name=value;name=value``, numbered by their place.

    A piece without a name gives no field but keeps its number.
    """

    def eval(self, data: str | None):
        for pos, piece in enumerate((data or "").split(";")):
            name, found, value = piece.partition("=")
            if found and name:
                yield pos, name, value


def unpack_payloads(logs: DataFrame, unpack: type, fields: str, *, use_arrow: bool = True) -> DataFrame:
    """One row per field that the caller's table function ``unpack`` finds in ``data``.

    ``unpack`` is a class whose ``eval(data)`` yields tuples of ``fields``, such as
    ``"pos int, name string, value string"``. Returns ``seq`` and the fields.
    If it yields exactly the types of ``fields``, it runs much faster without Arrow.
    """
    spark = logs.sparkSession
    register_table_function(spark, "unpack_payload", unpack, fields, use_arrow=use_arrow)
    return spark.sql(
        "SELECT l.seq, f.* FROM {logs} l, LATERAL unpack_payload(l.data) f", logs=logs.select("seq", "data")
    )


def log_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business log's payload as one row per field."""
    fields = "pos int, name string, value string"
    return unpack_payloads(_logs(spark, base_dir), PayloadFields, fields, use_arrow=False)


LOG_PAYLOAD_FIELDS_CHECK_SQL = """
WITH p AS (SELECT seq, string_split(data, ';') AS pieces FROM biz_logs WHERE data <> ''),
q AS (SELECT seq, unnest(range(len(pieces))) AS pos, unnest(pieces) AS piece FROM p)
SELECT seq, CAST(pos AS INTEGER) AS pos, substr(piece, 1, strpos(piece, '=') - 1) AS name,
       substr(piece, strpos(piece, '=') + 1) AS value
FROM q WHERE strpos(piece, '=') > 1
"""
