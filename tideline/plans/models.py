"""Windowed least-squares models and scoring with the latest model.

Training rows are fitted per 5-second window with the built-in regression
aggregates (``regr_slope``, ``regr_intercept``), which are mergeable: each
task keeps running sums per window and the fit needs no gathering of rows.
Scoring is an as-of join: each score row takes the model of the latest
window that ended at or before its time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import floor_to
from tideline.operators.asof import asof_lookup
from tideline.sources.tables import read_table

WINDOW_MS = 5000


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def training_rows(samples: DataFrame) -> DataFrame:
    """Training rows with both x and y present and not NaN."""
    return samples.where((F.col("stream") == "train") & _present("x") & _present("y"))


def fit_windows(train: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """One least-squares line of y on x per tumbling window of ``width_ms``.

    Slope and intercept are null when every x of the window is equal.
    """
    start = floor_to(F.col("ts_ms"), width_ms)
    g = train.groupBy(start.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("_spread"),
    )
    flat = F.col("_spread") == F.lit(0.0)
    return g.select(
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(width_ms)).alias("window_end_ms"),
        "n",
        F.when(flat, F.lit(None)).otherwise(F.col("slope")).cast("double").alias("slope"),
        F.when(flat, F.lit(None)).otherwise(F.col("intercept")).cast("double").alias("intercept"),
    )


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_samples")


def window_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line per 5-second window of training samples."""
    return fit_windows(training_rows(_samples(spark, base_dir)))


def batch_model(train: DataFrame) -> tuple[float | None, float | None]:
    """Slope and intercept over all training rows: one global aggregate."""
    row = train.agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept")
    ).first()
    return row["slope"], row["intercept"]


def score(samples: DataFrame, models: DataFrame, fallback: tuple) -> DataFrame:
    """Score rows with the latest window model at or before their time.

    ``fallback`` is the (slope, intercept) used before any window model
    exists; ``model_window_end_ms`` is then null.
    """
    scored_rows = samples.where((F.col("stream") == "score") & F.col("x").isNotNull()).select(
        "seq", "ts_ms", "x"
    )
    usable = models.where(F.col("slope").isNotNull()).select(
        F.col("window_end_ms"),
        F.col("window_end_ms").alias("model_window_end_ms"),
        F.col("slope").alias("m_slope"),
        F.col("intercept").alias("m_intercept"),
        F.lit(0).alias("_tie"),
    )
    joined = asof_lookup(
        scored_rows,
        usable,
        fact_time="ts_ms",
        version_time="window_end_ms",
        tie="_tie",
        payload=["model_window_end_ms", "m_slope", "m_intercept"],
    )
    slope: Column = F.coalesce(F.col("m_slope"), F.lit(fallback[0]).cast("double"))
    intercept: Column = F.coalesce(F.col("m_intercept"), F.lit(fallback[1]).cast("double"))
    return joined.select(
        "seq", "ts_ms", "x", (intercept + slope * F.col("x")).alias("prediction"), "model_window_end_ms"
    )


def latest_model_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each score row predicted by the latest window model, else the batch model."""
    samples = _samples(spark, base_dir)
    train = training_rows(samples)
    return score(samples, fit_windows(train), batch_model(train))


# DuckDB statement of the window fit, used to check the Spark one.
WINDOW_MODEL_FIT_CHECK_SQL = """
SELECT ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*) AS n,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END AS intercept
FROM (SELECT ts_ms - ts_ms % 5000 AS ws, x, y FROM model_samples
      WHERE stream = 'train' AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))
GROUP BY ws
"""


# --- testing the window models as they are made ---------------------------------


def window_errors(
    train: DataFrame, fit: Callable[[DataFrame], DataFrame] = fit_windows, width_ms: int = WINDOW_MS
) -> DataFrame:
    """How well the latest earlier model predicts each window of ``train``.

    ``fit`` is the caller's code: it takes training rows and returns window_end_ms, slope
    and intercept, one row per window, null where a window has no model. A window
    is tested with the model that ended last at or before its start; windows
    without one give no row.
    """
    models = fit(train).where(F.col("slope").isNotNull() & F.col("intercept").isNotNull())
    windows = train.select(floor_to(F.col("ts_ms"), width_ms).alias("window_start_ms")).distinct()
    tested = asof_lookup(
        windows,
        models.select(
            "window_end_ms",
            F.col("window_end_ms").alias("model_window_end_ms"),
            F.col("slope").alias("m_slope"),
            F.col("intercept").alias("m_intercept"),
            F.lit(0).alias("_tie"),
        ),
        fact_time="window_start_ms",
        version_time="window_end_ms",
        tie="_tie",
        payload=["model_window_end_ms", "m_slope", "m_intercept"],
    ).where(F.col("model_window_end_ms").isNotNull())
    miss = F.col("y") - (F.col("m_intercept") + F.col("m_slope") * F.col("x"))
    rows = train.select(floor_to(F.col("ts_ms"), width_ms).alias("window_start_ms"), "x", "y")
    return (
        rows.join(tested, "window_start_ms")
        .groupBy("window_start_ms", "model_window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(miss * miss)).alias("rmse"))
    )


def window_model_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error of each 5-second window's samples under the latest earlier line."""
    return window_errors(training_rows(_samples(spark, base_dir)))


WINDOW_MODEL_ERROR_CHECK_SQL = f"""
WITH m AS ({WINDOW_MODEL_FIT_CHECK_SQL}),
s AS (SELECT ts_ms - ts_ms % 5000 AS ws, x, y FROM model_samples
      WHERE stream = 'train' AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
l AS (SELECT ws, (SELECT max(window_end_ms) FROM m WHERE slope IS NOT NULL AND window_end_ms <= ws) AS e
      FROM (SELECT DISTINCT ws FROM s))
SELECT s.ws AS window_start_ms, l.e AS model_window_end_ms, count(*) AS n,
       sqrt(avg((y - intercept - slope * x) * (y - intercept - slope * x))) AS rmse
FROM s JOIN l ON s.ws = l.ws JOIN m ON m.window_end_ms = l.e GROUP BY s.ws, l.e
"""
