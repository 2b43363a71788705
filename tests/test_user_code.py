"""Jobs that run the caller's own code, and sketches merged over days."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tideline.operators.fold import rolling_fold
from tideline.plans import behavior, biz_logs, calls, models
from tideline.sources.tables import BIZ_LOGS


@pytest.mark.parametrize("start", [None, 100.0])
def test_latencies_fold_in_record_order(spark, data_dir, start):
    records = spark.read.parquet(os.path.join(data_dir, "odd", "call_records.parquet"))
    got = {
        (r.topic, r.partition, r.offset, r.smoothed_ms)
        for r in calls.rolling_latency(records, lambda before, ms: 0.5 * before + ms, start).collect()
    }
    timed = calls.calls(records).where("latency_ms is not null")
    state: dict = {}
    want = set()
    for r in sorted(timed.collect(), key=lambda r: (r.ts, r.topic.encode(), r.partition, r.offset)):
        before = state.get(r.interface, start)
        state[r.interface] = r.latency_ms if before is None else 0.5 * before + r.latency_ms
        want.add((r.topic, r.partition, r.offset, state[r.interface]))
    assert got == want and want


def test_fold_takes_any_function_null_keys_and_null_values(spark):
    rows = [(None, 1, 5), (None, 2, None), (1, 1, 7), (1, 3, 9), (1, 2, 8), (2, 1, None)]
    df = spark.createDataFrame(rows, "k int, at int, v int")

    def chain(before, value):
        return f"{before}>{value}"

    def folded(table):
        found = rolling_fold(table, chain, keys=["k"], order=["at"], value="v", result="path", result_type="string", start="s")
        return sorted(r.path for r in found.collect())

    assert folded(df) == sorted(["s>5", "s>5>None", "s>7", "s>7>8", "s>7>8>9", "s>None"])
    assert folded(df.where("k = 9")) == []


def test_weekly_reach_stays_near_the_true_number(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    true = {(r[0], str(r[1])[:10]): r[2] for r in duckdb_over(folder).sql(behavior.WEEKLY_CATEGORY_REACH_SQL).fetchall()}
    got = {(r.category_id, str(r.day)): r.visitors for r in behavior.weekly_category_reach(spark, folder).collect()}
    assert got.keys() == true.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in true.items())


def test_weekly_reach_of_many_users(spark):
    # Made-up visits: 30,000 users a day, a third of whom came the day before too.
    visits = spark.range(0, 240_000).select(
        F.lit(1).alias("category_id"),
        (F.floor(F.col("id") / 30_000) * 20_000 + F.col("id") % 30_000).alias("user_id"),
        (F.lit(1_700_006_400) + F.floor(F.col("id") / 30_000) * 86_400).alias("ts_s"),
    )
    daily = behavior.daily_reach(visits)
    got = [r.visitors for r in behavior.reach_over_days(daily).orderBy("day").collect()]
    want = [30_000 + 20_000 * min(day, 6) for day in range(8)]
    assert all(abs(a - b) <= 0.05 * b for a, b in zip(got, want, strict=True))


def test_payloads_take_the_callers_unpacking(spark):
    class Pairs:
        def eval(self, data: str):
            yield from zip(range(9), data or "")

    logs = spark.createDataFrame([(1, "ab"), (2, None), (3, "")], "seq long, data string")
    got = biz_logs.unpack_payloads(logs, Pairs, "pos int, letter string").collect()
    assert sorted(map(tuple, got)) == [(1, 0, "a"), (1, 1, "b")]


def test_unpacked_values_are_converted_to_the_declared_types(spark):
    class Lengths:
        def eval(self, data: str):
            yield len(data), len(data)

    logs = spark.createDataFrame([(1, "abc")], "seq long, data string")
    got = biz_logs.unpack_payloads(logs, Lengths, "share double, label string").collect()
    assert [tuple(r) for r in got] == [(1, 3.0, "3")]


def test_payload_fields_build_no_arrow_table_for_each_log(spark, tmp_path):
    # Made-up payloads: empty names and values, repeated names, no field at all.
    payloads = ["a=1;=2;b;c=;a=x=y;", None, "", ";;", " k = v ", "é=😀\u0000", "a=1;=2;b;c=;a=x=y;"]
    rows = [(n, "shop", 1, n, n, data) for n, data in enumerate(payloads)]
    spark.createDataFrame(rows, BIZ_LOGS).write.parquet(f"{tmp_path}/biz_logs.parquet")
    fields = biz_logs.log_payload_fields(spark, str(tmp_path))
    assert "ArrowEvalPythonUDTF" not in fields._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, fields.collect())) == [
        (0, 0, "a", "1"), (0, 3, "c", ""), (0, 4, "a", "x=y"),
        (4, 0, " k ", " v "),
        (5, 0, "é", "😀\u0000"),
        (6, 0, "a", "1"), (6, 3, "c", ""), (6, 4, "a", "x=y"),
    ]


def test_windows_are_tested_with_the_callers_model(spark):
    rows = [(0, 1.0, 3.0), (1, 2.0, 3.0), (5000, 1.0, 5.0), (5001, 9.0, 1.0), (15000, 0.0, 3.0)]
    train = spark.createDataFrame(rows, "ts_ms long, x double, y double")

    def mean_only(samples):
        windows = models.fit_windows(samples).select("window_start_ms", "window_end_ms")
        means = samples.groupBy((F.col("ts_ms") - F.col("ts_ms") % 5000).alias("window_start_ms")).agg(F.avg("y").alias("intercept"))
        return windows.join(means, "window_start_ms").withColumn("slope", F.lit(0.0))

    got = sorted(map(tuple, models.window_errors(train, mean_only).collect()))
    assert got == [(5000, 5000, 2, 2.0), (15000, 10000, 1, 0.0)]
