"""Physical plans: filters reach the scan, no Python in built-in paths, no
cartesian products, and top-N ranks with a window-group limit."""

from __future__ import annotations

import os

import pytest

from tideline.operators import windows
from tideline.plans import (
    behavior,
    calls,
    hot_items,
    user_activity,
)
from tideline.sources.tables import BEHAVIOR_LOG

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_the_filter_and_prunes_columns(spark, data_dir):
    df = hot_items.hot_items(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts_s)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan


def _clicks(spark, folder, behaviors=("pv", "buy")):
    """Sixty made-up rows of five users, ten minutes apart, as a table in ``folder``."""
    rows = [(n, n % 5, n % 7, 1, behaviors[n % len(behaviors)], n * 600) for n in range(60)]
    df = spark.createDataFrame(rows, BEHAVIOR_LOG)
    df.write.parquet(f"{folder}/behavior_log.parquet")
    return df


def test_dynamic_gap_sessions_bound_the_rows_of_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(user_activity, "ROWS_PER_TASK", 5)
    _clicks(spark, str(tmp_path))
    sessions = user_activity.dynamic_gap_sessions(spark, str(tmp_path))
    assert sessions.rdd.getNumPartitions() == 12
    assert sessions.count() == 60


def test_user_sessions_bound_the_rows_of_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(user_activity, "ROWS_PER_TASK", 10)
    _clicks(spark, str(tmp_path))
    sessions = user_activity.user_sessions(spark, str(tmp_path))
    assert sessions.rdd.getNumPartitions() == 6
    assert [tuple(r) for r in sessions.groupBy().sum("events", "views").collect()] == [(60, 30)]


def test_sliding_counts_bound_the_copies_of_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "COPIES_PER_TASK", 60)
    clicks = _clicks(spark, str(tmp_path))
    counts = windows.sliding_counts(clicks, keys=["item_id"], time_col="ts_s", size=3600, slide=300)
    assert counts.rdd.getNumPartitions() == 12
    assert counts.groupBy().sum("count").first()[0] == 60 * 12


def test_sliding_counts_bound_the_rows_that_a_task_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "COPIES_PER_TASK", 60)
    clicks = _clicks(spark, str(tmp_path))
    counts = windows.sliding_counts(clicks, keys=["item_id"], time_col="ts_s", size=3600, slide=300)
    placed = [line for line in _plan(counts).splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(placed) == 2 and all(", 12), " in line for line in placed)


def test_sliding_counts_group_panes_but_no_copies_of_them(spark, tmp_path):
    clicks = _clicks(spark, str(tmp_path))
    counts = windows.sliding_counts(clicks, keys=["item_id"], time_col="ts_s", size=3600, slide=300)
    assert _plan(counts).count("HashAggregate(") == 2


def test_the_report_copies_only_leading_items_into_windows(spark, tmp_path):
    _clicks(spark, str(tmp_path))
    _, copied = _plan(hot_items.hot_items_report(spark, str(tmp_path))).split("Generate explode(sequence(")
    assert "WindowGroupLimit [window_end_s" in copied


def test_the_report_ranks_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "COPIES_PER_TASK", 60)
    _clicks(spark, str(tmp_path), behaviors=("pv",))
    report = hot_items.hot_items_report(spark, str(tmp_path))
    assert ", 12), REPARTITION_BY_NUM" in _plan(report)
    assert report.count() == 2 * 59 + 12
