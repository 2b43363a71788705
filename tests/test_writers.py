"""Writers that split a result into outputs, each reading its source once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tideline.plans import behavior, biz_logs, calls, code_lines, hot_items


def test_validated_rows_and_quarantine(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(os.path.join(folder, "behavior_log.parquet"))
    behavior.write_validated(behavior.classify_behavior(rows), str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert ok.count() + bad.count() == rows.count()
    assert ok.columns == rows.columns and "reason" in bad.columns
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_parsed_lines_and_rejects(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "code_lines.parquet"))
    code_lines.write_parsed(lines, str(tmp_path / "events"), str(tmp_path / "rejects"))
    events = spark.read.parquet(str(tmp_path / "events"))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert events.count() + rejects.count() == lines.count()
    assert events.join(rejects, "seq").count() == 0


def test_decoded_calls_and_rejects(spark, data_dir, tmp_path):
    records = spark.read.parquet(os.path.join(data_dir, "odd", "call_records.parquet"))
    calls.write_decoded(records, str(tmp_path / "calls"), str(tmp_path / "rejects"))
    decoded = spark.read.parquet(str(tmp_path / "calls"))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert decoded.count() + rejects.count() == records.count()
    assert rejects.where(F.col("error").isNull()).count() == 0


def test_routes_gates_and_report_lines(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    logs = spark.read.parquet(os.path.join(folder, "biz_logs.parquet"))
    biz_logs.write_routes(biz_logs.route_by_biz_id(logs), str(tmp_path / "routes"))
    routes = spark.read.parquet(str(tmp_path / "routes"))
    assert routes.count() == logs.count()
    assert routes.where((F.col("route") == "side") != F.coalesce(F.col("biz_id") == 1, F.lit(False))).count() == 0
    biz_logs.write_gated(biz_logs.config_gated_logs(spark, folder), str(tmp_path / "gated"))
    assert spark.read.parquet(str(tmp_path / "gated")).count() == logs.count()
    report = hot_items.hot_items_report(spark, folder)
    hot_items.write_report(report, str(tmp_path / "report"))
    text = spark.read.text(str(tmp_path / "report"))
    assert text.count() == report.count()
    assert text.where(~F.col("value").startswith("window end ")).count() == 0
