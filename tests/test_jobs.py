"""Jobs without a plain SQL statement, checked against sequential replays.

Each test replays the job's definition row by row in Python over a table
set and compares with the Spark result.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tideline.plans import biz_logs, calls, code_lines, documents, models, placement, rules
from tideline.sources import tables

TABLE_SETS = ["sf0.001", "odd"]


def _table(data_dir, table_set, name) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, table_set, f"{name}.parquet"))


def _key(v):
    return None if pd.isna(v) else v


def _fold_step(acc, attr):
    return acc if pd.isna(attr) else (acc * 31 + int(attr) + 1000) % 1_000_000_007


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_rolling_fold_checksum(spark, data_dir, table_set):
    got = {
        r.seq: r.acc
        for r in biz_logs.rolling_fold_checksum(spark, os.path.join(data_dir, table_set)).collect()
    }
    acc: dict = {}
    for r in _table(data_dir, table_set, "biz_logs").sort_values("seq").itertuples():
        k = _key(r.biz_id)
        acc[k] = _fold_step(acc.get(k, 17), r.attr)
        assert got[r.seq] == acc[k]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_window_attr_fold(spark, data_dir, table_set):
    got = {
        (_key(r.biz_id), r.window_start_ms): (r.rows, r.acc)
        for r in biz_logs.window_attr_fold(spark, os.path.join(data_dir, table_set)).collect()
    }
    want: dict = {}
    for r in _table(data_dir, table_set, "biz_logs").sort_values("seq").itertuples():
        k = (_key(r.biz_id), r.ts_ms - r.ts_ms % 3_600_000)
        rows, acc = want.get(k, (0, 17))
        want[k] = (rows + 1, _fold_step(acc, r.attr))
    assert got == want


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_evict_after_firing(spark, data_dir, table_set):
    got = {
        (_key(r.biz_id), r.window_start_ms, r.firing): (r.buffered, r.attr_sum)
        for r in biz_logs.evict_after_firing(spark, os.path.join(data_dir, table_set)).collect()
    }
    buffers: dict = {}
    counts: dict = {}
    want = {}
    for r in _table(data_dir, table_set, "biz_logs").sort_values("seq").itertuples():
        k = (_key(r.biz_id), r.ts_ms - r.ts_ms % 3_600_000)
        buf = buffers.setdefault(k, [])
        buf.append(r.attr)
        counts[k] = counts.get(k, 0) + 1
        if counts[k] % 5 == 0:
            values = [int(a) for a in buf if not pd.isna(a)]
            want[k + (counts[k] // 5,)] = (len(buf), sum(values) if values else None)
            del buf[:-3]
    assert got == want


def _replay(actions: pd.DataFrame) -> dict:
    docs: dict = {}
    for r in actions.sort_values("seq").itertuples():
        if r.doc_id is None or re.fullmatch(r"\s*", r.doc_id):
            continue
        op = r.op.strip().lower() if r.op is not None else None
        key = (r.index_name, r.doc_type, r.doc_id)
        body = dict(r.body) if r.body is not None else {}
        if op == "index":
            docs[key] = (body, r.seq)
        elif op == "delete":
            docs.pop(key, None)
        elif op in ("update", "upsert"):
            current = dict(docs[key][0]) if key in docs else {}
            current.update({f: v for f, v in body.items() if v is not None})
            docs[key] = (current, r.seq)
    return docs


def _documents(df) -> dict:
    return {(r.index_name, r.doc_type, r.doc_id): (dict(r.body), r.last_seq) for r in df.collect()}


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_doc_action_replay(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    assert _documents(documents.doc_action_replay(spark, folder)) == _replay(
        _table(data_dir, table_set, "doc_actions")
    )


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_doc_last_write_and_field_upsert(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    actions = _table(data_dir, table_set, "doc_actions")
    op = actions["op"].str.strip().str.lower()
    index_only = actions[op == "index"]
    updates_only = actions[op.isin(["update", "upsert"])]
    assert _documents(documents.doc_last_write(spark, folder)) == _replay(index_only)
    assert _documents(documents.doc_field_upsert(spark, folder)) == _replay(updates_only)


def test_snapshot_batches_equal_one_replay(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    actions = spark.read.parquet(f"{folder}/doc_actions.parquet")
    cut = actions.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = documents.apply_batch(None, actions.where(F.col("seq") <= cut))
    second = documents.apply_batch(first, actions.where(F.col("seq") > cut))
    replayed = documents.apply_batch(first, actions.where(F.col("seq") > cut))
    expected = _replay(_table(data_dir, "odd", "doc_actions"))
    assert _documents(second) == expected
    assert _documents(replayed) == expected


VALID_INDEX = re.compile(r"[a-z0-9][a-z0-9._-]*")


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_message_doc_indexing(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    docs = {}
    for r in _table(data_dir, table_set, "doc_messages").sort_values("seq").itertuples():
        target = r.target_index
        if target is not None and VALID_INDEX.fullmatch(target):
            docs[(target, r.message)] = ({"data": r.message}, False)
        else:
            docs[("docs-main", r.message)] = ({"data": {"data": r.message}}, True)
        if r.key is not None and not re.fullmatch(r"\s*", r.key):
            docs[("docs-main", r.key)] = ({"data": r.message}, False)
    got = {
        (r.index_name, r.doc_id): (json.loads(r.body_json), r.rerouted)
        for r in documents.message_doc_indexing(spark, folder).collect()
    }
    assert got == docs


def test_bulk_write_sends_each_action_once_in_bounded_groups(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    actions = spark.read.parquet(f"{folder}/doc_actions.parquet")
    out = str(tmp_path / "bulk")
    status = documents.bulk_write(actions, documents.ndjson_writer(out), max_actions=50)
    rows = status.collect()
    assert all(r.status == "ok" for r in rows)
    assert len({r.seq for r in rows}) == len(rows)
    sent = 0
    for name in os.listdir(out):
        with open(os.path.join(out, name), encoding="utf-8") as f:
            lines = [json.loads(line) for line in f]
        metas = [line for line in lines if len(line) == 1 and next(iter(line)) in documents.OPS]
        assert len(metas) <= 50
        sent += len(metas)
    assert sent == len(rows)


def test_bulk_write_keeps_the_actions_on_a_document_in_order(spark, data_dir):
    actions = spark.read.parquet(os.path.join(data_dir, "sf0.001", "doc_actions.parquet"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        status = documents.bulk_write(actions.repartition(4), lambda group: "sent", max_actions=7)
        sent = status.select("seq", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"))
        rows = sent.toPandas()
    finally:
        spark.conf.unset(coalesce)
    assert rows["task"].nunique() > 1
    rows = rows.merge(actions.select("seq", *documents.DOC_KEY).toPandas(), on="seq").sort_values("at")
    for _, of_document in rows.groupby(list(documents.DOC_KEY), dropna=False):
        assert of_document["task"].nunique() == 1
        assert of_document["seq"].is_monotonic_increasing


def test_call_decode_rejects_bad_records(spark):
    # made-up records covering each kind of bad value
    good = b'{"call_id":1,"service":"s","interface":"/i","ts_ms":5,"status":200,"latency_ms":1.5}'
    records = [
        ("t", 0, 0, b"/i", good),
        ("t", 0, 1, b"/i", b'{"call_id":2,"service":"s","interface":"/i","ts_ms":5,"status":"200"}'),
        ("t", 0, 2, None, b'{"call_id":3,"service":7,"interface":"/i","ts_ms":5,"status":200}'),
        ("t", 0, 3, b"/i", b'{"call_id":4,"service":"s","interface":"/i","ts_ms":5,"status":500}'),
        ("t", 0, 4, b"/i", b'{"call_id":5,"service":"s","interface":"/i","ts_ms":5,"status":200,'
                           b'"latency_ms":null,"extra":[1]}'),
        ("t", 0, 5, b"/i", b'{"call_id":6,"service":"s","interface":"/i","ts_'),
        ("t", 0, 6, b"/i", b""),
        ("t", 0, 7, b"/i", None),
        ("t", 0, 8, b"\xff", b'\xff{"call_id":9}'),
        ("t", 0, 9, b"/i", b'{"call_id":10,"service":"s","interface":"/i","ts_ms":5,"status":200,'
                           b'"latency_ms":"3"}'),
    ]
    df = spark.createDataFrame(
        [r + (None,) for r in records],
        "topic string, partition int, offset long, key binary, value binary, ts timestamp",
    )
    decoded = {r.offset: r for r in calls.calls(df).collect()}
    assert sorted(decoded) == [0, 3, 4]
    assert decoded[0].latency_ms == 1.5 and decoded[0].status == 200
    assert decoded[4].latency_ms is None and decoded[3].key_text == "/i"
    errors = {r.offset: r.error for r in calls.decode_rejects(df).collect()}
    assert set(errors) == {1, 2, 5, 6, 7, 8, 9}


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_window_sorted_events(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    events = code_lines.event_line_parse(spark, folder).toPandas()
    want = {}
    for r in events.sort_values(["time_ms", "seq"]).itertuples():
        k = (r.code, r.time_ms - r.time_ms % 3000)
        times, seqs = want.setdefault(k, ([], []))
        times.append(r.time_ms)
        seqs.append(r.seq)
    got = {
        (r.code, r.window_start_ms): (list(r.times), list(r.seqs))
        for r in code_lines.window_sorted_events(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_latest_model_score(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    fitted = models.window_model_fit(spark, folder).toPandas()
    fitted = fitted[fitted.slope.notna()].sort_values("window_end_ms")
    samples = _table(data_dir, table_set, "model_samples")
    train = samples[(samples.stream == "train") & samples.x.notna() & samples.y.notna()]
    slope = ((train.x - train.x.mean()) * (train.y - train.y.mean())).mean() / train.x.var(ddof=0)
    intercept = train.y.mean() - slope * train.x.mean()
    got = {r.seq: (r.prediction, r.model_window_end_ms) for r in models.latest_model_score(spark, folder).collect()}
    score = samples[(samples.stream == "score") & samples.x.notna()]
    assert len(got) == len(score)
    for r in score.itertuples():
        before = fitted[fitted.window_end_ms <= r.ts_ms]
        if len(before):
            m = before.iloc[-1]
            want = (m.intercept + m.slope * r.x, m.window_end_ms)
        else:
            want = (intercept + slope * r.x, None)
        assert got[r.seq][1] == want[1]
        assert got[r.seq][0] == pytest.approx(want[0], rel=1e-6, abs=1e-6)


def test_placement_properties(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    total = spark.read.parquet(f"{folder}/behavior_log.parquet").count()

    keyed = placement.keyed_repartition(spark, folder, 16).toPandas()
    assert len(keyed) == total and keyed.partition_id.between(0, 15).all()
    assert (keyed.groupby("item_id").partition_id.nunique() == 1).all()

    custom = placement.custom_partitioning(spark, folder).toPandas()
    assert (custom.partition_id == custom.user_id % 16).all()

    spread_a = placement.random_shuffle_spread(spark, folder).toPandas().set_index("seq")
    spread_b = placement.random_shuffle_spread(spark, folder).toPandas().set_index("seq")
    assert spread_a.partition_id.equals(spread_b.partition_id.loc[spread_a.index])
    items = _table(data_dir, "sf0.001", "behavior_log").set_index("seq").item_id
    hot = spread_a[items.loc[spread_a.index] == items.value_counts().idxmax()]
    shares = hot.partition_id.value_counts().reindex(range(64), fill_value=0) / len(hot)
    assert (abs(shares - 1 / 64) <= 0.2 / 64 + 1 / len(hot)).all()

    even = placement.round_robin_rebalance(spark, folder, 8).toPandas()
    sizes = even.partition_id.value_counts()
    assert len(even) == total and sizes.max() <= 1.1 * total / 8 + 8

    rescaled = placement.rescale_partitions(spark, folder, m=8, n=3).toPandas()
    assert len(rescaled) == total and set(rescaled.partition_id) <= {0, 1, 2}


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_latency_percentiles_are_within_one_percent_of_the_exact_rank(spark, data_dir, table_set):
    import math

    folder = os.path.join(data_dir, table_set)
    decoded = calls.call_record_decode(spark, folder).where(F.col("latency_ms").isNotNull())
    lat = decoded.select(
        "interface", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(60000))).alias("w"), "latency_ms"
    ).toPandas()
    groups = {k: sorted(g.latency_ms) for k, g in lat.groupby(["interface", "w"])}
    got = calls.window_latency_percentiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.interface, r.window_start_ms)]
        n = len(values)
        assert r.calls == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            lowest = sum(1 for x in values if x < v) + 1
            highest = sum(1 for x in values if x <= v)
            assert v in values
            assert lowest - tol <= target <= highest + tol


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_dynamic_rule_metrics_against_a_replay(spark, data_dir, table_set):
    import math

    folder = os.path.join(data_dir, table_set)
    decoded = calls.call_record_decode(spark, folder).toPandas()
    rules = _table(data_dir, table_set, "metric_rules").sort_values(["updated_ms", "seq"])
    known = {"call_count", "success_rate", "avg_latency", "max_latency", "p95_latency"}
    buckets: dict = {}
    for c in decoded.itertuples():
        in_force = rules[rules.updated_ms <= c.ts_ms].groupby("rule_name").tail(1)
        for r in in_force.itertuples():
            if not (r.active is True and 1 <= (r.period_min or 0) <= 60 and r.metric in known):
                continue
            if r.service is not None and r.service != c.service:
                continue
            if r.interface is not None and r.interface != c.interface:
                continue
            width = int(r.period_min) * 60000
            key = (r.rule_name, r.metric, int(r.period_min), c.ts_ms - c.ts_ms % width)
            buckets.setdefault(key, []).append(c)
    want = {}
    for key, rows in buckets.items():
        metric = key[1]
        lats = sorted(x.latency_ms for x in rows if not pd.isna(x.latency_ms))
        if metric == "call_count":
            value = float(len(rows))
        elif metric == "success_rate":
            value = sum(1 for x in rows if 200 <= x.status <= 399) / len(rows)
        elif metric == "avg_latency":
            value = sum(lats) / len(lats) if lats else None
        elif metric == "max_latency":
            value = max(lats) if lats else None
        else:
            value = lats[math.ceil(0.95 * len(lats)) - 1] if lats else None
        want[key] = (len(rows), value)
    got = {
        (r.rule_name, r.metric, r.period_min, r.bucket_start_ms): (r.calls, r.value)
        for r in calls.dynamic_rule_metrics(spark, folder).collect()
    }
    assert set(got) == set(want)
    for key, (n, value) in want.items():
        assert got[key][0] == n
        if value is None:
            assert got[key][1] is None
        else:
            assert got[key][1] == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_failed_index_actions_are_rerouted_and_other_failures_stop(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    actions = spark.read.parquet(f"{folder}/doc_actions.parquet")
    plain = documents.ndjson_writer(str(tmp_path / "bulk"))

    def strict(group):
        # a store that rejects index actions into the "catalog" index
        name = plain(group)
        return name, {int(q) for q, op, ix in zip(group["seq"], group["op"], group["index_name"])
                      if op == "index" and ix == "catalog"}

    status = documents.bulk_write(actions, strict, max_actions=50).cache()
    failed = status.where(F.col("status") == "failed").count()
    assert failed > 0
    documents.check_failures(status)
    again = documents.reroute_failed(actions, status)
    assert again.count() == failed
    assert again.where(F.col("index_name") != "docs-main").count() == 0
    resent = documents.bulk_write(again, strict, max_actions=50)
    assert resent.where(F.col("status") != "ok").count() == 0

    def no_updates(group):
        # a store that rejects every update
        return plain(group), {int(q) for q, op in zip(group["seq"], group["op"]) if op == "update"}

    with pytest.raises(RuntimeError):
        documents.check_failures(documents.bulk_write(actions, no_updates, max_actions=50))


def test_code_lines_with_very_late_times(spark, tmp_path):
    # Made-up lines: one time past year 9999 and one near the largest bigint.
    lines = [(1, "a,300000000000000"), (2, "b,9223372036854775807")]
    spark.createDataFrame(lines, "seq long, line string").write.parquet(f"{tmp_path}/code_lines.parquet")
    seconds = code_lines.event_line_parse(spark, str(tmp_path)).selectExpr("seq", "unix_seconds(event_second) AS s")
    assert {r.seq: r.s for r in seconds.collect()} == {1: 300_000_000_000, 2: None}
    windows = code_lines.out_of_order_summary(spark, str(tmp_path)).select("code", "event_count")
    assert {tuple(r) for r in windows.collect()} == {("a", 1), ("b", 1)}


def test_rule_ranges_grow_in_line_with_the_rules(spark):
    versions = spark.range(2000).selectExpr(
        "id AS seq", "concat('rule', id) AS rule_name", "'pv' AS first", "'buy' AS second", "id * 10 AS updated_ms"
    )
    assert rules.role_ranges(versions).count() == 4000


def test_a_fired_buffer_without_values_has_no_sum(spark, tmp_path):
    rows = spark.range(1, 21).selectExpr(
        "id AS seq", "id AS ts_ms", "1 AS main_id", "CASE WHEN id < 3 THEN 7 END AS attr"
    )
    missing = [f for f in tables.SCHEMAS["biz_logs"] if f.name not in rows.columns]
    typed = rows.select("*", *(F.lit(1).cast(f.dataType).alias(f.name) for f in missing))
    typed = typed.select(*(F.col(f.name).cast(f.dataType) for f in tables.SCHEMAS["biz_logs"]))
    typed.write.parquet(f"{tmp_path}/biz_logs.parquet")
    fired = biz_logs.evict_after_firing(spark, str(tmp_path)).select("firing", "attr_sum")
    sums = {r.firing: r.attr_sum for r in fired.collect()}
    assert sums[1] == 14 and sums[max(sums)] is None
