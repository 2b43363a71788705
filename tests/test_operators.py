"""Small hand-built inputs for the building blocks, including awkward rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tideline.functions.modular import mod_pow
from tideline.operators.asof import asof_lookup
from tideline.operators.iterate import iterate
from tideline.operators.scan import Measure, running
from tideline.operators.sessions import assign_sessions
from tideline.operators.watermark import watermark_before
from tideline.operators.windows import pane_counts_to_sliding


def test_running_matches_a_sequential_walk_under_skew(spark):
    rng = random.Random(7)
    # one key holds most rows; null keys and null values are mixed in
    rows = [
        (seq, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, 1, 2, 5, -3]))
        for seq in range(1, 3001)
    ]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = running(
        df,
        keys=["k"],
        order=["seq"],
        bucket=F.floor(F.col("seq") / 97),
        measures=[
            Measure("s", "sum", F.col("v")),
            Measure("n", "count", F.col("v").isNotNull()),
            Measure("mx", "max", F.col("v")),
        ],
    )
    got = {r.seq: (r.s, r.n, r.mx) for r in out.collect()}
    state: dict = {}
    for seq, k, v in rows:
        s, n, mx = state.get(k, (None, 0, None))
        if v is not None:
            s = v if s is None else s + v
            n += 1
            mx = v if mx is None else max(mx, v)
        state[k] = (s, n, mx)
        assert got[seq] == (s, n, mx)


def test_running_exclusive_gives_the_value_before_each_row(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 1)], "seq long, v int")
    out = running(
        df, keys=[], order=["seq"], bucket=F.floor(F.col("seq") / 2),
        measures=[Measure("before", "max", F.col("v"))], inclusive=False,
    )
    assert {r.seq: r.before for r in out.collect()} == {1: None, 2: 5, 3: 5, 4: 9}


def test_watermark_before_ignores_null_times_and_subtracts_delay(spark):
    df = spark.createDataFrame([(1, 100), (2, None), (3, 50), (4, 120)], "seq long, t long")
    out = watermark_before(df, "t", delay=10, bucket_width=2)
    assert {r.seq: r.wm_before for r in out.collect()} == {1: None, 2: 90, 3: 90, 4: 90}


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    rows = [(1, "u", 0), (2, "u", 10), (3, "u", 21), (4, "u", 31), (5, "v", 0)]
    df = spark.createDataFrame(rows, "seq long, user string, t long")
    out = assign_sessions(df, key="user", time_col="t", gap=F.lit(10), tie="seq", bucket_width=7)
    got = {r.seq: r.session_no for r in out.collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 1}


def test_asof_lookup_takes_latest_version_and_breaks_ties_by_higher_tie(spark):
    facts = spark.createDataFrame([(1, 5), (2, 10), (3, 15), (4, 30)], "id long, t long")
    versions = spark.createDataFrame(
        [(10, 1, "a"), (10, 2, "b"), (20, 3, None), (25, 4, "c")], "vt long, tie long, p string"
    )
    out = asof_lookup(facts, versions, fact_time="t", version_time="vt", tie="tie", payload=["p"])
    assert {r.id: r.p for r in out.collect()} == {1: None, 2: "b", 3: "b", 4: "c"}


def test_asof_lookup_without_broadcast_gives_the_same_answer(spark):
    facts = spark.createDataFrame([(1, 5), (2, 10), (3, 15), (4, 30)], "id long, t long")
    versions = spark.createDataFrame(
        [(10, 1, "a"), (10, 2, "b"), (20, 3, None), (25, 4, "c")], "vt long, tie long, p string"
    )
    out = asof_lookup(
        facts, versions, fact_time="t", version_time="vt", tie="tie", payload=["p"],
        max_broadcast_rows=1,
    )
    assert {r.id: r.p for r in out.collect()} == {1: None, 2: "b", 3: "b", 4: "c"}


def test_mod_pow_matches_python(spark):
    exps = [0, 1, 2, 17, 1000, 123456789]
    df = spark.createDataFrame([(e,) for e in exps], "e long")
    got = [r.p for r in df.select(mod_pow(31, F.col("e"), 1_000_000_007).alias("p")).collect()]
    assert got == [pow(31, e, 1_000_000_007) for e in exps]


def test_iterate_applies_the_step_until_rows_leave(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, -2), (4, 40)], "id long, v int")
    out = iterate(df, "v", lambda v: v - 1, lambda v: v > 0, rounds_per_pass=4)
    got = {r.id: (r.v, r.rounds) for r in out.collect()}
    assert got == {1: (0, 3), 2: (-1, 1), 3: (-3, 1), 4: (0, 40)}


def test_asof_lookup_without_broadcast_carries_map_payloads(spark):
    facts = spark.createDataFrame([(1, 5), (2, 12), (3, 30)], "id long, t long")
    versions = spark.createDataFrame(
        [(10, 1, {"a": "1"}), (20, 2, {"b": None})], "vt long, tie long, body map<string,string>"
    )
    out = asof_lookup(
        facts, versions, fact_time="t", version_time="vt", tie="tie", payload=["body"],
        max_broadcast_rows=1,
    )
    assert {r.id: r.body for r in out.collect()} == {1: None, 2: {"a": "1"}, 3: {"b": None}}


def test_large_rule_tables_give_the_same_rows(spark):
    facts = spark.range(200).select((F.col("id") * 5).alias("t"))
    rules = spark.range(300).selectExpr("id AS seq", "(id * 7) % 900 AS at", "id % 3 AS name", "id AS v")
    found = [
        sorted(
            asof_lookup(
                facts, rules, fact_time="t", version_time="at", tie="seq", payload=["v"],
                entity=["name"], max_broadcast_rows=most,
            ).select("t", "name", "v").collect()
        )
        for most in (1000, 10)
    ]
    assert found[0] == found[1] and len(found[0]) > 500


def test_pane_sums_reach_every_window_that_holds_the_pane(spark):
    rng = random.Random(5)
    # Sparse and crowded keys, a null key, panes before the epoch, repeated panes and sums of nulls only.
    rows = [
        (key, rng.randrange(-20, span), rng.choice([1, 2, None]), rng.choice([0.0, -1.5, None]))
        for key, span in (("a", 300), ("b", 0), (None, 60), ("c", 20))
        for _ in range(40)
    ]
    rows.append(("d", 7, None, None))
    panes = spark.createDataFrame(rows, "k string, pane long, n long, x double")
    got = pane_counts_to_sliding(panes, keys=["k"], pane_col="pane", slide=5, size=20, sums=["n", "x"])
    assert got.columns == ["window_end", "k", "n", "x"]
    held: dict = {}
    for key, pane, n, x in rows:
        for end in range(pane + 1, pane + 5):
            held.setdefault((end * 5, key), []).append((n, x))
    total = lambda values: sum(known) if (known := [v for v in values if v is not None]) else None
    want = {(*window, *map(total, zip(*values, strict=True))) for window, values in held.items()}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want
