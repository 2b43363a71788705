"""Property checks of the scan and sessions against direct Python definitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.operators.scan import Measure, running
from tideline.operators.sessions import assign_sessions

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 7), inclusive=st.booleans())
def test_running_sum_and_min_match_a_walk(spark, rows, width, inclusive):
    data = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    out = running(
        df, keys=["k"], order=["seq"], bucket=F.floor(F.col("seq") / width),
        measures=[Measure("s", "sum", F.col("v")), Measure("m", "min", F.col("v"))],
        inclusive=inclusive,
    )
    got = {r.seq: (r.s, r.m) for r in out.collect()}
    state: dict = {}
    for seq, k, v in data:
        s, m = state.get(k, (None, None))
        if not inclusive:
            assert got[seq] == (s, m)
        if v is not None:
            s = v if s is None else s + v
            m = v if m is None else min(m, v)
        state[k] = (s, m)
        if inclusive:
            assert got[seq] == (s, m)


times_strategy = st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 100), st.integers(1, 15)),
                          min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=times_strategy, width=st.integers(1, 40))
def test_sessions_match_interval_merging(spark, rows, width):
    data = [(i + 1, u, t, g) for i, (u, t, g) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user int, t long, gap long")
    out = assign_sessions(df, key="user", time_col="t", gap=F.col("gap"), tie="seq", bucket_width=width)
    got = {r.seq: r.session_no for r in out.collect()}
    for user in {u for _, u, _, _ in data}:
        mine = sorted((t, seq, g) for seq, u, t, g in data if u == user)
        number, reach = 0, None
        for t, seq, g in mine:
            if reach is None or t > reach:
                number += 1
                reach = t + g
            else:
                reach = max(reach, t + g)
            assert got[seq] == number
