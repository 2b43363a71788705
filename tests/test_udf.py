"""The user-code fallbacks: SQL functions, mergeable aggregates, window code, table functions."""

from __future__ import annotations

import pandas as pd

from tideline.operators.udf import (
    apply_per_window,
    mergeable_aggregate,
    register_sql_function,
    register_table_function,
)


def test_sql_function_is_usable_in_sql(spark):
    register_sql_function(spark, "plus_days(d DATE, n INT) RETURNS DATE RETURN date_add(d, n)")
    assert str(spark.sql("SELECT plus_days(DATE'2025-02-27', 2) AS d").first().d) == "2025-03-01"


def test_mergeable_aggregate_gives_the_mean_per_key_across_tasks(spark):
    rows = [("a", float(i)) for i in range(1000)] + [("b", 2.0), ("b", 4.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)

    def create():
        return (0.0, 0)

    def add(acc, row):
        return (acc[0] + row["v"], acc[1] + 1)

    def merge(a, b):
        return (a[0] + b[0], a[1] + b[1])

    def finish(acc):
        return {"mean": acc[0] / acc[1], "n": acc[1]}

    out = mergeable_aggregate(
        df, ["k"], create=create, add=add, merge=merge, finish=finish,
        result_schema="mean double, n long",
    )
    got = {r.k: (r.mean, r.n) for r in out.collect()}
    assert got == {"a": (499.5, 1000), "b": (3.0, 2), None: (7.0, 1)}


def test_apply_per_window_sees_every_row_of_a_window(spark):
    rows = [("x", 1000), ("x", 2500), ("x", 3100), ("y", 2999)]
    df = spark.createDataFrame(rows, "code string, t long")

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "code": [pdf.code.iloc[0]],
                "window_start_ms": [pdf.window_start_ms.iloc[0]],
                "span": [int(pdf.t.max() - pdf.t.min())],
            }
        )

    out = apply_per_window(df, ["code"], "t", 3000, spread, "code string, window_start_ms long, span long")
    got = {(r.code, r.window_start_ms): r.span for r in out.collect()}
    assert got == {("x", 0): 1500, ("x", 3000): 0, ("y", 0): 0}


def test_table_function_in_a_lateral_join(spark):
    class SpaceTokens:
        """Pieces of a line between single spaces, with position and length."""

        def eval(self, line: str):
            if line is None:
                return
            pieces = line.rstrip(" ").split(" ") if line.strip(" ") or not line else []
            for pos, word in enumerate(pieces):
                yield pos, word, len(word)

    register_table_function(spark, "space_tokens", SpaceTokens, "pos int, word string, len int")
    spark.createDataFrame([(1, "ab  c "), (2, ""), (3, "   ")], "id long, line string").createOrReplaceTempView(
        "lines_for_tokens"
    )
    got = spark.sql(
        "SELECT id, t.* FROM lines_for_tokens, LATERAL space_tokens(line) t ORDER BY id, pos"
    ).collect()
    assert [tuple(r) for r in got] == [(1, 0, "ab", 2), (1, 1, "", 0), (1, 2, "c", 1), (2, 0, "", 0)]
