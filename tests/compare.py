"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')"
            )
    return con


def _canon(x):
    if isinstance(x, Row):
        return tuple(sorted((k, _canon(v)) for k, v in x.asDict().items()))
    if isinstance(x, dict):
        return tuple(sorted((k, _canon(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_canon(v) for v in x)
    if hasattr(x, "isoformat"):
        return x.isoformat()
    return x


def _rows_from_spark(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(c).alias(c) if t.startswith("timestamp") else
        F.date_format(c, "yyyy-MM-dd").alias(c) if t == "date" else F.col(c)
        for c, t in df.dtypes
    ]
    return [tuple(_canon(v) for v in r) for r in df.select(*cols).collect()]


def _rows_from_duckdb(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    cols = []
    for c, t in zip(rel.columns, rel.types):
        t = str(t)
        if t.startswith("TIMESTAMP"):
            cols.append(f'epoch_us("{c}") AS "{c}"')
        elif t == "DATE":
            cols.append(f'strftime("{c}", \'%Y-%m-%d\') AS "{c}"')
        else:
            cols.append(f'"{c}"')
    out = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [tuple(_canon(v) for v in r) for r in out]


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(v) if not isinstance(v, float) else round(v, 6)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if np.isnan(a) and np.isnan(b):
            return True
        return bool(np.isclose(a, b, rtol=1e-9, atol=1e-9))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str) -> int:
    """Assert that ``df`` and ``sql`` give the same bag of rows; return the count."""
    got = sorted(_rows_from_spark(df), key=_key)
    want = sorted(_rows_from_duckdb(con, sql), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"
    return len(got)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()
