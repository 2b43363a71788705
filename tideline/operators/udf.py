"""User code where built-in expressions cannot state the logic.

Built-in column expressions are always preferred; these helpers are the
fallbacks, and each keeps the data distributed:

* ``register_sql_function``: a scalar function for SQL, written in SQL so
  that Catalyst inlines it.
* ``mergeable_aggregate``: a user aggregate given as ``create``, ``add``,
  ``merge`` and ``finish``. Each task folds its own rows into one accumulator
  per key (``mapInPandas``), and only those partial accumulators are
  shuffled and merged per key (``applyInPandas``), so a key with a third of
  all rows still reaches the merge as one small partial per task.
* ``apply_per_window``: user code that sees all rows of a key and time
  window at once (``applyInPandas``). A window's rows are held in memory
  together, so use it only where windows are bounded.
* ``register_table_function``: a Python table function for SQL ``LATERAL``
  joins.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_sql_function(spark: SparkSession, definition: str) -> None:
    """Register ``CREATE TEMPORARY FUNCTION`` SQL, e.g. ``f(d DATE) RETURNS DATE RETURN ...``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def mergeable_aggregate(
    df: DataFrame,
    keys: list[str],
    *,
    create: Callable[[], object],
    add: Callable[[object, pd.Series], object],
    merge: Callable[[object, object], object],
    finish: Callable[[object], dict],
    result_schema: str,
) -> DataFrame:
    """Aggregate per key with a user accumulator that merges partial results.

    ``add(acc, row)`` takes one row as a pandas Series; ``finish(acc)``
    returns a dict of the result fields named in ``result_schema`` (a DDL
    string without the key columns).
    """
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("_acc", T.BinaryType())])

    def fold_partition(batches):
        accs: dict = {}
        for pdf in batches:
            for row_key, group in pdf.groupby(keys, dropna=False, sort=False):
                row_key = row_key if isinstance(row_key, tuple) else (row_key,)
                acc = accs.get(row_key)
                if acc is None:
                    acc = create()
                for _, row in group.iterrows():
                    acc = add(acc, row)
                accs[row_key] = acc
        if accs:
            rows = [list(k) + [pickle.dumps(a)] for k, a in accs.items()]
            yield pd.DataFrame(rows, columns=keys + ["_acc"])

    partials = df.mapInPandas(fold_partition, partial_schema)
    out_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    out_schema = f"{out_fields}, {result_schema}"

    def merge_key(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        result = {k: pdf[k].iloc[0] for k in keys}
        result.update(finish(acc))
        return pd.DataFrame([result])

    return partials.groupBy(*keys).applyInPandas(merge_key, out_schema)


def apply_per_window(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` on all rows of each key and tumbling window of ``time_col`` (ms).

    ``fn`` receives the window's rows with ``window_start_ms`` added and
    returns rows of ``schema``.
    """
    start = F.col(time_col) - F.pmod(F.col(time_col), F.lit(size_ms))
    staged = df.withColumn("window_start_ms", start)
    return staged.groupBy(*keys, "window_start_ms").applyInPandas(fn, schema)


def register_table_function(
    spark: SparkSession, name: str, cls, return_type: str, *, use_arrow: bool = True
) -> None:
    """Register a Python table-function class (with an ``eval`` method that
    yields tuples of ``return_type``) for use in SQL ``LATERAL`` joins.

    Arrow converts the yielded values to ``return_type``, but builds a table for
    every input row, which costs far more than a short ``eval``. Without it rows are
    pickled: much cheaper, but a value of another type than declared may become null.
    """
    spark.udtf.register(name, F.udtf(cls, returnType=return_type, useArrow=use_arrow))
