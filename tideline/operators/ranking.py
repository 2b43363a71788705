"""Top-N rows per group.

Ranking uses ``row_number`` over a window with a ``<= n`` filter, which Spark
plans as a ``WindowGroupLimit``: each task keeps only its local top ``n`` per
group before the shuffle, so a group with millions of candidates ships ``n``
rows per task, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    *,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``; add ``rank_col``.

    ``order`` must break every tie so that ranks are deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
