"""Explicit placement of rows in partitions.

Spark places rows by itself for joins and aggregates; these helpers are for
jobs that must control it, for example to feed a per-partition writer. Each
adds ``partition_id``, the partition the row ends up in, read with
``spark_partition_id()`` after the exchange.

* ``by_key``: hash partitioning, equal keys share a partition.
* ``by_rule``: the caller computes the partition number of every row.
* ``spread``: a seeded hash of the whole row, uniform and repeatable under
  task retries (a random number would move rows when a task is rerun).
  With ``balance_by`` the rows of every key are dealt out in a seeded random
  order, so even a key holding a third of all rows lands evenly on every
  partition rather than only in expectation.
* ``rebalance``: round-robin, which evens out any skew left by an earlier
  keyed placement.
* ``rescale``: ``coalesce`` (merging neighbouring partitions, no shuffle)
  when shrinking, a full ``repartition`` when growing.

``task_count`` sizes a placement by its rows, so that a task's memory does not
grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import TARGET_BUCKETS, Measure, running

# Range of the non-negative row hash that orders rows within a key.
HASH_RANGE = 1 << 62


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Partitions that hold about ``rows_per_task`` rows of ``df`` each, at least one per core.

    Spark merges small shuffle partitions by their compressed bytes, which for
    narrow rows lets millions of them meet in one task. Counts the rows first.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("partition_id", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` into ``n`` partitions."""
    return _with_partition_id(df.repartition(n, *keys))


def by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Put each row in partition ``rule`` (an int column in 0 .. n-1)."""
    return _with_partition_id(df.repartitionById(n, rule))


def spread(df: DataFrame, n: int, seed: int, balance_by: str | None = None) -> DataFrame:
    """Spread rows uniformly by a seeded hash of all their columns.

    With ``balance_by``, each key's rows are numbered in the order of that
    hash (a bucketed running count, so a hot key is numbered by many tasks)
    and dealt out round-robin from a seeded per-key starting partition.
    """
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    if balance_by is None:
        return by_rule(df, n, F.pmod(row_hash, F.lit(n)).cast("int"))
    staged = df.withColumn("_spread_hash", F.pmod(row_hash, F.lit(HASH_RANGE)))
    numbered = running(
        staged,
        keys=[balance_by],
        order=["_spread_hash"],
        bucket=F.floor(F.col("_spread_hash") / F.lit(HASH_RANGE // TARGET_BUCKETS)).cast("long"),
        measures=[Measure("_spread_rank", "count", F.lit(True))],
    )
    start = F.pmod(F.xxhash64(F.lit(seed), F.col(balance_by)), F.lit(n))
    target = F.pmod(F.col("_spread_rank") + start, F.lit(n)).cast("int")
    return by_rule(numbered, n, target).drop("_spread_hash", "_spread_rank")


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin placement into ``n`` partitions."""
    return _with_partition_id(df.repartition(n))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Change the partition count to ``n``; shrinking merges whole partitions."""
    m = df.rdd.getNumPartitions()
    moved = df.coalesce(n) if n < m else df.repartition(n)
    return _with_partition_id(moved)
