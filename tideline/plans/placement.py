"""Row placement jobs on the behaviour log: keyed, custom, random, round-robin, rescale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import partitioning
from tideline.sources.tables import read_table

PARTITIONS = 64
CUSTOM_PARTITIONS = 16
SPREAD_SEED = 42


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log")


def keyed_repartition(spark: SparkSession, base_dir: str, n: int = PARTITIONS) -> DataFrame:
    """All rows of one item in one of ``n`` partitions."""
    placed = partitioning.by_key(_behavior(spark, base_dir).select("seq", "item_id"), n, "item_id")
    return placed.select("seq", "item_id", "partition_id")


def custom_partitioning(
    spark: SparkSession, base_dir: str, n: int = CUSTOM_PARTITIONS
) -> DataFrame:
    """Each row in partition ``user_id mod n`` (non-negative)."""
    df = _behavior(spark, base_dir).select("seq", "user_id")
    placed = partitioning.by_rule(df, n, F.pmod(F.col("user_id"), F.lit(n)).cast("int"))
    return placed.select("seq", "user_id", "partition_id")


def random_shuffle_spread(
    spark: SparkSession, base_dir: str, n: int = PARTITIONS, seed: int = SPREAD_SEED
) -> DataFrame:
    """Rows spread uniformly and repeatably by a seeded hash of the row.

    Each item's rows are dealt out evenly, so the hot item covers every
    partition with an equal share.
    """
    placed = partitioning.spread(_behavior(spark, base_dir), n, seed, balance_by="item_id")
    return placed.select("seq", "partition_id")


def round_robin_rebalance(spark: SparkSession, base_dir: str, n: int = PARTITIONS) -> DataFrame:
    """Rows first grouped by item (skewed), then evened out round-robin."""
    grouped = _behavior(spark, base_dir).repartition(n, "item_id")
    placed = partitioning.rebalance(grouped, n)
    return placed.select("seq", "partition_id")


def rescale_partitions(
    spark: SparkSession, base_dir: str, m: int = CUSTOM_PARTITIONS, n: int = 4
) -> DataFrame:
    """Rows in ``m`` partitions rescaled to ``n``: merged whole when shrinking."""
    start = _behavior(spark, base_dir).repartition(m, "seq")
    placed = partitioning.rescale(start, n)
    return placed.select("seq", "partition_id")
