"""Resumable, partition-parallel ingest of message records by offset.

Records are addressed by ``(topic, partition, offset)``, with offsets gapless
per partition. Each run reads, for every partition, the records from the
offset after the last committed one up to an optional end offset, in one
parallel scan (the saved offsets are a small table joined by broadcast),
writes them as run ``k`` of the output, and then commits the next offset of
every partition as version ``k`` of the offsets table. A run that stops
before its commit is redone under the same number and overwrites its own
output, so across stops and restarts every record is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.streaming.jobs import commit_version, latest_version, read_version

PARTITION_KEY = ["topic", "partition"]
RUN = "run"


def pending_records(
    records: DataFrame, saved: DataFrame | None, until: DataFrame | None = None
) -> DataFrame:
    """Records after the saved offsets and before the optional end offsets.

    ``saved`` and ``until`` hold ``(topic, partition, next_offset)`` and
    ``(topic, partition, end_offset)``; a partition missing from ``saved``
    starts at its first record, one missing from ``until`` has no end.
    """
    chosen = records
    if saved is not None:
        chosen = chosen.join(F.broadcast(saved), PARTITION_KEY, "left").where(
            F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
        )
    if until is not None:
        chosen = chosen.join(F.broadcast(until), PARTITION_KEY, "left").where(
            F.col("end_offset").isNull() | (F.col("offset") < F.col("end_offset"))
        )
    return chosen.select(*records.columns)


def ingest_increment(
    spark: SparkSession,
    records: DataFrame,
    columns: list[str],
    state_root: str,
    out_root: str,
    until: DataFrame | None = None,
) -> int:
    """Write the next run of pending records and commit their offsets; return the run."""
    committed = latest_version(spark, state_root)
    saved = None if committed is None else read_version(spark, state_root, committed)
    run = 0 if committed is None else committed + 1
    increment = pending_records(records, saved, until).select(*columns)
    increment.write.mode("overwrite").parquet(f"{out_root}/{RUN}={run}")
    written = spark.read.parquet(f"{out_root}/{RUN}={run}")
    progress = written.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + F.lit(1)).alias("next_offset")
    )
    if saved is not None:
        progress = saved.join(progress.select(*PARTITION_KEY), PARTITION_KEY, "left_anti").unionByName(
            progress
        )
    progress.write.mode("overwrite").parquet(f"{state_root}/v={run}")
    commit_version(spark, state_root, run)
    return run


def committed_output(spark: SparkSession, state_root: str, out_root: str) -> DataFrame:
    """All records of committed runs (a run without an offsets commit is ignored)."""
    committed = latest_version(spark, state_root)
    if committed is None:
        raise FileNotFoundError(f"nothing committed under {state_root}")
    return spark.read.parquet(out_root).where(F.col(RUN) <= committed).drop(RUN)


def end_offsets_at(records: DataFrame, share: float) -> DataFrame:
    """End offsets that stop each partition after ``share`` of its records."""
    ends = records.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("_last"))
    return ends.select(
        *PARTITION_KEY, F.floor((F.col("_last") + 1) * F.lit(share)).cast("long").alias("end_offset")
    )
