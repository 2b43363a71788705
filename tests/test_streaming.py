"""Streaming runs stopped and restarted on one checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tideline.plans import hot_items
from tideline.sources import offsets


def _stage(df, folder, files=4, order="seq"):
    df.repartitionByRange(files, order).sortWithinPartitions(order).write.mode("append").parquet(folder)


def _in_name_order(*folders):
    """Give the staged files rising modification times in name order.

    The file source takes files oldest first; files written by one job
    otherwise carry near-equal times in any order.
    """
    names = sorted(
        os.path.join(f, n) for f in folders for n in os.listdir(f) if n.startswith("part-")
    )
    for i, path in enumerate(names):
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))


def test_offset_ingest_resumes_without_loss_or_repeats(spark, data_dir, tmp_path):
    records = spark.read.parquet(os.path.join(data_dir, "odd", "call_records.parquet"))
    state, out = str(tmp_path / "offsets"), str(tmp_path / "out")
    columns = ["topic", "partition", "offset", "ts"]
    first = offsets.ingest_increment(
        spark, records, columns, state, out, until=offsets.end_offsets_at(records, 0.3)
    )
    second = offsets.ingest_increment(spark, records, columns, state, out)
    third = offsets.ingest_increment(spark, records, columns, state, out)
    assert (first, second, third) == (0, 1, 2)
    written = offsets.committed_output(spark, state, out)
    assert written.count() == records.count()
    assert written.select("topic", "partition", "offset").distinct().count() == records.count()
