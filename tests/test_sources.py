"""Readers and writers: text lines, chosen CSV fields, keyed records."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tideline.plans import behavior
from tideline.sources.tables import read_csv_fields


def test_csv_fields_by_position(spark, tmp_path):
    path = tmp_path / "behavior.csv"
    path.write_text("1,10,100,pv,1740960000\n2,11,oops,cart,1740960001\n")
    df = read_csv_fields(
        spark, str(path), {0: ("user_id", "bigint"), 3: ("behavior", "string"), 4: ("ts_s", "bigint")}, 5
    )
    assert [tuple(r) for r in df.orderBy("user_id").collect()] == [
        (1, "pv", 1740960000), (2, "cart", 1740960001),
    ]


def test_records_are_written_per_topic(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, 7, 70, None, "pv", 5), (2, 8, 80, 3, "buy", 6), (3, 9, 90, 3, "PV", 7)],
        "seq long, user_id long, item_id long, category_id int, behavior string, ts_s long",
    )
    out = str(tmp_path / "records")
    behavior.write_records(behavior.encode_behavior_records(rows), out)
    back = spark.read.parquet(out)
    got = {r.topic: (bytes(r.key).decode(), json.loads(bytes(r.value))) for r in back.collect()}
    assert got == {
        "behavior.pv": ("7", {"seq": 1, "user_id": 7, "item_id": 70, "behavior": "pv", "ts_s": 5}),
        "behavior.buy": ("8", {"seq": 2, "user_id": 8, "item_id": 80, "category_id": 3, "behavior": "buy", "ts_s": 6}),
    }
    assert back.where(F.col("topic") == "behavior.PV").count() == 0


def test_single_file_scans_are_spread_over_the_cores_only_when_needed(spark, data_dir):
    from tideline.sources.tables import read_table, spread_for_cpu

    records = read_table(spark, os.path.join(data_dir, "sf0.001"), "call_records")
    spread = spread_for_cpu(records)
    cores = spark.sparkContext.defaultParallelism
    assert spread.rdd.getNumPartitions() >= min(cores, records.rdd.getNumPartitions() * cores)
    assert spread.count() == records.count()
    wide = records.repartition(cores * 2)
    assert spread_for_cpu(wide) is wide


def test_tables_are_read_with_their_declared_schema(spark, data_dir):
    from tideline.sources.tables import SCHEMAS, read_table

    for name in ["behavior_log", "biz_logs", "call_records", "doc_actions"]:
        df = read_table(spark, os.path.join(data_dir, "sf0.001"), name)
        assert df.schema == SCHEMAS[name]
