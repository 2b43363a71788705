"""Inputs just outside what a job accepts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tideline.plans import biz_logs, calls, documents

CALL = (
    '{"call_id":1,"service":"a","interface":"b","ts_ms":5,"status":200,"latency_ms":1.5,"user_id":"u"}'
)


# Made-up records: one good call, and the same with something after it.
@pytest.mark.parametrize(
    "text, error",
    [(CALL, None), (CALL + " ", None), (CALL + " x", "invalid_json"), (CALL + CALL, "invalid_json"),
     (CALL + "," + CALL, "invalid_json"), (CALL + "]", "invalid_json"), ("[1]", "not_an_object"),
     ("null", "not_an_object")],
)
def test_a_call_record_is_one_json_object(spark, text, error):
    rows = spark.createDataFrame([(b"k", text.encode())], "key binary, value binary")
    assert calls.decode_calls(rows).first().error == error


def test_an_index_name_has_no_line_end(spark):
    names = spark.createDataFrame([("logs",), ("logs\n",)], "name string")
    assert [r[0] for r in names.select(F.col("name").rlike(documents.VALID_INDEX)).collect()] == [True, False]


def test_fold_of_very_negative_values(spark):
    rows = spark.createDataFrame([(0, 1, 1, 5), (0, 1, 2, -2_000_000)], "g int, biz_id int, seq long, attr int")
    acc = 17
    for attr in (5, -2_000_000):
        acc = (acc * 31 + attr + 1000) % 1_000_000_007
    folded = biz_logs.affine_checksum(rows, ["biz_id"])
    assert [r.acc for r in folded.orderBy("seq").collect()][-1] == acc
