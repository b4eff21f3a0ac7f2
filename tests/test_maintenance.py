"""Partition backfills and idempotent per-file replacement on equipment_logs."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_bag, duck


def test_upsert_by_key_replaces_null_keys_and_is_idempotent(spark, scratch):
    from sensorlogs.streaming.upsert import upsert_by_key
    schema = "g string, h bigint, n bigint"
    path = f"{scratch}/u"
    upsert_by_key(spark.createDataFrame([(None, 1, 1), ("a", 1, 1), ("a", 2, 5)], schema), path, ["g", "h"])
    for _ in range(2):
        upsert_by_key(spark.createDataFrame([(None, 1, 7), ("b", 1, 1)], schema), path, ["g", "h"])
        got = sorted(map(tuple, spark.read.parquet(path).select("g", "h", "n").collect()), key=str)
        assert got == sorted([(None, 1, 7), ("a", 1, 1), ("a", 2, 5), ("b", 1, 1)], key=str)
