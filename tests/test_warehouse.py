"""Loads through a warehouse connector, and readings saved from damaged uploads."""

from __future__ import annotations

import gzip
import random

import pytest

from compare import assert_same_bag, duck
from sensorlogs.plans import batch
from sensorlogs.plans import reports_sql as S
from sensorlogs.sources import folder_warehouse
from sensorlogs.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_connector_keeps_all_rows(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    assert_same_bag(batch.load_warehouse_connector(spark, path), duck(path), S.WAREHOUSE_ROWS)


def test_options_arrive_unchanged_and_a_second_load_appends(spark, data_root, scratch):
    given = {"stagingLocation": f"{scratch}/wh", "partitionField": "event_timestamp", "labels": "Team=A;x"}
    paths = batch.export_inputs(Tables(spark, f"{data_root}/sf0.001"), f"{scratch}/raw")
    spark.dataSource.register(folder_warehouse.FolderWarehouse)
    counts = []
    for _ in range(2):
        batch.process_logs(spark, paths["logs"], paths["equipment_sensors"], paths["equipment"], "raw.logs", "folder_warehouse", given)
        counts.append(spark.read.format("folder_warehouse").options(**given).load("raw.logs").count())
    assert counts[1] == 2 * counts[0] > 0
    arrived = {k.lower(): v for k, v in given.items()} | {"partitiontype": "DAY", "path": "raw.logs"}
    for load in folder_warehouse.loads(arrived):
        assert load["options"] == arrived
        assert all(f.split("/")[1] == "no-day" or f.split("/")[1].startswith("20") for f in load["files"])
