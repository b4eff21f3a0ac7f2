"""Corrections leave exactly the right rows, and days without differences as they are."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, duck
from sensorlogs.plans import corrections
from sensorlogs.plans import reports_sql as S
from sensorlogs.plans.batch import equipment_log
from sensorlogs.plans.compaction import partition_files
from sensorlogs.plans.sinks import append_partitioned, read_equipment_logs
from sensorlogs.schemas import EQUIPMENT, EQUIPMENT_LOGS, EQUIPMENT_SENSORS


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_patch_equals_reference_sql(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    assert_same_bag(corrections.patch_rewired_readings(spark, path), duck(path), S.REWIRING_PATCH)


def line(day: int | None, sensor: int) -> tuple[str]:
    return (f"[2026-01-{day:02d} 10:00:00] ERROR sensor[{sensor}]: (temperature 50.5, vibration 1.5)"
            if day else f"sensor[{sensor}]: (temperature 7.5)",)


def test_rewiring_turns_one_version_into_the_other(spark, scratch):
    """Made-up lines: sensor 1 moves, 2 stays, 3 goes, 4 is new. Day 6 has only sensor 2, day 7
    and the lines without a day only sensor 3."""
    lines = spark.createDataFrame([line(5, 1), line(5, 1), line(5, 2), line(6, 2), line(7, 3), line(None, 3), line(8, 4)], "value string")
    equipment = spark.createDataFrame([(1, "a", "g"), (1, "a", None), (2, "b", "g")], EQUIPMENT)
    before = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (2, 3), (2, None), (9, 1)], EQUIPMENT_SENSORS)
    after = spark.createDataFrame([(2, 1), (1, 2), (2, 4), (None, 2)], EQUIPMENT_SENSORS)
    old, new = (bag(equipment_log(lines, w, equipment)) for w in (before, after))
    table = f"{scratch}/equipment_logs"
    append_partitioned(equipment_log(lines, before, equipment), table, ["event_date"])
    untouched = partition_files(table)["event_date=2026-01-06"]

    patch = {tuple(r)[:-1]: r["copies"] for r in corrections.rewire(spark, table, lines, before, after, equipment).collect()}
    assert patch == {row: new[row] - old[row] for row in old | new if new[row] != old[row]}
    assert bag(read_equipment_logs(spark, table)) == new
    assert partition_files(table)["event_date=2026-01-06"] == untouched

    back = {tuple(r)[:-1]: r["copies"] for r in corrections.rewire(spark, table, lines, after, before, equipment).collect()}
    assert back == {row: -n for row, n in patch.items()}
    assert bag(read_equipment_logs(spark, table)) == old
    assert corrections.rewire(spark, table, lines, before, before, equipment).count() == 0


def reading(day: int | None, temperature: float | None = 1.0, vibration: float | None = None):
    at = dt.datetime(2026, 1, day, 12) if day else None
    return (1, "c", None, 1, at, temperature, vibration, at and at.date())


def test_repair_removes_surplus_and_adds_missing_rows(spark, scratch):
    """Made-up rows. Day 5 is right, 6 has a value in the wrong column, 7 a copy too many, 8 is
    missing, 9 and the rows without a day shouldn't be there."""
    right = [reading(5), reading(5), reading(6), reading(7), reading(7), reading(8)]
    found = [reading(5), reading(5), reading(6, None, 1.0), reading(7), reading(7), reading(7), reading(9), reading(None)]
    table = f"{scratch}/equipment_logs"
    append_partitioned(spark.createDataFrame(found, EQUIPMENT_LOGS), table, ["event_date"])
    untouched = partition_files(table)["event_date=2026-01-05"]
    expected = spark.createDataFrame(right, EQUIPMENT_LOGS)

    report = {r[0] and r[0].day: tuple(r)[1:] for r in corrections.repair_loads(spark, table, expected).collect()}
    assert report == {5: (2, 2, 0, 0), 6: (1, 1, 1, 1), 7: (3, 2, 1, 0), 8: (0, 1, 0, 1), 9: (1, 0, 1, 0), None: (1, 0, 1, 0)}
    assert bag(read_equipment_logs(spark, table)) == Counter(right)
    assert partition_files(table)["event_date=2026-01-05"] == untouched
    again = corrections.repair_loads(spark, table, expected)
    assert again.where(F.col("surplus_rows") + F.col("missing_rows") > 0).count() == 0
