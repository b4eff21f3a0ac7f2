"""Loads while the asset register gains and loses fields, with made-up machines and lines."""

from __future__ import annotations

import uuid

import pytest

from sensorlogs.plans.register_fields import load_with_register_fields

LINES = "value string"
WIRING = "equipment_id bigint, sensor_id bigint"


def line(hour: int) -> tuple[str]:
    return (f"[2026-01-05 {hour}:00:00] ERROR sensor[7]: (temperature 1.5, vibration 2.5)",)


def test_fields_come_and_go(spark):
    table = f"logs_{uuid.uuid4().hex}"
    wiring = spark.createDataFrame([(1, 7)], WIRING)
    base = "equipment_id bigint, code string, group_name string"
    registers = [spark.createDataFrame([(1, "AB1", "g")], base),
                 spark.createDataFrame([(1, "AB1", "g", "AB", 3)], base + ", plant string, floor bigint"),
                 spark.createDataFrame([(1, "AB1", "g", "4")], base + ", FLOOR string"),
                 spark.createDataFrame([(1, "AB1", "g")], base)]
    for hour, register in enumerate(registers):
        load_with_register_fields(spark.createDataFrame([line(hour)], LINES), wiring, register, table)
    rows = spark.table(table).orderBy("event_timestamp").collect()
    assert [(r.event_timestamp.hour, r.plant, r.floor) for r in rows] == [(0, None, None), (1, "AB", 3), (2, None, 4), (3, None, None)]
    assert {(r.equipment_id, r.code, r.temperature, str(r.event_date)) for r in rows} == {(1, "AB1", 1.5, "2026-01-05")}


def test_a_field_named_like_a_reading_is_an_error(spark):
    register = spark.createDataFrame([(1, "A", "g", 1.0)], "equipment_id bigint, code string, group_name string, Temperature double")
    with pytest.raises(ValueError, match="Temperature"):
        load_with_register_fields(spark.createDataFrame([line(1)], LINES), spark.createDataFrame([(1, 7)], WIRING), register, "none")
