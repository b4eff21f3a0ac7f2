"""Reports whose joins must not gather a whole sensor or file in one task."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlogs.operators import quality, sampling
from sensorlogs.operators.enrich import enrich

LINES = 20_000


@pytest.fixture()
def shuffled_joins(spark):
    """Joins that never broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def busy_sensor(spark):
    """One file in which sensor 1 writes every line, within ten seconds."""
    return spark.range(LINES).selectExpr(
        "'a.log' file_name", "1L sensor_id", "5L equipment_id", "date'2026-01-05' event_date",
        "timestamp_seconds(1767600000 + id % 10) event_timestamp", "double(id % 100) temperature", "double(id) vibration")


def enriched_busy_sensor(spark):
    lookup = spark.createDataFrame([(5, "0A", "kiln", 1)], "equipment_id long, code string, group_name string, sensor_id long")
    return enrich(busy_sensor(spark).withColumn("line_no", F.col("vibration").cast("int")), lookup, ("line_no",))


def largest_task(df) -> tuple[int, int]:
    """Rows in all, and of the task that gives most."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return sum(sizes), max(sizes)


def test_readings_of_one_busy_sensor_are_deduplicated_in_many_tasks(spark, shuffled_joins):
    rows, most = largest_task(quality.dedupe_readings(enriched_busy_sensor(spark)))
    assert rows == LINES and most < 0.6 * LINES


def test_readings_of_one_busy_sensor_are_sampled_in_many_tasks(spark):
    together = busy_sensor(spark).repartition(4, "sensor_id")
    rows, most = largest_task(sampling.stratified_sample(together, "equipment_id", 0.5, 1, ["sensor_id", "vibration"]))
    assert rows == LINES / 2 and most < 0.6 * rows
