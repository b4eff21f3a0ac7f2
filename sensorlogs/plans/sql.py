"""The enrichment as one SQL statement over three registered views.

Views are registered with replace semantics, so registering again (a rerun in the same
session) is harmless. The statement names its columns: one sensor_id, the wiring
list's, and each equipment column once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlogs.operators.parse import parse_lines
from sensorlogs.sources.tables import Tables

EQUIPMENT_LOG_SQL = """
SELECT eq.equipment_id, eq.code, eq.group_name, eq_s.sensor_id,
       logs.event_timestamp, logs.temperature, logs.vibration
FROM equipment eq
JOIN equipment_sensors eq_s ON eq.equipment_id = eq_s.equipment_id
JOIN cleaned_logs logs ON logs.sensor_id = eq_s.sensor_id
"""


def register_views(readings: DataFrame, wiring: DataFrame, equipment: DataFrame) -> None:
    """Exposes ``cleaned_logs``, ``equipment_sensors`` and ``equipment`` to SQL."""
    readings.select("event_timestamp", "sensor_id", "temperature", "vibration") \
        .createOrReplaceTempView("cleaned_logs")
    wiring.createOrReplaceTempView("equipment_sensors")
    equipment.createOrReplaceTempView("equipment")


def equipment_log_sql(spark: SparkSession) -> DataFrame:
    """Runs the enrichment statement over the registered views."""
    return spark.sql(EQUIPMENT_LOG_SQL)


def sql_equipment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the views over the tables and runs the enrichment statement."""
    t = Tables(spark, tables_dir)
    register_views(parse_lines(t.log_lines), t.equipment_sensors, t.equipment)
    return equipment_log_sql(spark)
