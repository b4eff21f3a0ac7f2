"""Schemas of the raw inputs, the typed readings and the enriched output."""

from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

LOG_BLOBS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

FILE_ARRIVALS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_encoding", T.StringType()),
    T.StructField("time_created", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
])

EQUIPMENT = T.StructType([
    T.StructField("equipment_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("group_name", T.StringType()),
])

EQUIPMENT_SENSORS = T.StructType([
    T.StructField("equipment_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
])

# One typed reading per log line.
READINGS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
])

# The enriched, day-partitioned output table.
EQUIPMENT_LOG_COLUMNS = [
    "equipment_id", "code", "group_name", "sensor_id",
    "event_timestamp", "temperature", "vibration",
]
EQUIPMENT_LOGS = T.StructType([
    T.StructField("equipment_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
    T.StructField("event_date", T.DateType()),
])
