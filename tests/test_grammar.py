"""Line grammar: tokens and typed values for hand-written lines, odd ones included.

Every line in this module is made up for the test; most are damaged on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlogs.operators.parse import extract_tokens, parse_lines

UTC = dt.timezone.utc


def _one(spark, value):
    df = spark.createDataFrame([("f.log", 1, value)], "file_name string, line_no int, value string")
    tok = extract_tokens(df).collect()[0]
    typed = parse_lines(df).collect()[0]
    return tok, typed


@pytest.mark.parametrize("text, token, value", [
    ("temperature -12.50,", "-12.50", -12.5),
    ("temperature 123,", "123", 123.0),
    ("temperature 12, vibration", "", None),
    ("temperature 12,5", "12,5", None),
    ("temperature 1e5", "1e5", 100000.0),
    ("temperature 1.5e3", "1.5", 1.5),
    ("temperature 0.742e2", "0.742", 0.742),
    ("temperature 61.27°C", "61.27", 61.27),
    ("temperature +1.5", "", None),
    ("temperature .5", "", None),
    ("Temperature 1.5", "", None),
    ("temperature  1.5", "", None),
    ("temperature\u00a01.5", "", None),
    ("temperature\t1.5", "1.5", 1.5),
    ("temperature 1.5 temperature 2.5", "1.5", 1.5),
    ("temperature ١٢.5", "", None),
])
def test_temperature(spark, text, token, value):
    tok, typed = _one(spark, f"[2026-01-05 00:00:00] ERROR sensor[1]: ({text})")
    assert tok["temperature_token"] == token
    assert typed["temperature"] == value


def test_vibration_follows_the_same_shape(spark):
    tok, typed = _one(spark, "sensor[1] (vibration -99.75) temperature 1.25")
    assert (tok["vibration_token"], typed["vibration"]) == ("-99.75", -99.75)
    assert typed["temperature"] == 1.25


@pytest.mark.parametrize("text, token, value", [
    ("2024-1-2 3:4:5", "2024-1-2 3:4:5", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02 03:04:05.678+02:00", "2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024/01/02 03:04:05", "", None),
    ("2024-01-02T03:04:05", "", None),
    ("2024-02-30 00:00:00", "2024-02-30 00:00:00", None),
    ("2026-13-01 00:00:00", "2026-13-01 00:00:00", None),
    ("24-01-02 03:04:05", "24-01-02 03:04:05", None),
    ("2024-01-01 24:00:00", "2024-01-01 24:00:00", None),
    ("2024-01-01 23:59:60", "2024-01-01 23:59:60", None),
    ("2024-02-29 23:59:59", "2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
])
def test_timestamp(spark, text, token, value):
    tok, typed = _one(spark, f"[{text}] WARN sensor[7]: (temperature 1.00, vibration 2.00)")
    assert tok["ts_token"] == token
    got = typed["event_timestamp"]
    if value is None:
        assert got is None
    else:
        # Collected timestamps are session-local (UTC in these tests).
        assert got.replace(tzinfo=None) == value


@pytest.mark.parametrize("text, token, value", [
    ("sensor[007]", "007", 7),
    ("sensor[99999999999]", "99999999999", 99999999999),
    ("sensor[9223372036854775807]", "9223372036854775807", 9223372036854775807),
    ("sensor[9223372036854775808]", "9223372036854775808", None),
    ("sensor[-1]", "", None),
    ("sensor[]", "", None),
    ("Sensor[5]", "", None),
    ("sensor[] then sensor[12]", "12", 12),
    ("", "", None),
])
def test_sensor(spark, text, token, value):
    tok, typed = _one(spark, text)
    assert tok["sensor_token"] == token
    assert typed["sensor_id"] == value


def test_one_row_per_line_and_keys_kept(spark):
    rows = [("a.log", i, v) for i, v in enumerate(
        ["", "junk", "[2026-01-05 00:00:00] ERROR sensor[1]: (temperature 1.00, vibration 2.00)",
         "[2026-01-05 00:00:00] ERROR sensor[1]: (temperature 1.00, vibration 2.00)"], start=1)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    out = parse_lines(df).orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == [1, 2, 3, 4]
    assert out[2]["sensor_id"] == 1 and out[3]["sensor_id"] == 1
    assert out[0]["sensor_id"] is None and out[0]["event_timestamp"] is None


def test_parse_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("a.log", 1, "x")], "file_name string, line_no int, value string")
    plan = parse_lines(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_result_does_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("a.log", 1, "[2026-01-05 23:30:00] sensor[1]")],
                               "file_name string, line_no int, value string")
    from pyspark.sql import functions as F
    from sensorlogs.functions.calendar import utc_date
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = parse_lines(df).select(F.unix_seconds("event_timestamp").alias("s"),
                                   utc_date(F.col("event_timestamp")).alias("d")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["s"] == int(dt.datetime(2026, 1, 5, 23, 30, tzinfo=UTC).timestamp())
    assert r["d"] == dt.date(2026, 1, 5)


def test_same_rows_with_ansi_mode_off(spark, data_root):
    from compare import spark_rows
    from sensorlogs.sources.tables import Tables
    lines = Tables(spark, f"{data_root}/odd").log_lines
    on = sorted(spark_rows(parse_lines(lines)), key=str)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = sorted(spark_rows(parse_lines(lines)), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off
