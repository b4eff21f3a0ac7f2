"""Fields that the wider shapes win back, on made-up lines and against a plain search."""

from __future__ import annotations

import datetime as dt

import regex

from sensorlogs.operators.parse import parse_lines, recover_missed_fields
from sensorlogs.plans import reports
from sensorlogs.sources.tables import Tables

FIELDS = ["event_timestamp", "sensor_id", "temperature", "vibration"]
TIME = regex.compile(r"(\p{Nd}{4})[-/](\p{Nd}{1,2})[-/](\p{Nd}{1,2})[Tt\p{White_Space}](\p{Nd}{1,2}):(\p{Nd}{1,2}):(\p{Nd}{1,2})")


def label(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" for c in word)


SENSOR = regex.compile(label("sensor") + r'[\[":\p{White_Space}]+(\p{Nd}+)')
NUMBER = r'[":\p{White_Space}]+(-?\p{Nd}+(?:[.,]\p{Nd}+)?)'


def plain(value: str) -> tuple:
    time, sensor = TIME.search(value), SENSOR.search(value)
    try:
        time = time and dt.datetime(*map(int, time.groups()))
    except ValueError:
        time = None
    sensor = int(sensor[1]) if sensor and int(sensor[1]) < 2 ** 63 else None
    numbers = [regex.search(label(n) + NUMBER, value) for n in ("temperature", "vibration")]
    return (time, sensor, *[float(m[1].replace(",", ".")) if m else None for m in numbers])


def rows_of(df, *keys) -> dict:
    return {tuple(r[k] for k in keys): tuple(r[f].replace(tzinfo=None) if f == "event_timestamp" and r[f] else r[f] for f in FIELDS)
            for r in df.collect()}


def test_wider_shapes(spark):
    lines = ["2026/1/5T3:04:05 Sensor: 7 Temperature: 78,65 vibration -1.5",
             '{"sensor":"٤٢", "temperature":"٧٫٥", "VIBRATION": -٣,٢٥}',
             "2026-13-01t00:00:00 2026-01-01t00:00:00 sensor 99999999999999999999 temperature 12",
             "[2026-01-05 3:00:00] ERROR sensor[7]: (temperature 1.5, vibration 2.5)",
             "2026-01-05 3:00:00 sensor[7] temperature 1.5 vibration: 3", "ſensor: 5", "", None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, value string")
    t = dt.datetime(2026, 1, 5, 3, 4, 5)
    assert rows_of(recover_missed_fields(df), "line_no") == {
        (0,): (t, 7, 78.65, -1.5), (1,): (None, 42, 7.0, -3.25), (2,): (None, None, 12.0, None),
        (4,): (t.replace(minute=0, second=0), 7, 1.5, 3.0)}


def test_equals_a_plain_search(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path, keys = f"{data_root}/{folder}", ("file_name", "line_no", "value")
        lines = Tables(spark, path).log_lines
        parsed = rows_of(parse_lines(lines, keep=keys), *keys)
        merged = {k: tuple(a if a is not None else b for a, b in zip(row, plain(k[2] or ""))) for k, row in parsed.items()}
        expected = {k[:2]: row for k, row in merged.items() if row != parsed[k]}
        assert rows_of(reports.recover_missed_fields(spark, path), *keys[:2]) == expected
