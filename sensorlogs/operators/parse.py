"""Line parsing operators: raw lines to tokens, and raw lines to typed readings.

Both are a single projection, so they run inside the scan's whole-stage-codegen stage
with no shuffle, and keep exactly one output row per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.functions import grammar

KEY_COLUMNS = ("file_name", "line_no")


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [c for c in names if c in df.columns]


def extract_tokens(lines: DataFrame, patterns: Mapping[str, str] | None = None,
                   keep: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Raw text tokens of each line, before any typing.

    A shape that does not occur gives '' (never NULL). Tokens are not validated, so
    impossible dates, decimal commas and over-long ids come back as found.
    """
    pats = {**grammar.DEFAULT_PATTERNS, **(patterns or {})}
    value = F.col("value")
    return lines.select(
        *_present(lines, keep),
        *[grammar.extract_token(value, pats[name]).alias(name) for name in grammar.DEFAULT_PATTERNS],
    )


def type_tokens(tokens: DataFrame, keep: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Tokens to typed fields; anything that does not convert becomes NULL."""
    return tokens.select(
        *_present(tokens, keep),
        grammar.timestamp_from_token(F.col("ts_token")).alias("event_timestamp"),
        grammar.sensor_from_token(F.col("sensor_token")).alias("sensor_id"),
        grammar.number_from_token(F.col("temperature_token")).alias("temperature"),
        grammar.number_from_token(F.col("vibration_token")).alias("vibration"),
    )


def parse_lines(lines: DataFrame, patterns: Mapping[str, str] | None = None,
                keep: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Typed readings, one per line: ``keep`` columns, event_timestamp, sensor_id,
    temperature, vibration. The raw text is dropped."""
    pats = {**grammar.DEFAULT_PATTERNS, **(patterns or {})}
    value = F.col("value")
    return lines.select(
        *_present(lines, keep),
        grammar.timestamp_from_token(grammar.extract_token(value, pats["ts_token"])).alias("event_timestamp"),
        grammar.sensor_from_token(grammar.extract_token(value, pats["sensor_token"])).alias("sensor_id"),
        grammar.number_from_token(grammar.extract_token(value, pats["temperature_token"])).alias("temperature"),
        grammar.number_from_token(grammar.extract_token(value, pats["vibration_token"])).alias("vibration"),
    )


def recover_missed_fields(lines: DataFrame, keep: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Lines of which the wider shapes recover a field that :func:`parse_lines` misses, with
    all four fields. Fields that it finds stay as they are; a null line has nothing to recover."""
    fields = ["event_timestamp", "sensor_id", "temperature", "vibration"]
    parsed = parse_lines(lines, keep=[*_present(lines, keep), "value"])
    wide = grammar.wide_fields(F.col("value"))
    found = parsed.select("*", F.struct(*[F.when(F.col(f).isNull(), wide[f]).alias(f) for f in fields]).alias("_wide"))
    gained = F.coalesce(*[F.col(f"_wide.{f}").cast("string") for f in fields]).isNotNull()
    return found.where(gained).select(*_present(lines, keep), *[F.coalesce(f, f"_wide.{f}").alias(f) for f in fields])
