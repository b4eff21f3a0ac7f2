"""The log-line grammar and the typed casts, as built-in Spark column expressions.

Each field is an unanchored, case-sensitive search for the first place its shape occurs
in the line, so field order and surrounding text do not matter. Nothing here runs
Python per row: every expression compiles into whole-stage code.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# One ASCII white-space character: space, tab, line feed, vertical tab, form feed,
# carriage return. A no-break space does not count.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# Field shapes of a log line. Digits are ASCII 0-9. The character between the two digit
# runs of a measurement is deliberately "any character" (the ingest format has always
# accepted it), so '123' parses as 123 while '12' does not match at all.
TIMESTAMP_PATTERN = r"([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
SENSOR_PATTERN = r"sensor\[([0-9]+)\]"
TEMPERATURE_PATTERN = r"(?s)temperature" + ASCII_SPACE + r"(-?[0-9]+.[0-9]+)"
VIBRATION_PATTERN = r"(?s)vibration" + ASCII_SPACE + r"(-?[0-9]+.[0-9]+)"

DEFAULT_PATTERNS = {
    "ts_token": TIMESTAMP_PATTERN,
    "sensor_token": SENSOR_PATTERN,
    "temperature_token": TEMPERATURE_PATTERN,
    "vibration_token": VIBRATION_PATTERN,
}

# The timestamp token is read as a UTC wall-clock time. The explicit offset makes the
# result independent of the session time zone; the one-letter fields accept unpadded
# values, four year letters demand a four-digit year, and the parser rejects impossible
# dates, hour 24 and second 60 (giving NULL instead of raising).
_TIMESTAMP_FORMAT = "yyyy-M-d H:m:s Z"


def extract_token(value: Column, pattern: str) -> Column:
    """First match of ``pattern``'s group 1 in ``value``; '' when it does not occur."""
    return F.regexp_extract(value, pattern, 1)


def timestamp_from_token(token: Column) -> Column:
    """A timestamp token as an instant (UTC wall clock); NULL if empty or invalid."""
    return F.try_to_timestamp(F.concat(token, F.lit(" +0000")), F.lit(_TIMESTAMP_FORMAT))


def sensor_from_token(token: Column) -> Column:
    """Digits of ``sensor[...]`` as a 64-bit id; leading zeros ignored, overflow NULL."""
    return token.try_cast("bigint")


def number_from_token(token: Column) -> Column:
    """A measurement token as a double; NULL if empty or not a number (e.g. '12,5')."""
    return token.try_cast("double")


def timestamp_field(value: Column) -> Column:
    """The line's event time: first timestamp shape, read as UTC; NULL if absent or invalid."""
    return timestamp_from_token(extract_token(value, TIMESTAMP_PATTERN))


def sensor_field(value: Column) -> Column:
    """The line's sensor id: digits of the first ``sensor[...]``; NULL if absent or too large."""
    return sensor_from_token(extract_token(value, SENSOR_PATTERN))


def temperature_field(value: Column) -> Column:
    """The line's temperature as a double; NULL if absent or not a number."""
    return number_from_token(extract_token(value, TEMPERATURE_PATTERN))


def vibration_field(value: Column) -> Column:
    """The line's vibration as a double; NULL if absent or not a number."""
    return number_from_token(extract_token(value, VIBRATION_PATTERN))


# Severity words recognised in a line, matched as whole words ignoring case.
LEVEL_WORDS = ("info", "warn", "error", "critical")
_LEVEL_PATTERN = r"(?i)(?<!\p{L})(" + "|".join(LEVEL_WORDS) + r")(?!\p{L})"


def level_field(value: Column) -> Column:
    """The first whole word (delimited by non-letters) that is a severity word,
    upper-cased; NULL when the line has none."""
    word = F.regexp_extract(value, _LEVEL_PATTERN, 1)
    return F.when(word != "", F.upper(word))


# Wider shapes, for lines that other writers or locales produced: any Unicode digit or white
# space, letters in either case, 'T' or slashes in a time, JSON-like labels, decimal commas.
_SPACE = r"\p{IsWhite_Space}"
WIDE_TIMESTAMP_PATTERN = (r"(\p{Nd}{4}[-/]\p{Nd}{1,2}[-/]\p{Nd}{1,2}[Tt" + _SPACE
                          + r"]\p{Nd}{1,2}:\p{Nd}{1,2}:\p{Nd}{1,2})")
WIDE_SENSOR_PATTERN = r'(?i)sensor[\[":' + _SPACE + r"]+(\p{Nd}+)"
WIDE_MEASUREMENT_PATTERN = r'(?i)%s[":' + _SPACE + r"]+(-?\p{Nd}+(?:[.,]\p{Nd}+)?)"


def _ascii_digits(token: Column) -> Column:
    """Every Unicode decimal digit as 0-9."""
    digits = [c for c in map(chr, range(0x80, sys.maxunicode)) if unicodedata.category(c) == "Nd"]
    return F.translate(token, "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits))


def wide_fields(value: Column) -> dict[str, Column]:
    """The four typed fields of a line by the wider shapes; NULL where the first place that
    has the shape holds an impossible value."""
    time = _ascii_digits(extract_token(value, WIDE_TIMESTAMP_PATTERN))
    time = F.regexp_replace(F.translate(time, "/", "-"), "[Tt" + _SPACE + "]", " ")
    sensor = _ascii_digits(extract_token(value, WIDE_SENSOR_PATTERN))
    numbers = {n: number_from_token(F.translate(_ascii_digits(extract_token(value, WIDE_MEASUREMENT_PATTERN % n)), ",", "."))
               for n in ("temperature", "vibration")}
    return {"event_timestamp": timestamp_from_token(time), "sensor_id": sensor_from_token(sensor), **numbers}
