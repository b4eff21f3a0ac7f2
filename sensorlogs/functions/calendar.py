"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants; these helpers go through epoch seconds so that a job gives
the same days and hours whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC; NULL for NULL."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC clock hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (timestamps here carry whole seconds)."""
    return F.unix_seconds(ts)


def epoch_seconds_exact(ts: Column) -> Column:
    """Fractional seconds since the epoch, keeping microseconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
