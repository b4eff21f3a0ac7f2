"""Enrichment: the sensor lookup and its join to the readings.

Both joins are inner equi-joins; NULL keys never match, repeated lookup records
multiply rows and repeated lines stay repeated (bag semantics).

Join strategy is left to Catalyst and adaptive execution. Lookups are small next to
the logs, so the planner broadcasts them when their measured size is under the
broadcast threshold; when a lookup outgrows it the join falls back to a sort-merge
join, and adaptive skew handling splits the partitions of chattering sensors. No
broadcast is forced, so nothing unbounded is ever shipped to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.functions.calendar import utc_date
from sensorlogs.schemas import EQUIPMENT_LOG_COLUMNS
from sensorlogs.store import stored


def sensor_lookup(equipment: DataFrame, wiring: DataFrame) -> DataFrame:
    """Each wiring row joined to its equipment records.

    Columns: every equipment column (extra fields of the register are carried), then
    the wiring list's sensor_id. Wiring rows with a NULL sensor are kept.
    """
    wiring = wiring.select(F.col("equipment_id").cast("bigint").alias("equipment_id"),
                           F.col("sensor_id").cast("bigint").alias("sensor_id"))
    eq_cols = [c for c in equipment.columns]
    return equipment.join(wiring, "equipment_id", "inner").select(*eq_cols, "sensor_id")


def stored_lookup(equipment: DataFrame, wiring: DataFrame) -> DataFrame:
    """The lookup columns of the enriched rows, written once so that Spark knows their
    size and broadcasts them only below its threshold."""
    lookup = sensor_lookup(equipment, wiring)
    return stored(lookup.select(*[c for c in EQUIPMENT_LOG_COLUMNS if c in lookup.columns]), "sensor-lookup")


def enrich(readings: DataFrame, lookup: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Readings joined to the lookup on sensor_id (lines with no wired sensor vanish).

    Output: the enriched columns in table order, plus any ``carry`` columns of the
    readings (for example file_name and line_no for lineage).
    """
    reading_cols = [c for c in ("event_timestamp", "temperature", "vibration") if c in readings.columns]
    keep = ["sensor_id", *reading_cols, *carry]
    joined = lookup.join(readings.select(*keep), "sensor_id", "inner")
    return joined.select(*[c for c in EQUIPMENT_LOG_COLUMNS if c in joined.columns], *carry)


def with_event_date(df: DataFrame) -> DataFrame:
    """Adds event_date, the UTC calendar date of event_timestamp (NULL stays NULL)."""
    return df.withColumn("event_date", utc_date(F.col("event_timestamp")))
