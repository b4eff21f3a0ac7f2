"""The kept exports of the wiring list: which one was in force when, and what changed.

An export is all rows with one ``exported_at``. There are few exports, so their times are
collected (one number each); their rows never are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlogs.functions.calendar import utc_date
from sensorlogs.schemas import EQUIPMENT_LOG_COLUMNS
from sensorlogs.store import stored


def export_times(exports: DataFrame) -> list[int]:
    """Times of all exports, in microseconds since the epoch, ascending."""
    return sorted(r[0] for r in exports.select(F.unix_micros("exported_at")).distinct().collect() if r[0] is not None)


def in_force(at: Column, times: list[int]) -> Column:
    """The latest of ``times`` up to ``at``; the earliest where there is none or ``at`` is null."""
    known = F.lit(times).cast("array<long>")
    before = F.array_max(F.filter(known, lambda t: t <= F.unix_micros(at)))
    return F.timestamp_micros(F.coalesce(before, F.lit(times[0] if times else None).cast("long")))


def enrich_as_of(readings: DataFrame, exports: DataFrame, equipment: DataFrame) -> DataFrame:
    """Enriched rows of ``readings`` with the machines of the export in force at event time.
    Repeated lines, wiring rows and equipment records multiply rows; null never matches."""
    timed = readings.withColumn("exported_at", in_force(F.col("event_timestamp"), export_times(exports)))
    lookup = stored(equipment.select("equipment_id", "code", "group_name")
                    .join(exports.where("sensor_id is not null and exported_at is not null"), "equipment_id"), "wiring-versions")
    joined = lookup.join(timed.select("sensor_id", "exported_at", "event_timestamp", "temperature", "vibration"),
                         ["sensor_id", "exported_at"])
    return joined.select(*EQUIPMENT_LOG_COLUMNS, utc_date(F.col("event_timestamp")).alias("event_date"), "exported_at")


def export_pair(exports: DataFrame, before: dt.datetime | None, after: dt.datetime | None) -> list[Column]:
    """The times of two exports; the earliest and the latest where none is given."""
    times = export_times(exports) or [None]
    return [F.timestamp_micros(F.lit(t).cast("long")) if at is None else F.lit(at)
            for at, t in ((before, times[0]), (after, times[-1]))]


def lookup_changes(before: DataFrame, after: DataFrame, equipment: DataFrame) -> DataFrame:
    """The rows by which the sensor lookup differs between two wiring lists. ``copies`` is how
    many more the later one has; repeated wiring rows and equipment records multiply."""
    sides = [w.where("sensor_id is not null").select("equipment_id", "sensor_id", F.lit(n).cast("long").alias("copies"))
             for w, n in ((before, -1), (after, 1))]
    wired = sides[0].unionAll(sides[1]).groupBy("equipment_id", "sensor_id").agg(F.sum("copies").alias("copies"))
    records = equipment.groupBy("equipment_id", "code", "group_name").agg(F.count(F.lit(1)).alias("records"))
    return wired.where("copies != 0").join(records, "equipment_id").select(
        "equipment_id", "code", "group_name", "sensor_id", (F.col("copies") * F.col("records")).alias("copies"))


def lookup_drift(exports: DataFrame, before: dt.datetime | None = None, after: dt.datetime | None = None) -> DataFrame:
    """Per sensor its machines in two exports (by default the earliest and the latest), and
    whether they differ. A sensor that one of them lacks has changed."""
    moments = export_pair(exports, before, after)
    both = exports.where("sensor_id is not null").where(F.col("exported_at").isin(*moments))
    # Repeats go before the machines of a sensor are gathered, so its list is no longer than needed.
    pairs = both.select("sensor_id", "equipment_id", "exported_at").distinct()
    machines = [F.sort_array(F.collect_set(F.when(F.col("exported_at") == at, F.col("equipment_id")))) for at in moments]
    return (pairs.groupBy("sensor_id").agg(machines[0].alias("equipment_before"), machines[1].alias("equipment_after"))
            .withColumn("changed", F.col("equipment_before") != F.col("equipment_after")))


def wiring_history(exports: DataFrame) -> DataFrame:
    """One row per sensor, machine and unbroken run of exports that wire them: from the first
    of them to the next export after them, or null if they reach the newest."""
    times = F.lit(export_times(exports)).cast("array<long>")
    wired = (exports.where("sensor_id is not null and equipment_id is not null and exported_at is not null")
             .select("sensor_id", "equipment_id", F.array_position(times, F.unix_micros("exported_at")).alias("n")).distinct())
    # Successive numbers less their rank stay the same until one is missing.
    rank = F.row_number().over(Window.partitionBy("sensor_id", "equipment_id").orderBy("n"))
    runs = wired.withColumn("run", F.col("n") - rank).groupBy("sensor_id", "equipment_id", "run")
    at = lambda n: F.timestamp_micros(F.get(times, n))
    return runs.agg(F.min("n").alias("first"), F.max("n").alias("last")).select(
        "sensor_id", "equipment_id", at(F.col("first") - 1).alias("valid_from"), at(F.col("last")).alias("valid_to"))
