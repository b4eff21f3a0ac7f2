"""Corrections of an enriched table whose wiring list or loads turned out to be wrong.

Both jobs set the affected days to their right rows instead of adding or removing single
copies, so running them again changes nothing. Days without differences keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.operators.enrich import enrich, sensor_lookup, with_event_date
from sensorlogs.operators.parse import parse_lines
from sensorlogs.operators.wiring import export_pair, lookup_changes
from sensorlogs.plans.batch import OUTPUT_COLUMNS, equipment_log
from sensorlogs.plans.maintenance import event_days, on_days, replace_partitions
from sensorlogs.plans.sinks import read_equipment_logs, write_by_day
from sensorlogs.session import work_dir
from sensorlogs.sources.tables import Tables
from sensorlogs.store import stored


def rewire(spark: SparkSession, table: str, lines: DataFrame, before: DataFrame, after: DataFrame,
           equipment: DataFrame) -> DataFrame:
    """Brings ``table``, loaded from ``lines`` with the wiring list ``before``, to the list ``after``.

    Returns the patch for copies of the table elsewhere: each distinct row that the two versions
    hold in different numbers, with ``copies`` to add or, if negative, to withdraw. Only lines
    of sensors whose lookup rows changed are joined."""
    changes = stored(lookup_changes(before, after, equipment), "lookup-changes")
    sensors = changes.select("sensor_id").distinct()
    readings = stored(parse_lines(lines, keep=()).join(sensors, "sensor_id", "left_semi"), "rewired-readings")
    patch = stored(with_event_date(changes.join(readings, "sensor_id")).groupBy(*OUTPUT_COLUMNS)
                   .agg(F.sum("copies").alias("copies")), "rewiring-patch")
    if days := event_days(patch):
        new = with_event_date(enrich(readings, sensor_lookup(equipment, after))).select(*OUTPUT_COLUMNS)
        kept = read_equipment_logs(spark, table).select(*OUTPUT_COLUMNS).join(sensors, "sensor_id", "left_anti")
        rows = kept.select(*OUTPUT_COLUMNS).unionAll(new).where(on_days(days))
        replace_partitions(spark, table, stored(rows, "rewired-days"), days)
    return patch


def repair_loads(spark: SparkSession, table: str, expected: DataFrame) -> DataFrame:
    """Makes ``table`` hold exactly the ``expected`` rows, whatever loads ran twice or never.

    Returns per event date the rows before the repair, those expected, and how many copies were
    too many (``surplus_rows``) and too few (``missing_rows``). Checksums find the days that
    differ; only their rows are shuffled and compared."""
    path = f"{work_dir(spark, 'expected-readings')}/equipment_logs"
    write_by_day(expected.select(*OUTPUT_COLUMNS), path)
    expected = read_equipment_logs(spark, path)
    both = (read_equipment_logs(spark, table).select(*OUTPUT_COLUMNS, F.lit(-1).alias("side"))
            .unionAll(expected.select(*OUTPUT_COLUMNS, F.lit(1).alias("side"))))

    # A hash passes over nulls, so it also gets the places where they stand.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in OUTPUT_COLUMNS])
    checksums = [F.sum(F.xxhash64(F.lit(seed), nulls, *OUTPUT_COLUMNS).cast("decimal(20,0)") * F.col("side")) for seed in (1, 2)]
    days = stored(both.groupBy("event_date").agg(
        F.count_if(F.col("side") < 0).alias("stored_rows"), F.count_if(F.col("side") > 0).alias("expected_rows"),
        F.array(*checksums).alias("checksums")), "day-checksums")
    unlike = event_days(days.where("stored_rows != expected_rows or exists(checksums, c -> c != 0)"))

    lacking = both.where(on_days(unlike)).groupBy(*OUTPUT_COLUMNS).agg(F.sum("side").alias("lacking"))
    differences = lacking.groupBy(F.col("event_date").alias("day")).agg(
        F.sum(F.greatest(-F.col("lacking"), F.lit(0))).alias("surplus_rows"),
        F.sum(F.greatest("lacking", F.lit(0))).alias("missing_rows"))
    report = stored(days.join(differences, F.expr("event_date <=> day"), "left").select(
        "event_date", "stored_rows", "expected_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("surplus_rows", "missing_rows")]), "repair-report")

    if wrong := event_days(report.where("surplus_rows + missing_rows > 0")):
        replace_partitions(spark, table, expected.where(on_days(wrong)), wrong)
    return report


def patch_rewired_readings(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None,
                           after: dt.datetime | None = None) -> DataFrame:
    """Loads all lines with one export of the wiring list (the earliest unless given), brings the
    table to another (the latest) and returns the patch."""
    t = Tables(spark, tables_dir)
    exports = t.read("wiring_exports")
    old, new = [exports.where(F.col("exported_at") == at) for at in export_pair(exports, before, after)]
    table = f"{work_dir(spark, 'patch_rewired_readings')}/equipment_logs"
    write_by_day(equipment_log(t.log_lines, old, t.equipment), table)
    return rewire(spark, table, t.log_lines, old, new, t.equipment)
