"""Data-quality operators: dropped lines, per-file parse quality, lookup integrity and
repeated content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.functions import grammar
from sensorlogs.functions.calendar import utc_date
from sensorlogs.operators.spread import SPREAD, spread_by


def sensor_fanout(lookup: DataFrame) -> DataFrame:
    """Rows of the enriched output one reading of each sensor produces (one row per
    sensor), used to count loaded rows without materialising the join."""
    return (lookup.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_fanout")))


def quarantine_dropped_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every raw line that yields no enriched row, with the reason:
    'no_sensor' (the id does not parse) or 'unknown_sensor' (no wired, registered
    sensor has that id)."""
    sensor = grammar.sensor_field(F.col("value"))
    parsed = lines.select("file_name", "line_no", "value", sensor.alias("_sensor"))
    # One row per known sensor, so the left join neither multiplies nor drops lines.
    known = (lookup.where(F.col("sensor_id").isNotNull())
             .select(F.col("sensor_id").alias("_sensor"), F.lit(True).alias("_known")).distinct())
    reason = (F.when(F.col("_sensor").isNull(), F.lit("no_sensor"))
              .when(F.col("_known").isNull(), F.lit("unknown_sensor")))
    return (parsed.join(known, "_sensor", "left")
            .select("file_name", "line_no", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def parse_quality_by_file(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per file: lines, lines without sensor / unknown sensor / NULL fields, and the
    number of enriched rows its lines produce (fan-out included)."""
    # Counted per file and sensor first: a chattering sensor joins as one row per file.
    counted = parsed.groupBy("file_name", "sensor_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        *(F.count_if(F.col(c).isNull()).alias(f"_no_{c}") for c in ("event_timestamp", "temperature", "vibration")))
    lines = F.col("_lines")
    unknown = F.col("sensor_id").isNotNull() & F.col("_fanout").isNull()
    return (counted.join(sensor_fanout(lookup), "sensor_id", "left").groupBy("file_name")
            .agg(F.sum(lines).alias("lines"),
                 F.sum(F.when(F.col("sensor_id").isNull(), lines).otherwise(0)).alias("no_sensor"),
                 F.sum(F.when(unknown, lines).otherwise(0)).alias("unknown_sensor"),
                 F.sum("_no_event_timestamp").alias("null_time"),
                 F.sum("_no_temperature").alias("null_temperature"),
                 F.sum("_no_vibration").alias("null_vibration"),
                 F.coalesce(F.sum(lines * F.col("_fanout")), F.lit(0)).cast("bigint").alias("loaded_rows")))


def orphan_sensor_mappings(wiring: DataFrame, equipment: DataFrame) -> DataFrame:
    """Distinct wiring pairs whose machine is not registered, with their row counts."""
    registered = equipment.select("equipment_id")
    return (wiring.join(registered, "equipment_id", "left_anti")
            .groupBy("equipment_id", "sensor_id").agg(F.count(F.lit(1)).alias("wiring_rows")))


def equipment_without_sensors(equipment: DataFrame, wiring: DataFrame) -> DataFrame:
    """Registered machines with no non-NULL sensor wired, with their record counts."""
    wired = wiring.where(F.col("sensor_id").isNotNull()).select("equipment_id")
    return (equipment.join(wired, "equipment_id", "left_anti")
            .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("records")))


def multi_mapped_sensors(wiring: DataFrame) -> DataFrame:
    """Sensors wired to two or more machines. Pairs are pre-counted, so the id list
    is built from distinct (sensor, machine) pairs only."""
    pairs = (wiring.where(F.col("sensor_id").isNotNull())
             .groupBy("sensor_id", "equipment_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (pairs.groupBy("sensor_id")
            .agg(F.sort_array(F.collect_list("equipment_id")).alias("equipment_ids"),
                 F.sum("_rows").cast("bigint").alias("wiring_rows"),
                 F.count(F.lit(1)).alias("_machines"))
            .where(F.col("_machines") >= 2).drop("_machines"))


def _distinct_with_null(col: str):
    return F.countDistinct(col) + F.max(F.col(col).isNull().cast("int"))


def conflicting_equipment_records(equipment: DataFrame) -> DataFrame:
    """Ids registered more than once; codes/groups count distinct values exactly,
    NULL counting as one value."""
    return (equipment.groupBy("equipment_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 _distinct_with_null("code").cast("bigint").alias("codes"),
                 _distinct_with_null("group_name").cast("bigint").alias("groups"))
            .where(F.col("records") >= 2)
            .withColumn("conflicting", (F.col("codes") > 1) | (F.col("groups") > 1)))


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """(file, line text) pairs occurring twice or more, with first and last position."""
    return (lines.groupBy("file_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"))
            .where(F.col("occurrences") >= 2))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Order-sensitive 128-bit content fingerprint of each file plus its line count.

    Each line hashes with its position under two independent hash functions and the
    per-file sums are combined, so the fingerprint is a plain aggregate: no file is
    ever gathered into one place.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value"))
    h2 = F.xxhash64(F.lit("fingerprint-2"), F.col("value"), F.col("line_no"))
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
                 F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
                 F.max("line_no").alias("_last"),
                 F.min("line_no").alias("_first")))


def duplicate_upload_content(lines: DataFrame) -> DataFrame:
    """Files whose line sequences are identical to at least one other file's.

    Candidates share a fingerprint; each candidate is then verified line by line
    against its group's first file, so a hash collision can never report a false twin.
    """
    fp = file_fingerprints(lines)
    sig = ["lines", "_h1", "_h2", "_first", "_last"]
    groups = (fp.groupBy(*sig).agg(F.count(F.lit(1)).alias("_members"),
                                   F.min("file_name").alias("group_first"))
              .where(F.col("_members") >= 2))
    cand = fp.join(groups, sig, "inner").select("file_name", "lines", "group_first", *sig)
    # Line-by-line check of each candidate against the first file of its group.
    mine = lines.join(cand.select("file_name", "group_first"), "file_name", "inner")
    first = lines.select(F.col("file_name").alias("group_first"), "line_no",
                         F.col("value").alias("_first_value"))
    matched = (mine.join(first, ["group_first", "line_no"], "inner")
               .where(F.col("value") == F.col("_first_value"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("_matched")))
    verified = cand.join(matched, "file_name", "inner").where(F.col("_matched") == F.col("lines"))
    twins = verified.groupBy("group_first").agg(F.count(F.lit(1)).alias("_size"))
    out = verified.join(twins, "group_first").where(F.col("_size") >= 2)
    return out.select("file_name", "lines", (F.col("_size") - 1).cast("bigint").alias("twins"),
                      "group_first")


def late_rows_by_file(parsed: DataFrame, arrivals: DataFrame,
                      late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Per uploaded file: upload time, timed lines, lines older than a day at upload, oldest event."""
    uploads = arrivals.groupBy(F.col("name").alias("file_name")).agg(
        F.min("time_created").alias("uploaded"))
    # Counted per file and second first, so the largest file joins as few rows.
    counted = parsed.groupBy("file_name", "event_timestamp").agg(F.count(F.lit(1)).alias("_lines"))
    joined = counted.join(uploads, "file_name", "inner")
    late = (F.unix_micros("event_timestamp") < F.unix_micros("uploaded") - late_after_seconds * 1_000_000)
    return (joined.groupBy("file_name", "uploaded")
            .agg(F.sum(F.when(F.col("event_timestamp").isNotNull(), F.col("_lines")).otherwise(0)).alias("timed_lines"),
                 F.sum(F.when(late, F.col("_lines")).otherwise(0)).alias("late_lines"),
                 F.min("event_timestamp").alias("oldest_event")))


def late_partition_updates(readings_with_file: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per event day: enriched rows, and rows from files uploaded on a later day."""
    uploads = arrivals.groupBy(F.col("name").alias("file_name")).agg(
        utc_date(F.min("time_created")).alias("_upload_day"))
    counted = (readings_with_file.where(F.col("event_date").isNotNull())
               .groupBy("file_name", "event_date").agg(F.count(F.lit(1)).alias("_rows")))
    late = F.col("_upload_day") > F.col("event_date")
    return (counted.join(uploads, "file_name", "inner").groupBy("event_date")
            .agg(F.sum("_rows").alias("rows"),
                 F.sum(F.when(late, F.col("_rows")).otherwise(0)).alias("late_rows")))


def level_counts_by_day(lines: DataFrame) -> DataFrame:
    """Lines per UTC event day and severity word (NULL when a line has none)."""
    day = utc_date(grammar.timestamp_field(F.col("value")))
    return (lines.groupBy(day.alias("day"), grammar.level_field(F.col("value")).alias("level"))
            .agg(F.count(F.lit(1)).alias("lines")))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Distinct enriched rows (NULLs equal) with their number of copies."""
    cols = ["equipment_id", "code", "group_name", "sensor_id", "event_timestamp",
            "temperature", "vibration"]
    return (spread_by(readings.select(*cols), cols).groupBy(SPREAD, *cols).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("event_date", utc_date(F.col("event_timestamp")))
            .select(*cols, "event_date", "copies"))


def shared_codes(equipment: DataFrame) -> DataFrame:
    """Codes (compared ignoring case) registered under more than one equipment_id, so a
    lookup of readings by code would mix machines."""
    key = F.upper(F.col("code"))
    per = equipment.groupBy(key.alias("code_key"), "equipment_id").agg(
        F.count(F.lit(1)).alias("_records"), F.collect_set("code").alias("_spellings"))
    return (per.groupBy("code_key")
            .agg(F.sort_array(F.collect_list("equipment_id")).alias("equipment_ids"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_spellings")))).cast("bigint").alias("spellings"),
                 F.sum("_records").cast("bigint").alias("records"),
                 F.count(F.lit(1)).alias("_machines"))
            .where(F.col("_machines") >= 2).drop("_machines"))


#: A run of letters and digits with at least one digit, taken as a whole.
_NUMBERED = r"(?<![\p{L}\p{Nd}])\p{L}*+\p{Nd}[\p{L}\p{Nd}]*+"


def log_line_formats(lines: DataFrame) -> DataFrame:
    """Lines per format, where a format is the line with ``#`` for each word or number that has
    a digit, and how many of them lack which field after parsing. The example is the format's
    first line by file name and position."""
    missing = {"no_sensor": grammar.sensor_field, "null_time": grammar.timestamp_field,
               "null_temperature": grammar.temperature_field, "null_vibration": grammar.vibration_field}
    value = F.col("value")
    return (lines.withColumn("format", F.regexp_replace(value, _NUMBERED, "#")).groupBy("format")
            .agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(field(value).isNull()).alias(c) for c, field in missing.items()],
                 F.min_by("value", F.struct("file_name", "line_no")).alias("example")))
