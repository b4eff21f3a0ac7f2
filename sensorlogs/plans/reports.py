"""Report jobs: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

``tables_dir`` holds the log service's parquet tables (see ``sources.tables``).
Reports over "loaded readings" use the rows the batch load produces, computed
straight from the tables (parse, then the two inner joins); reports over "parsed
lines" use every log line, wired sensor or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.operators import (arrivals, failures, quality, sampling, search, sensors,
                                  stats, wiring)
from sensorlogs.operators.enrich import sensor_lookup
from sensorlogs.operators.graph import shared_sensor_components as _components
from sensorlogs.operators.parse import extract_tokens, parse_lines
from sensorlogs.operators.parse import recover_missed_fields as _recovered
from sensorlogs.plans.batch import equipment_log
from sensorlogs.plans.readings import enriched_readings, lookup, parsed_lines
from sensorlogs.session import work_dir
from sensorlogs.sources.gzip import gzip_lines, salvaged_lines, undecodable
from sensorlogs.sources.tables import Tables

READING_COLUMNS = ["equipment_id", "code", "group_name", "sensor_id", "event_timestamp",
                   "temperature", "vibration", "event_date"]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- lines -----------------------------------------------------------------------

def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line as a typed reading (event time, sensor, temperature, vibration)."""
    return parse_lines(_t(spark, tables_dir).log_lines)


def extract_log_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text tokens of every log line, before typing."""
    return extract_tokens(_t(spark, tables_dir).log_lines)


def read_gzip_uploads(spark: SparkSession, tables_dir: str, undecodable_path: str | None = None) -> DataFrame:
    """Lines of the compressed uploads that decode completely.

    The names of the others are written as a Parquet table to ``undecodable_path``, by
    default a new folder under the shared work folder."""
    blobs = _t(spark, tables_dir).log_blobs
    undecodable(blobs).write.parquet(undecodable_path or work_dir(spark, "undecodable-uploads"))
    return gzip_lines(blobs)


def salvage_failed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that can still be read from compressed uploads that were cut short or damaged."""
    t = _t(spark, tables_dir)
    return equipment_log(salvaged_lines(t.log_blobs), t.equipment_sensors, t.equipment, carry=("name", "line_no"))


def recover_missed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times, sensors and measurements that a wider grammar wins back from lines that were
    understood only in part."""
    return _recovered(_t(spark, tables_dir).log_lines)


def log_line_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formats of the raw lines and how well each one parses."""
    return quality.log_line_formats(_t(spark, tables_dir).log_lines)


def search_log_lines(spark: SparkSession, tables_dir: str, term: str = "bus reset") -> DataFrame:
    """Raw lines containing ``term``, ignoring letter case."""
    return search.search_lines(_t(spark, tables_dir).log_lines, term)


def level_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per UTC day and severity word (INFO, WARN, ERROR, CRITICAL or none)."""
    return quality.level_counts_by_day(_t(spark, tables_dir).log_lines)


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once in the same file, with first and last position."""
    return quality.repeated_log_lines(_t(spark, tables_dir).log_lines)


def duplicate_upload_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose line sequences are identical to another file's."""
    return quality.duplicate_upload_content(_t(spark, tables_dir).log_lines)


# --- lookups ---------------------------------------------------------------------

def join_equipment_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor lookup: wiring rows joined to their equipment records."""
    t = _t(spark, tables_dir)
    return sensor_lookup(t.equipment, t.equipment_sensors).select(
        "equipment_id", "code", "group_name", "sensor_id")


def orphan_sensor_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiring rows naming equipment that is not registered."""
    t = _t(spark, tables_dir)
    return quality.orphan_sensor_mappings(t.equipment_sensors, t.equipment)


def equipment_without_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered equipment with no wired sensor."""
    t = _t(spark, tables_dir)
    return quality.equipment_without_sensors(t.equipment, t.equipment_sensors)


def multi_mapped_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors wired to more than one piece of equipment."""
    return quality.multi_mapped_sensors(_t(spark, tables_dir).equipment_sensors)


def conflicting_equipment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment ids registered more than once, and whether the copies disagree."""
    return quality.conflicting_equipment_records(_t(spark, tables_dir).equipment)


def shared_sensor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines grouped into clusters linked by shared sensors."""
    return _components(_t(spark, tables_dir).equipment_sensors)


def lookup_drift(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None,
                 after: dt.datetime | None = None) -> DataFrame:
    """Per sensor, its machines in two exports of the wiring list and whether they changed."""
    return wiring.lookup_drift(_t(spark, tables_dir).read("wiring_exports"), before, after)


def wiring_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each sensor was wired to which machine."""
    return wiring.wiring_history(_t(spark, tables_dir).read("wiring_exports"))


def equipment_log_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the machine that its sensor was wired to when it was logged."""
    t = _t(spark, tables_dir)
    return wiring.enrich_as_of(parse_lines(t.log_lines), t.read("wiring_exports"), t.equipment)


# --- loaded readings -------------------------------------------------------------

def loaded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch load's rows with event_date, computed from the tables."""
    return enriched_readings(_t(spark, tables_dir)).select(*READING_COLUMNS)


def daily_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and temperature/vibration levels per group and event day."""
    return stats.daily_group_stats(loaded_readings(spark, tables_dir))


def equipment_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, sensors, failures and peaks per machine and event day."""
    return failures.equipment_daily_stats(loaded_readings(spark, tables_dir))


def failure_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failure (a machine's readings in one second) with its summary."""
    return failures.failure_events(loaded_readings(spark, tables_dir))


def failure_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failure the sensors that were furthest from what they usually show."""
    return failures.failure_suspects(loaded_readings(spark, tables_dir))


def failure_counts_by_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per machine with first and last failure and failure days."""
    return failures.failure_counts_by_equipment(loaded_readings(spark, tables_dir))


def top_failing_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten machines with the most failures."""
    return failures.top_failing_equipment(loaded_readings(spark, tables_dir))


def time_between_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, shortest and longest gap between consecutive failures per machine."""
    return failures.time_between_failures(loaded_readings(spark, tables_dir))


def failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures grouped into episodes separated by more than 30 quiet minutes."""
    return failures.failure_episodes(loaded_readings(spark, tables_dir))


def failure_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per equipment group, how likely a machine is to run a number of days after a failure."""
    return failures.failure_survival(failure_episodes(spark, tables_dir), _t(spark, tables_dir).equipment)


def failure_rank_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of machines by failures within their group."""
    return failures.failure_rank_in_group(loaded_readings(spark, tables_dir))


def failure_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failure, sensors that reported against sensors wired."""
    t = _t(spark, tables_dir)
    return failures.failure_completeness(enriched_readings(t), t.equipment_sensors)


def co_failing_equipment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine pairs of one group failing within a minute of each other."""
    return failures.co_failing_equipment_pairs(loaded_readings(spark, tables_dir))


def hourly_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC clock hour and group."""
    return stats.hourly_reading_counts(loaded_readings(spark, tables_dir))


def group_equipment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean temperature at equipment, group and total level."""
    return stats.group_equipment_rollup(loaded_readings(spark, tables_dir))


def temperature_percentiles_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of temperature per group."""
    return stats.temperature_percentiles_by_group(loaded_readings(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 95th percentile of temperature per group."""
    return stats.approx_temperature_quantiles(loaded_readings(spark, tables_dir))


def temperature_vibration_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of temperature and vibration per group."""
    return stats.temperature_vibration_correlation(loaded_readings(spark, tables_dir))


def temperature_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their group's mean."""
    return stats.temperature_zscore_outliers(loaded_readings(spark, tables_dir))


def temperature_trend_by_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares temperature slope per day for each machine."""
    return stats.temperature_trend_by_equipment(loaded_readings(spark, tables_dir))


def normalized_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group stats after merging names that differ in case or surrounding blanks."""
    return stats.normalized_group_stats(loaded_readings(spark, tables_dir))


def null_rates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows per event day and how many lack temperature or vibration."""
    return stats.null_rates_by_day(loaded_readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loaded rows with the number of copies of each."""
    return quality.dedupe_readings(loaded_readings(spark, tables_dir))


def sample_readings_by_group(spark: SparkSession, tables_dir: str, seed: int = 42,
                             fraction: float = 0.01) -> DataFrame:
    """A seeded 1% sample of each equipment group's loaded rows, exact sizes."""
    rows = enriched_readings(_t(spark, tables_dir), carry=("file_name", "line_no"))
    identity = ["file_name", "line_no", "equipment_id", "code", "group_name", "sensor_id"]
    return sampling.stratified_sample(rows, "group_name", fraction, seed, identity).select(*READING_COLUMNS)


def readings_by_equipment_code(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """Loaded rows of one machine by code, ignoring case. Without a code, the code of
    equipment 1 is used."""
    t = _t(spark, tables_dir)
    if code is None:
        codes = (t.equipment.where(F.col("equipment_id") == 1)
                 .select(F.trim(F.col("code")).alias("_code")).orderBy("_code").limit(1))
    else:
        codes = search.code_parameter(spark, code)
    return search.readings_by_code(enriched_readings(t), codes).select(*READING_COLUMNS)


def late_partition_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, rows that arrived in files uploaded on a later day."""
    t = _t(spark, tables_dir)
    return quality.late_partition_updates(enriched_readings(t, carry=("file_name",)), t.file_arrivals)


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, lines lost to missing or unknown sensors and NULL fields, and rows loaded."""
    t = _t(spark, tables_dir)
    return quality.parse_quality_by_file(parsed_lines(t), lookup(t))


# --- parsed lines ----------------------------------------------------------------

def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's most recent reading."""
    return sensors.sensor_latest_reading(parsed_lines(_t(spark, tables_dir)))


def rolling_sensor_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each temperature reading with its sensor's mean over the preceding hour."""
    return sensors.rolling_sensor_temperature(parsed_lines(_t(spark, tables_dir)))


def sensor_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than seven days without readings from a sensor."""
    return sensors.sensor_reading_gaps(parsed_lines(_t(spark, tables_dir)))


def vibration_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose vibration jumps by more than 15 from the sensor's previous one."""
    return sensors.vibration_jumps(parsed_lines(_t(spark, tables_dir)))


def daily_hottest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's three sensors with the highest peak temperature."""
    return sensors.daily_hottest_sensors(parsed_lines(_t(spark, tables_dir)))


def top_sensors_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors writing the most lines, with their share."""
    return sensors.top_sensors_by_lines(parsed_lines(_t(spark, tables_dir)))


def heavy_hitter_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors writing at least 1% of all sensor-attributed lines."""
    return sensors.heavy_hitter_sensors(parsed_lines(_t(spark, tables_dir)))


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per 10-degree temperature bin."""
    return stats.temperature_histogram(parsed_lines(_t(spark, tables_dir)))


def approx_distinct_sensors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sensors reporting per UTC day."""
    return stats.approx_distinct_sensors_by_day(parsed_lines(_t(spark, tables_dir)))


def unmapped_sensor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged sensor ids missing from the wiring list, with usage."""
    t = _t(spark, tables_dir)
    return sensors.unmapped_sensor_ids(parsed_lines(t), t.equipment_sensors)


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wired sensors that never appear in a log line."""
    t = _t(spark, tables_dir)
    return sensors.silent_sensors(parsed_lines(t), t.equipment_sensors)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, readings older than a day at upload time."""
    t = _t(spark, tables_dir)
    return quality.late_rows_by_file(parsed_lines(t), t.file_arrivals)


# --- uploads ---------------------------------------------------------------------

def dedupe_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per uploaded object version from at-least-once notifications."""
    return arrivals.dedupe_notifications(_t(spark, tables_dir).file_arrivals)


def daily_upload_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, bytes, gzip and empty uploads per day."""
    return arrivals.daily_upload_volume(_t(spark, tables_dir).file_arrivals)


def upload_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plain upload version, notification delay and lag behind its newest reading."""
    t = _t(spark, tables_dir)
    return arrivals.upload_latency(t.file_arrivals, parsed_lines(t))


def failure_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per group and UTC hour of day, with each hour's share."""
    return failures.failure_hour_profile(loaded_readings(spark, tables_dir))


def shared_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment codes registered under more than one equipment id."""
    return quality.shared_codes(_t(spark, tables_dir).equipment)


# --- single fields of the line grammar -----------------------------------------------------

def _field(spark: SparkSession, tables_dir: str, column) -> DataFrame:
    return _t(spark, tables_dir).log_lines.select("file_name", "line_no", column)


def extract_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw time token of every line ('' where the shape does not occur)."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir, G.extract_token(F.col("value"), G.TIMESTAMP_PATTERN).alias("ts_token"))


def extract_sensor_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digits of the first ``sensor[...]`` of every line, leading zeros kept."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir, G.extract_token(F.col("value"), G.SENSOR_PATTERN).alias("sensor_token"))


def extract_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw temperature token of every line."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir,
                  G.extract_token(F.col("value"), G.TEMPERATURE_PATTERN).alias("temperature_token"))


def extract_vibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw vibration token of every line."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir,
                  G.extract_token(F.col("value"), G.VIBRATION_PATTERN).alias("vibration_token"))


def cast_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time token of every line as a UTC instant; NULL when absent or invalid."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir, G.timestamp_field(F.col("value")).alias("event_timestamp"))


def cast_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature token of every line as a double; NULL when absent or not a number."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir, G.temperature_field(F.col("value")).alias("temperature"))


def cast_vibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vibration token of every line as a double; NULL when absent or not a number."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir, G.vibration_field(F.col("value")).alias("vibration"))


def coerce_sensor_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor token of every line as the 64-bit join key ('007' is 7; overflow NULL)."""
    from sensorlogs.functions import grammar as G
    return _field(spark, tables_dir, G.sensor_field(F.col("value")).alias("sensor_id"))


# --- the enrichment, step by step ----------------------------------------------------------

def join_sensor_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed reading joined to the sensor lookup (lines without a wired sensor
    vanish; repeated lookup records multiply rows)."""
    from sensorlogs.operators.enrich import enrich
    t = _t(spark, tables_dir)
    return enrich(parsed_lines(t), lookup(t))


def project_equipment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output projection: every equipment column once, the wiring list's
    sensor_id, and the reading's time and measurements."""
    return join_sensor_logs(spark, tables_dir).select(
        "equipment_id", "code", "group_name", "sensor_id", "event_timestamp", "temperature", "vibration")


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers cleaned_logs, equipment_sensors and equipment (twice, to show that
    registering again replaces) and returns cleaned_logs read through its view."""
    from sensorlogs.plans.sql import register_views as _register
    t = _t(spark, tables_dir)
    for _ in range(2):
        _register(parse_lines(t.log_lines), t.equipment_sensors, t.equipment)
    return spark.table("cleaned_logs")


def sensor_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: lines, lines without temperature or vibration, peak temperature."""
    return sensors.sensor_daily_health(parsed_lines(_t(spark, tables_dir)))


def temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over the whole history: readings above 120 degrees, at most one per 15
    minutes per machine and sensor (the batch form of the streaming alerts)."""
    from sensorlogs.operators.alerts import temperature_alerts as _alerts
    return _alerts(loaded_readings(spark, tables_dir), 120.0, 15 * 60)
