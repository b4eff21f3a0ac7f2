"""Every report job against its reference SQL (DuckDB over the same tables), on the
smallest scale and on the odd copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_bag, duck
from sensorlogs.plans import reports
from sensorlogs.plans import reports_sql as S

CASES = {
    "parse_log_lines": S.TYPED_READINGS_OF_LINES,
    "extract_log_tokens": S.TOKENS_OF_LINES,
    "join_equipment_sensors": S.SENSOR_LOOKUP,
    "loaded_readings": S.LOADED_READINGS,
    "daily_group_stats": S.DAILY_GROUP_STATS,
    "equipment_daily_stats": S.EQUIPMENT_DAILY_STATS,
    "failure_events": S.FAILURE_EVENTS,
    "failure_suspects": S.FAILURE_SUSPECTS,
    "failure_counts_by_equipment": S.FAILURE_COUNTS_BY_EQUIPMENT,
    "top_failing_equipment": S.TOP_FAILING_EQUIPMENT,
    "time_between_failures": S.TIME_BETWEEN_FAILURES,
    "failure_episodes": S.FAILURE_EPISODES,
    "failure_rank_in_group": S.FAILURE_RANK_IN_GROUP,
    "failure_completeness": S.FAILURE_COMPLETENESS,
    "co_failing_equipment_pairs": S.CO_FAILING_EQUIPMENT_PAIRS,
    "hourly_reading_counts": S.HOURLY_READING_COUNTS,
    "group_equipment_rollup": S.GROUP_EQUIPMENT_ROLLUP,
    "temperature_histogram": S.TEMPERATURE_HISTOGRAM,
    "temperature_percentiles_by_group": S.TEMPERATURE_PERCENTILES_BY_GROUP,
    "temperature_vibration_correlation": S.TEMPERATURE_VIBRATION_CORRELATION,
    "temperature_zscore_outliers": S.TEMPERATURE_ZSCORE_OUTLIERS,
    "temperature_trend_by_equipment": S.TEMPERATURE_TREND_BY_EQUIPMENT,
    "normalized_group_stats": S.NORMALIZED_GROUP_STATS,
    "null_rates_by_day": S.NULL_RATES_BY_DAY,
    "dedupe_readings": S.DEDUPE_READINGS,
    "late_partition_updates": S.LATE_PARTITION_UPDATES,
    "parse_quality_by_file": S.PARSE_QUALITY_BY_FILE,
    "sensor_latest_reading": S.SENSOR_LATEST_READING,
    "rolling_sensor_temperature": S.ROLLING_SENSOR_TEMPERATURE,
    "sensor_reading_gaps": S.SENSOR_READING_GAPS,
    "vibration_jumps": S.VIBRATION_JUMPS,
    "daily_hottest_sensors": S.DAILY_HOTTEST_SENSORS,
    "top_sensors_by_lines": S.TOP_SENSORS_BY_LINES,
    "heavy_hitter_sensors": S.HEAVY_HITTER_SENSORS,
    "unmapped_sensor_ids": S.UNMAPPED_SENSOR_IDS,
    "silent_sensors": S.SILENT_SENSORS,
    "late_rows_by_file": S.LATE_ROWS_BY_FILE,
    "level_counts_by_day": S.LEVEL_COUNTS_BY_DAY,
    "repeated_log_lines": S.REPEATED_LOG_LINES,
    "duplicate_upload_content": S.DUPLICATE_UPLOAD_CONTENT,
    "orphan_sensor_mappings": S.ORPHAN_SENSOR_MAPPINGS,
    "equipment_without_sensors": S.EQUIPMENT_WITHOUT_SENSORS,
    "multi_mapped_sensors": S.MULTI_MAPPED_SENSORS,
    "conflicting_equipment_records": S.CONFLICTING_EQUIPMENT_RECORDS,
    "dedupe_notifications": S.OBJECT_VERSIONS,
    "daily_upload_volume": S.DAILY_UPLOAD_VOLUME,
    "upload_latency": S.UPLOAD_LATENCY,
    "search_log_lines": S.SEARCH_LOG_LINES,
    "readings_by_equipment_code": S.READINGS_OF_EQUIPMENT_ONE_CODE,
    "failure_hour_profile": S.FAILURE_HOUR_PROFILE,
    "shared_codes": S.SHARED_CODES,
    "sensor_daily_health": S.SENSOR_DAILY_HEALTH,
    "temperature_alerts": S.TEMPERATURE_ALERTS,
    "extract_timestamp": S.TIMESTAMP_TOKENS,
    "extract_sensor_id": S.SENSOR_TOKENS,
    "extract_temperature": S.TEMPERATURE_TOKENS,
    "extract_vibration": S.VIBRATION_TOKENS,
    "cast_timestamp": S.TIMESTAMPS_OF_LINES,
    "cast_temperature": S.TEMPERATURES_OF_LINES,
    "cast_vibration": S.VIBRATIONS_OF_LINES,
    "coerce_sensor_key": S.SENSOR_KEYS_OF_LINES,
    "project_equipment_log": S.EQUIPMENT_LOG_ROWS,
    "join_sensor_logs": S.EQUIPMENT_LOG_ROWS,
    "register_views": S.CLEANED_LOGS_VIEW,
    "equipment_log_as_of": S.EQUIPMENT_LOG_AS_OF,
    "lookup_drift": S.LOOKUP_DRIFT,
    "wiring_history": S.WIRING_HISTORY,
    "failure_survival": S.FAILURE_SURVIVAL,
    "log_line_formats": S.LOG_LINE_FORMATS,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    path, con = folder
    assert_same_bag(getattr(reports, name)(spark, path), con, CASES[name])
