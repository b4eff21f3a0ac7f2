"""Typed and enriched readings computed straight from the tables.

These are the rows the batch load produces (parse, then the two inner joins), built
lazily so that every report reuses one plan shape: a pipelined scan-and-parse stage
feeding the lookup join. Reports that only need parsed lines never touch the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlogs.operators.enrich import enrich, stored_lookup, with_event_date
from sensorlogs.operators.parse import parse_lines
from sensorlogs.sources.tables import Tables


def parsed_lines(tables: Tables) -> DataFrame:
    """One typed reading per log line, keyed by (file_name, line_no)."""
    return parse_lines(tables.log_lines)


def lookup(tables: Tables) -> DataFrame:
    """The sensor lookup, written once so that Spark broadcasts it by its measured size."""
    return stored_lookup(tables.equipment, tables.equipment_sensors)


def enriched_readings(tables: Tables, carry: tuple[str, ...] = ()) -> DataFrame:
    """The enriched rows with event_date; ``carry`` keeps line lineage columns."""
    return with_event_date(enrich(parsed_lines(tables), lookup(tables), carry))


def enriched_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings of every log line in ``tables_dir``."""
    return enriched_readings(Tables(spark, tables_dir))
