"""The batch load: parse a load of raw log lines, enrich each reading with its
sensor's equipment, and append the rows to a table partitioned by event day.

``process_logs`` is the job a scheduler runs for each load: all locations are
arguments, the plan is one lazy DataFrame ending in one append, and the lookups are
read fresh on every run (their state at load time). ``python -m sensorlogs.plans.batch``
runs it from the command line with the same positional arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorlogs.operators.enrich import enrich, stored_lookup, with_event_date
from sensorlogs.operators.parse import parse_lines
from sensorlogs.plans.sinks import append_partitioned, append_table, append_through_connector, read_equipment_logs
from sensorlogs.schemas import EQUIPMENT_LOG_COLUMNS
from sensorlogs.session import ship_package, work_dir
from sensorlogs.sources.logs import read_log_files, write_log_files
from sensorlogs.sources.lookups import (read_equipment, read_sensor_map, write_equipment_json,
                                        write_sensor_map_csv)
from sensorlogs.sources.tables import Tables

OUTPUT_COLUMNS = [*EQUIPMENT_LOG_COLUMNS, "event_date"]


def equipment_log(lines: DataFrame, wiring: DataFrame, equipment: DataFrame,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Enriched rows of ``lines`` (``value`` plus any ``carry`` columns) with event_date."""
    return equipment_log_of_readings(parse_lines(lines, keep=carry), wiring, equipment, carry)


def equipment_log_of_readings(readings: DataFrame, wiring: DataFrame, equipment: DataFrame,
                              carry: tuple[str, ...] = ()) -> DataFrame:
    """The same for lines that are parsed already."""
    lookup = stored_lookup(equipment, wiring)
    return with_event_date(enrich(readings, lookup, carry)).select(*OUTPUT_COLUMNS, *carry)


def process_logs(spark: SparkSession, input_uri: str | list[str], equipment_sensors_uri: str,
                 equipment_uri: str, target: str, fmt: str | None = None,
                 options: dict[str, str] | None = None, equipment_schema: str | None = None) -> None:
    """Loads the log files at ``input_uri`` into ``target`` (a path or table name),
    partitioned by event_date. Loading the same files again appends the same rows
    again. With ``fmt`` the rows go to table ``target`` through that connector, which gets
    ``options`` and partitions the table itself, so ``event_date`` is left out.
    ``equipment_schema`` (e.g. ``sources.lookups.EQUIPMENT_DDL``) skips the schema
    inference pass over a large asset register."""
    rows = equipment_log(read_log_files(spark, input_uri),
                         read_sensor_map(spark, equipment_sensors_uri),
                         read_equipment(spark, equipment_uri, equipment_schema))
    if fmt is None:
        append_partitioned(rows, target, ["event_date"])
    else:
        append_through_connector(rows.drop("event_date"), fmt, target, options)


def export_inputs(tables: Tables, root: str) -> dict[str, str]:
    """Writes the tables in their raw formats under ``root``: log files (inbox), the
    wiring CSV and the register JSON. Returns their locations."""
    paths = {"logs": f"{root}/inbox", "equipment_sensors": f"{root}/lookups/equipment_sensors",
             "equipment": f"{root}/lookups/equipment"}
    write_log_files(tables.log_lines, paths["logs"])
    write_sensor_map_csv(tables.equipment_sensors, paths["equipment_sensors"])
    write_equipment_json(tables.equipment, paths["equipment"])
    return paths


def process_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the tables to raw files, runs the batch load into a fresh
    ``equipment_logs`` table and returns that table's rows."""
    root = work_dir(spark, "process_logs")
    paths = export_inputs(Tables(spark, tables_dir), root)
    target = f"{root}/equipment_logs"
    process_logs(spark, paths["logs"], paths["equipment_sensors"], paths["equipment"], target)
    return read_equipment_logs(spark, target).select(*OUTPUT_COLUMNS)


def scan_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every log file as text and reads the folder back as lines."""
    root = work_dir(spark, "scan_log_text")
    write_log_files(Tables(spark, tables_dir).log_lines, root)
    return read_log_files(spark, root)


def scan_sensor_map_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the wiring list as CRLF ';'-CSV and reads it back by header name."""
    root = work_dir(spark, "scan_sensor_map_csv")
    write_sensor_map_csv(Tables(spark, tables_dir).equipment_sensors, root)
    return read_sensor_map(spark, root)


def scan_equipment_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the register as a multi-line JSON array and reads it back."""
    root = work_dir(spark, "scan_equipment_json")
    write_equipment_json(Tables(spark, tables_dir).equipment, root)
    return read_equipment(spark, root)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: load one batch of log files into a table."""
    p = argparse.ArgumentParser(description="Load raw sensor log files into equipment_logs.")
    p.add_argument("input_uri")
    p.add_argument("equipment_sensors_uri")
    p.add_argument("equipment_uri")
    p.add_argument("target", help="output path or table name")
    p.add_argument("--format", default=None, help="connector format for the output table")
    p.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                   help="connector option, for example a staging location")
    p.add_argument("--equipment-schema", default=None,
                   help="DDL of the asset register, to skip schema inference")
    a = p.parse_args(argv)
    from sensorlogs.session import build_session
    spark = build_session("process-logs")
    opts = dict(o.split("=", 1) for o in a.option)
    process_logs(spark, a.input_uri, a.equipment_sensors_uri, a.equipment_uri, a.target,
                 a.format, opts, a.equipment_schema)


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the loaded rows twice to a fresh day-partitioned location and reads it
    back: an append never deduplicates, so every row is there twice."""
    from sensorlogs.plans.readings import enriched_readings
    target = f"{work_dir(spark, 'sink_append')}/equipment_logs"
    rows = enriched_readings(Tables(spark, tables_dir)).select(*OUTPUT_COLUMNS)
    for _ in range(2):
        append_partitioned(rows, target, ["event_date"])
    return read_equipment_logs(spark, target).select(*OUTPUT_COLUMNS)


def sink_warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the loaded rows to a named catalog table ``<database>.equipment_logs``
    (created on first use, partitioned by event_date) and reads the table back."""
    from sensorlogs.plans.readings import enriched_readings
    root = work_dir(spark, "sink_warehouse_table")
    database = "sensorlogs_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    name = f"{database}.equipment_logs"
    append_table(enriched_readings(Tables(spark, tables_dir)).select(*OUTPUT_COLUMNS), name, ["event_date"])
    return spark.table(name).select(*OUTPUT_COLUMNS)


def load_warehouse_connector(spark: SparkSession, tables_dir: str, fmt: str = "folder_warehouse", table: str = "raw_logs.equipment_logs",
                             options: dict[str, str] | None = None) -> DataFrame:
    """Loads the enriched rows into a new warehouse table through its connector and returns
    the table's rows. By default the warehouse is a folder (``sources.folder_warehouse``)."""
    from sensorlogs.plans.readings import enriched_readings
    from sensorlogs.sources.folder_warehouse import FolderWarehouse
    if fmt == FolderWarehouse.name():
        spark.dataSource.register(FolderWarehouse)
        options = {"stagingLocation": work_dir(spark, "warehouse"), **(options or {})}
    ship_package(spark)
    append_through_connector(enriched_readings(Tables(spark, tables_dir)).select(*EQUIPMENT_LOG_COLUMNS), fmt, table, options)
    return spark.read.format(fmt).options(**(options or {})).load(table)


if __name__ == "__main__":
    main()
