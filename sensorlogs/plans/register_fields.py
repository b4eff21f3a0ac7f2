"""Loads that take over every field of the asset register.

The register's export gains fields over time. A load carries all fields that it finds into the
enriched table. Fields that the table doesn't have yet are added to it first: earlier rows then
read as null there, and none of their files is rewritten. Fields that the register no longer
has stay in the table, and new rows are null in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.operators.enrich import sensor_lookup, with_event_date
from sensorlogs.operators.parse import parse_lines
from sensorlogs.plans.batch import OUTPUT_COLUMNS
from sensorlogs.plans.sinks import append_table
from sensorlogs.store import stored


def register_fields(equipment: DataFrame) -> list[str]:
    """The register's fields beyond those that every enriched row has. One that is named like a
    reading's column, in any case, is an error: the table couldn't hold both."""
    own = {"equipment_id", "code", "group_name"}
    extra = [c for c in equipment.columns if c not in own]
    if clash := [c for c in extra if c.lower() in OUTPUT_COLUMNS]:
        raise ValueError(f"register fields named like columns of a reading: {', '.join(clash)}")
    return extra


def load_with_register_fields(lines: DataFrame, wiring: DataFrame, equipment: DataFrame, table: str) -> None:
    """Appends the enriched rows of ``lines``, with all fields of the register, to the catalog
    table ``table``, which is created on first use and partitioned by event_date.

    A field keeps the type with which it first came. A later value that doesn't fit it stops
    the load before anything is written to the table's rows."""
    spark = lines.sparkSession
    extra = register_fields(equipment)
    lookup = stored(sensor_lookup(equipment, wiring), "sensor-lookup")
    rows = with_event_date(lookup.join(parse_lines(lines, keep=()), "sensor_id"))
    rows = rows.select(*OUTPUT_COLUMNS, *[F.col(f"`{c}`") for c in extra])
    if spark.catalog.tableExists(table):
        _add_columns(spark, table, rows, extra)
        types = {f.name.lower(): f for f in spark.table(table).schema.fields}
        have = {c.lower(): c for c in rows.columns}
        rows = rows.select(*[(F.col(f"`{have[k]}`") if k in have else F.lit(None)).cast(f.dataType).alias(f.name)
                             for k, f in types.items()])
    append_table(rows, table, ["event_date"])


def _add_columns(spark: SparkSession, table: str, rows: DataFrame, fields: list[str]) -> None:
    known = {c.lower() for c in spark.table(table).columns}
    if new := [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in fields if c.lower() not in known]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
