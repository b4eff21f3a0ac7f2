"""Writing enriched readings: appends, day partitions, group folders, partition
backfills and idempotent per-file replacement.

Targets are either a filesystem path or a catalog table name. Before a partitioned
write the rows are rebalanced on the partition columns (an adaptive, skew-splitting
shuffle), so each task writes few partitions and no task writes a hot day alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlogs.schemas import EQUIPMENT_LOGS
from sensorlogs.sources.files import path_exists


def is_path(target: str) -> bool:
    """Whether ``target`` names a filesystem location rather than a catalog table."""
    return "/" in target or ":" in target


def _table_exists(spark: SparkSession, target: str) -> bool:
    if is_path(target):
        if not path_exists(target):
            return False
        try:
            # A folder left without data files by a failed first write is no table yet.
            spark.read.parquet(target).schema
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(target)


def _check_schema(spark: SparkSession, df: DataFrame, target: str, partition_by: list[str]) -> None:
    """An append must not silently change an existing table's columns. Partition
    columns are compared by name only: their type in a path table is inferred from
    folder names (a table holding only the NULL partition reads it as a string)."""
    if not _table_exists(spark, target):
        return
    existing = spark.read.parquet(target) if is_path(target) else spark.table(target)
    want = {f.name: f.dataType for f in existing.schema.fields}
    have = {f.name: f.dataType for f in df.schema.fields}
    same_names = set(want) == set(have)
    same_types = all(want[c] == have[c] for c in have if c in want and c not in partition_by)
    if not (same_names and same_types):
        raise ValueError(f"schema of {target} is {existing.schema.simpleString()}, "
                         f"not {df.schema.simpleString()}")


def append_partitioned(df: DataFrame, target: str, partition_by: list[str],
                       fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Adds ``df`` to ``target`` (created on first use), partitioned by ``partition_by``.
    Nothing is deduplicated: loading the same rows twice stores them twice."""
    spark = df.sparkSession
    _check_schema(spark, df, target, partition_by)
    w = (df.hint("rebalance", *partition_by).write.mode("append").format(fmt)
         .options(**(options or {})).partitionBy(*partition_by))
    if is_path(target):
        w.save(target)
    else:
        w.saveAsTable(target)


#: Tells a warehouse connector to partition the table by calendar day itself.
BY_EVENT_DAY = {"partitionType": "DAY", "partitionField": "event_timestamp"}


def append_table(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Appends to a table of the session's catalog, created on first use."""
    append_partitioned(df, name, partition_by)


def append_through_connector(df: DataFrame, fmt: str, table: str, options: dict[str, str] | None = None) -> None:
    """Hands ``df`` to an external warehouse's connector, to be appended to ``table``. The
    connector gets ``options`` (such as its staging location) as they are, partitions the
    table by event day unless they say otherwise, and creates it on the first load."""
    df.write.format(fmt).mode("append").options(**{**BY_EVENT_DAY, **(options or {})}).save(table)


def read_equipment_logs(spark: SparkSession, target: str) -> DataFrame:
    """The enriched table with its declared column types (partition values are not
    type-inferred, so dates stay dates and NULL days stay NULL)."""
    if is_path(target):
        return spark.read.schema(EQUIPMENT_LOGS).parquet(target)
    return spark.table(target)


def write_by_day(readings: DataFrame, path: str) -> None:
    """Writes readings to a new location with one folder per event_date."""
    (readings.hint("rebalance", "event_date").write.mode("errorifexists")
     .partitionBy("event_date").parquet(path))


def group_folder(group_name) -> F.Column:
    """Folder value for a group: 'null' for NULL, else 'g-' + the URL-encoded name, so
    case, blanks and empty names survive any filesystem and never collide."""
    return F.when(group_name.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("g-"), F.url_encode(group_name)))


def write_by_group_and_day(readings: DataFrame, path: str) -> None:
    """One folder per (group, event_date): ``group_dir=<folder>/event_date=<day>``.
    group_name itself is kept inside the files, unchanged."""
    (readings.withColumn("group_dir", group_folder(F.col("group_name")))
     .hint("rebalance", "group_dir", "event_date").write.mode("errorifexists")
     .partitionBy("group_dir", "event_date").parquet(path))


def read_group_folder(spark: SparkSession, path: str, group_name: str | None) -> DataFrame:
    """Rows of one group. The filter is on the folder column, so only that group's
    folders are listed and read (partition pruning)."""
    schema = T.StructType([*EQUIPMENT_LOGS.fields, T.StructField("group_dir", T.StringType())])
    wanted = group_folder(F.lit(group_name).cast("string"))
    return (spark.read.schema(schema).parquet(path).where(F.col("group_dir") == wanted)
            .select(*[f.name for f in EQUIPMENT_LOGS.fields]))
