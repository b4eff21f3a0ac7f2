"""Merging the small files that repeated appends leave in the day partitions of a table.

The merged files are first written beside the table, in a folder that readers pass over, with
a note of which files they replace. Then each partition's folder is swapped by renames. A run
that was stopped is finished by the next one from its note, so no row is lost or doubled.
Files appended meanwhile are not in the note and are moved back into the partition. Replaced
files stay in ``_compaction/<run>/replaced`` until someone deletes them. The table's store
must rename folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.operators.enrich import enrich, with_event_date
from sensorlogs.operators.parse import parse_lines
from sensorlogs.plans.batch import OUTPUT_COLUMNS
from sensorlogs.plans.readings import lookup
from sensorlogs.plans.sinks import append_partitioned, read_equipment_logs
from sensorlogs.session import work_dir
from sensorlogs.sources.files import resolve, write_file
from sensorlogs.sources.tables import Tables

TARGET_BYTES = 128 << 20
WORK = "_compaction"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def partition_files(table: str) -> dict[str, dict[str, int]]:
    """Names and sizes of the data files in each partition folder of ``table``."""
    fs, base = resolve(table.rstrip("/"))
    out: dict[str, dict[str, int]] = {}
    for f in fs.get_file_info(pafs.FileSelector(base, recursive=True)):
        folder, _, name = f.path[len(base) + 1:].rpartition("/")
        if f.type == pafs.FileType.File and folder.count("/") == 0 and "=" in folder and name[0] not in "._":
            out.setdefault(folder, {})[name] = f.size
    return out


def crowded(files: dict[str, dict[str, int]], target_bytes: int) -> dict[str, int]:
    """Partitions with more files than their size calls for, and how many they should have."""
    wanted = {folder: max(1, -(-sum(sizes.values()) // target_bytes)) for folder, sizes in files.items()}
    return {folder: n for folder, n in wanted.items() if len(files[folder]) > n}


def finish_swaps(table: str) -> None:
    """Puts the merged files of every finished rewrite into place."""
    fs, base = resolve(table.rstrip("/"))
    exists = lambda path: fs.get_file_info(path).type != pafs.FileType.NotFound
    for run in fs.get_file_info(pafs.FileSelector(f"{base}/{WORK}", allow_not_found=True)):
        if not exists(f"{run.path}/replaces.json"):
            continue  # stopped while writing; the table still has its own files
        for folder, replaced in json.loads(fs.open_input_stream(f"{run.path}/replaces.json").read()).items():
            now, old, new = f"{base}/{folder}", f"{run.path}/replaced/{folder}", f"{run.path}/merged/{folder}"
            if exists(new):
                if not exists(old):
                    fs.create_dir(f"{run.path}/replaced", recursive=True)
                    fs.move(now, old)
                if exists(now):  # an append made the folder anew between the renames
                    fs.move(now, f"{old}-appended")
                fs.move(new, now)
            for late in (old, f"{old}-appended"):
                for f in fs.get_file_info(pafs.FileSelector(late, allow_not_found=True)):
                    if f.base_name not in replaced and f.base_name[0] not in "._":
                        fs.move(f.path, f"{now}/{f.base_name}")


def write_merged(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> int:
    """Writes the crowded partitions' merged files beside the table; returns how many partitions."""
    files = partition_files(table)
    wanted = crowded(files, target_bytes)
    if not wanted:
        return 0
    column = next(iter(wanted)).split("=")[0]
    days = {unquote(folder.split("=", 1)[1]): n for folder, n in wanted.items()}
    day = F.coalesce(F.col(column).cast("string"), F.lit(NO_DAY))
    counts = spark.createDataFrame(list(days.items()), "day string, files int")
    dates = [d for d in days if d != NO_DAY]
    some = F.col(column).isin(dates) if dates else F.lit(False)
    rows = read_equipment_logs(spark, table).where(some | F.col(column).isNull() if NO_DAY in days else some)
    columns = rows.columns
    # Each file's rows go to one task. Equal rows may be many, so they are dealt by number.
    dealt = (rows.withColumn("day", day).join(F.broadcast(counts), "day")
             .withColumn("part", F.when(F.col("files") > 1, F.pmod(F.monotonically_increasing_id(), "files")).otherwise(0))
             .repartition(sum(days.values()), "day", "part").select(*columns))
    run = f"{table.rstrip('/')}/{WORK}/{uuid.uuid4().hex}"
    dealt.write.partitionBy(column).parquet(f"{run}/merged")
    write_file(f"{run}/replaces.json", json.dumps({folder: sorted(files[folder]) for folder in wanted}).encode())
    return len(wanted)


def compact(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merges files until each partition has about as many as its size divided by
    ``target_bytes``. Compact partitions stay as they are. Returns how many were rewritten."""
    finish_swaps(table)
    n = write_merged(spark, table, target_bytes)
    finish_swaps(table)
    return n


def compact_equipment_log(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_BYTES, loads: int = 4) -> DataFrame:
    """Loads the log files into a fresh table in several appends, compacts it and returns its rows."""
    tables = Tables(spark, tables_dir)
    table = f"{work_dir(spark, 'compact_equipment_log')}/equipment_logs"
    sensors = lookup(tables)
    for k in range(loads):
        lines = tables.log_lines.where(F.pmod(F.xxhash64("file_name"), F.lit(loads)) == k)
        append_partitioned(with_event_date(enrich(parse_lines(lines), sensors)).select(*OUTPUT_COLUMNS), table, ["event_date"])
    compact(spark, table, target_bytes)
    return read_equipment_logs(spark, table)
