"""Loading log files as they land in an inbox folder, and moving each under its outcome.

A stream of the folder's files (``sources.inbox``) is loaded batch by batch: lines are parsed
and enriched with lookups read again from their exports, appended to ``equipment_logs`` by
event day, and each file's outcome is recorded. Only then are the files moved, to
``<outcome>/<run date>/<name>``. A batch repeated after a failure replaces its own rows; if its
outcomes are already recorded, it only moves what is still in the inbox.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlogs.functions.calendar import utc_date
from sensorlogs.operators.arrivals import FAILED, PROCESSED
from sensorlogs.operators.parse import parse_lines
from sensorlogs.plans.batch import OUTPUT_COLUMNS, equipment_log_of_readings
from sensorlogs.plans.ingest import write_batch
from sensorlogs.session import work_dir
from sensorlogs.sources.files import make_folder, path_exists, run, write_named_bytes
from sensorlogs.sources.inbox import list_files, move_files, read_lines, stream_inbox, with_readable
from sensorlogs.sources.logs import write_log_files
from sensorlogs.sources.lookups import read_equipment, read_sensor_map, write_equipment_json, write_sensor_map_csv
from sensorlogs.sources.tables import Tables
from sensorlogs.store import stored

LOADED = ("equipment_id long, code string, group_name string, sensor_id long, event_timestamp timestamp, "
          "temperature double, vibration double, name string, event_date date, ingest_id string")


@dataclass
class Inbox:
    """The folder that files land in, the exports of both lookups, and where results go."""
    folder: str
    equipment_sensors: str
    equipment: str
    root: str
    max_files: int = 1000

    @property
    def data(self) -> str:
        return f"{self.root}/equipment_logs"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/file_outcomes"


def load_batch(spark: SparkSession, files: DataFrame, ingest_id: str, inbox: Inbox) -> None:
    """Loads ``files`` (``name, size``) and moves them; safe to repeat with the same id."""
    recorded = f"{inbox.outcomes}/ingest_id={ingest_id}"
    if not path_exists(f"{recorded}/_SUCCESS"):
        files = stored(files.select("name", "size"), "inbox-batch")
        # Spark takes lines read in Python tasks to be as small as the list of files, and would
        # broadcast them all. Stored, they are joined by their real size.
        readings = stored(parse_lines(read_lines(files, inbox.folder), keep=("name",)), "inbox-readings")
        rows = equipment_log_of_readings(readings, read_sensor_map(spark, inbox.equipment_sensors),
                                         read_equipment(spark, inbox.equipment), carry=("name",))
        write_batch(rows, inbox.data, ingest_id, ["event_date"])
        status = F.when(F.col("readable"), PROCESSED).otherwise(FAILED)
        (with_readable(files, inbox.folder).select("name", status.alias("status"), utc_date(F.current_timestamp()).alias("ds"))
         .write.mode("overwrite").parquet(recorded))
    outcomes = spark.read.schema("name string, status string, ds date").parquet(recorded)
    move_files(outcomes.withColumn("target", F.concat_ws("/", "status", "ds", "name")), inbox.folder, inbox.root)


def start_inbox(spark: SparkSession, inbox: Inbox, processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream. Without ``processing_time`` it loads one batch of what is there and stops."""
    make_folder(inbox.folder)
    files = stream_inbox(spark, inbox.folder, f"{inbox.root}/claims", inbox.max_files)
    writer = files.writeStream.option("checkpointLocation", f"{inbox.root}/checkpoint").foreachBatch(
        lambda batch, number: load_batch(batch.sparkSession, batch, f"{number:012d}", inbox))
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def load_waiting(spark: SparkSession, inbox: Inbox) -> None:
    """Loads everything that is in the inbox, in batches of at most ``max_files``."""
    while True:
        start_inbox(spark, inbox).awaitTermination()
        if not list_files(inbox.folder):
            return


def loaded_rows(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """The rows loaded so far, with the name of the file that each came from."""
    make_folder(inbox.data)
    return spark.read.schema(LOADED).parquet(inbox.data).select(*OUTPUT_COLUMNS, "name")


def load_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts the logged files and compressed uploads into an inbox in three waves: before the
    load starts, while it runs, and after it was stopped. Returns the loaded rows by file."""
    tables, root = Tables(spark, tables_dir), work_dir(spark, "load_inbox_files")
    inbox = Inbox(f"{root}/inbox", f"{root}/lookups/equipment_sensors", f"{root}/lookups/equipment", f"{root}/loaded")
    write_sensor_map_csv(tables.equipment_sensors, inbox.equipment_sensors)
    write_equipment_json(tables.equipment, inbox.equipment)

    def land(wave: int) -> None:
        now = lambda name: F.pmod(F.xxhash64(name), F.lit(3)) == wave
        write_log_files(tables.log_lines.where(now("file_name")), inbox.folder)
        run(write_named_bytes(tables.log_blobs.where(now("name")), inbox.folder, "name", "content"))

    land(0)
    query = start_inbox(spark, inbox, processing_time="1 second")
    try:
        land(1)
        query.processAllAvailable()
    finally:
        query.stop()
    land(2)
    load_waiting(spark, inbox)
    return loaded_rows(spark, inbox)
