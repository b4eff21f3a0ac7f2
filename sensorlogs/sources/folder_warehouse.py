"""A warehouse that is a folder: a stand-in for a real one, to try out loads without it.

It takes the options that warehouse connectors take. ``stagingLocation`` is where tables are
kept, ``partitionType`` (only ``DAY``) and ``partitionField`` say how a table is partitioned.
Tasks write Parquet files aside; a load counts once its list of files is written, so a failed
load leaves no rows behind. Each load also keeps the options it was given; Spark passes their
names in lower case.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from sensorlogs.schemas import EQUIPMENT_LOG_COLUMNS, EQUIPMENT_LOGS
from sensorlogs.sources.files import resolve


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


def _place(options) -> tuple[pafs.FileSystem, str]:
    fs, base = resolve(options["staginglocation"].rstrip("/"))
    return fs, f"{base}/{options['path']}"


def loads(options) -> list[dict]:
    """What each load into the table was given (``options``) and wrote (``files``)."""
    fs, base = _place(options)
    found = fs.get_file_info(pafs.FileSelector(f"{base}/loads", allow_not_found=True))
    return [json.loads(fs.open_input_stream(f.path).read()) for f in sorted(found, key=lambda f: f.path)]


class FolderWarehouse(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_warehouse"

    def schema(self):
        return type(EQUIPMENT_LOGS)([f for f in EQUIPMENT_LOGS.fields if f.name in EQUIPMENT_LOG_COLUMNS])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("tables of this warehouse can only be appended to")
        return TableWriter(dict(self.options))

    def reader(self, schema) -> DataSourceReader:
        return TableReader(dict(self.options))


class TableWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.options = options
        if self.options.get("partitiontype") != "DAY" or "partitionfield" not in self.options:
            raise ValueError("this warehouse partitions tables by day: partitionType DAY and a partitionField are needed")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """One file per day that the task has rows of; rows without a time have a file of their own."""
        fs, base = _place(self.options)
        open_: dict[str, tuple[str, pq.ParquetWriter]] = {}
        for batch in iterator:
            time = batch.column(self.options["partitionfield"])
            days = pc.fill_null(pc.strftime(time, format="%Y-%m-%d"), "no-day")
            for day in pc.unique(days).to_pylist():
                if day not in open_:
                    path = f"data/{day}/{uuid.uuid4().hex}.parquet"
                    fs.create_dir(f"{base}/data/{day}", recursive=True)
                    open_[day] = path, pq.ParquetWriter(f"{base}/{path}", batch.schema, filesystem=fs)
                open_[day][1].write_batch(batch.filter(pc.equal(days, day)))
        for _, writer in open_.values():
            writer.close()
        return Written([path for path, _ in open_.values()])

    def commit(self, messages: list[Written | None]) -> None:
        fs, base = _place(self.options)
        number = len(loads(self.options))
        fs.create_dir(f"{base}/loads", recursive=True)
        with fs.open_output_stream(f"{base}/loads/{number:06d}.json") as out:
            out.write(json.dumps({"options": self.options, "files": [f for m in messages if m for f in m.files]}).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed load are in no list, so they are never read."""


class TableReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(f) for load in loads(self.options) for f in load["files"]] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is not None:
            fs, base = _place(self.options)
            with fs.open_input_file(f"{base}/{partition.value}") as file:
                yield from pq.ParquetFile(file).iter_batches()
