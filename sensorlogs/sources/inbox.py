"""An inbox folder of log files, read whatever the files are called.

Spark's own readers pass over names that start with ``_`` or ``.``. Here the folder is listed
through ``pyarrow.fs``, and tasks read the files by byte range. ``InboxFiles`` offers the
listing as a stream: it writes down which files it has handed out as one numbered claim after
another, and the number is the stream's offset. A batch that is repeated after a failure thus
gets the same files again, and a file goes into one claim only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sensorlogs.session import ship_package
from sensorlogs.sources.files import resolve
from sensorlogs.sources.gzip import gzip_text_lines, is_decodable

RANGE = 128 << 20
ROWS = 20_000
FILES = "name string, size long, modified long"
#: Files that ``sources.files`` is still writing.
_UNFINISHED = re.compile(r"\.[0-9a-f]{32}\.tmp$")


def list_files(root: str) -> list[tuple[str, int, int]]:
    """Name relative to ``root``, size and modification time (ns) of every file under it."""
    fs, base = resolve(root.rstrip("/"))
    found = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    return sorted((f.path[len(base.rstrip("/")) + 1:], f.size, f.mtime_ns or 0) for f in found
                  if f.type == pafs.FileType.File and not _UNFINISHED.search(f.path))


def is_hidden(name: str) -> bool:
    """Whether Spark's readers pass over the file, or over a folder that it is in."""
    return any(part.startswith((".", "_")) for part in name.split("/"))


def range_lines(file: pa.NativeFile, start: int, end: int, block: int = 4 << 20) -> Iterator[str]:
    """Lines that begin at ``start`` or later and before ``end``, split like a text reader."""
    at = max(start - 1, 0)
    file.seek(at)
    first, rest = start > 0, b""
    while at < end:
        more = file.read(block)
        data = rest + more
        cut = data.rfind(b"\n") + 1 if more else len(data)
        pieces = data[:cut].split(b"\n") if cut else []
        if data[:cut].endswith(b"\n"):
            pieces.pop()
        for piece in pieces:
            if at >= end:
                return
            at += len(piece) + 1
            if first:  # the end of a line that belongs to the range before
                first = False
                continue
            for line in piece.splitlines() or [b""]:
                yield line.decode("utf-8", errors="replace")
        rest = data[cut:]
        if not more:
            return


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """``name, value``: one row per line of ``files`` (``name, size``) under ``root``.

    Files named ``*.gz`` are decoded; one that does not decode completely gives no lines."""
    root = root.rstrip("/")
    ship_package(files.sparkSession)
    starts = F.when(F.col("name").endswith(".gz"), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(RANGE).cast("long")))
    ranges = files.select("name", F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                with fs.open_input_file(f"{base}/{name}") as file:
                    if name.endswith(".gz"):
                        content = file.read()
                        lines = gzip_text_lines(content) if is_decodable(content) else iter(())
                    else:
                        lines = range_lines(file, start, start + RANGE)
                    while some := list(islice(lines, ROWS)):
                        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some)], ["name", "value"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts, "name", "start").mapInArrow(read, "name string, value string")


def with_readable(files: DataFrame, root: str) -> DataFrame:
    """``files`` with ``readable``: false for a ``*.gz`` file that does not decode completely."""
    root = root.rstrip("/")
    ship_package(files.sparkSession)

    @F.arrow_udf("boolean")
    def readable(names: pa.Array) -> pa.Array:
        fs, base = resolve(root)
        out = []
        for name in names.to_pylist():
            if name.endswith(".gz"):
                with fs.open_input_file(f"{base}/{name}") as file:
                    out.append(is_decodable(file.read()))
            else:
                out.append(True)
        return pa.array(out, pa.bool_())

    return files.withColumn("readable", readable("name"))


def move_files(moves: DataFrame, root: str, target_root: str) -> int:
    """Moves ``name`` under ``root`` to ``target`` under ``target_root``, for each row of
    ``moves``; returns how many there were. A file that is no longer there has been moved
    before. A place that is taken is kept, and the next free ``<target>.<number>`` is used."""
    root, target_root = root.rstrip("/"), target_root.rstrip("/")
    ship_package(moves.sparkSession)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        _, to = resolve(target_root)
        exists = lambda path: fs.get_file_info(path).type != pafs.FileType.NotFound
        for batch in batches:
            for name, target in zip(batch["name"].to_pylist(), batch["target"].to_pylist()):
                if not exists(f"{base}/{name}"):
                    continue
                place, n = f"{to}/{target}", 1
                while exists(place):
                    place, n = f"{to}/{target}.{n}", n + 1
                fs.create_dir(place.rsplit("/", 1)[0], recursive=True)
                fs.move(f"{base}/{name}", place)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    return moves.select("name", "target").mapInArrow(move, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


@dataclass
class Claim(InputPartition):
    """A numbered list of files, kept as one JSON line per file."""
    number: int

    def __post_init__(self):
        super().__init__(self.number)


class InboxReader(DataSourceStreamReader):
    def __init__(self, inbox: str, claims: str, max_files: int):
        self.inbox, self.claims, self.max_files = inbox, claims.rstrip("/"), max_files

    def _path(self, name: str) -> tuple[pafs.FileSystem, str]:
        fs, base = resolve(self.claims)
        return fs, f"{base}/{name}"

    def _write(self, name: str, text: str) -> None:
        fs, path = self._path(name)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(f"{path}.part") as out:
            out.write(text.encode())
        fs.move(f"{path}.part", path)

    def _read(self, name: str) -> str:
        fs, path = self._path(name)
        with fs.open_input_stream(path) as file:
            return file.read().decode()

    def initialOffset(self) -> dict:
        return {"claim": 0}

    def latestOffset(self) -> dict:
        names = {name for name, *_ in list_files(self.claims)}
        last = max((int(n) for n in names if n.isdigit()), default=0)
        done = int(self._read("done")) if "done" in names else 0
        claimed = {tuple(f) for n in range(done + 1, last + 1) for f in self.read(Claim(n))}
        new = [f for f in list_files(self.inbox) if f not in claimed][:self.max_files]
        if new:
            last += 1
            self._write(f"{last:012d}", "\n".join(map(json.dumps, new)))
        return {"claim": last}

    def partitions(self, start: dict, end: dict) -> list[Claim]:
        return [Claim(n) for n in range(start["claim"] + 1, end["claim"] + 1)]

    def read(self, partition: Claim) -> Iterator[tuple]:
        return (tuple(json.loads(line)) for line in self._read(f"{partition.number:012d}").split("\n"))

    def commit(self, end: dict) -> None:
        self._write("done", str(end["claim"]))


class InboxFiles(DataSource):
    """Stream of the files that land in the folder ``path``. ``claims`` is a folder for its
    notes, ``maxfiles`` the most files of one batch."""

    @classmethod
    def name(cls) -> str:
        return "inbox_files"

    def schema(self) -> str:
        return FILES

    def streamReader(self, schema) -> InboxReader:
        return InboxReader(self.options["path"], self.options["claims"], int(self.options.get("maxfiles", 1000)))


def stream_inbox(spark: SparkSession, inbox: str, claims: str, max_files: int) -> DataFrame:
    ship_package(spark)
    spark.dataSource.register(InboxFiles)
    return (spark.readStream.format("inbox_files").option("claims", claims).option("maxfiles", str(max_files))
            .load(inbox))
