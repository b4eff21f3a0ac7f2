"""Executor-side writers for exports whose layout Spark's own writers cannot produce:
one text file per log file at its original relative path, CRLF-terminated CSV with a
header in every part, and multi-line JSON arrays.

Each task streams its partition through ``pyarrow.fs`` (local, HDFS, S3 or GCS paths
alike), writing to a temporary name and moving it into place when complete, so a
retried or speculative task never leaves a half-written file under the final name.
Tasks return one summary row per file written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.session import ship_package

SUMMARY_SCHEMA = "path string, lines long, bytes long"


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path for a URI or plain local path."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if parsed.scheme else uri
    return pafs.FileSystem.from_uri(uri)


class _AtomicFile:
    def __init__(self, fs: pafs.FileSystem, path: str):
        self.fs, self.path = fs, path
        self.tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        parent = path.rsplit("/", 1)[0]
        if parent:
            fs.create_dir(parent, recursive=True)
        self.out = fs.open_output_stream(self.tmp)
        self.lines = 0
        self.bytes = 0

    def write(self, data: bytes, lines: int) -> None:
        self.out.write(data)
        self.lines += lines
        self.bytes += len(data)

    def commit(self) -> tuple[str, int, int]:
        self.out.close()
        self.fs.move(self.tmp, self.path)
        return self.path, self.lines, self.bytes


def write_grouped_lines(lines: DataFrame, root: str, path_col: str, order_col: str,
                        value_col: str, newline: str = "\n") -> DataFrame:
    """Writes the values of each ``path_col`` group, in ``order_col`` order, as one text
    file at ``root/<path>``, each line terminated by ``newline``. Returns the lazy
    per-file summary; nothing is written until it is evaluated.

    Rows are hash-partitioned by path and sorted within partitions, so every file is
    produced by exactly one task as a single sequential stream of bounded batches.
    """
    root = root.rstrip("/")
    sep = newline.encode()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = resolve(root)
        current, name = None, None
        done: list[tuple[str, int, int]] = []
        for pdf in batches:
            for key, chunk in pdf.groupby(path_col, sort=False):
                if key != name:
                    if current is not None:
                        done.append(current.commit())
                    name = key
                    current = _AtomicFile(fs, f"{base}/{key}")
                values = chunk[value_col].tolist()
                data = sep.join(v.encode("utf-8") for v in values) + sep
                current.write(data, len(values))
        if current is not None:
            done.append(current.commit())
        if done:
            yield pd.DataFrame(done, columns=["path", "lines", "bytes"])

    ship_package(lines.sparkSession)
    ordered = (lines.select(F.col(path_col), F.col(order_col), F.col(value_col))
               .repartition(F.col(path_col))
               .sortWithinPartitions(path_col, order_col))
    return ordered.mapInPandas(write, SUMMARY_SCHEMA)


def write_named_bytes(objects: DataFrame, root: str, path_col: str, content_col: str) -> DataFrame:
    """Writes each row's bytes as the file ``root/<path>``. Returns the lazy per-file summary."""
    root = root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = resolve(root)
        for pdf in batches:
            done = []
            for path, content in zip(pdf[path_col], pdf[content_col]):
                f = _AtomicFile(fs, f"{base}/{path}")
                f.write(bytes(content), 0)
                done.append(f.commit())
            yield pd.DataFrame(done, columns=["path", "lines", "bytes"])

    ship_package(objects.sparkSession)
    return objects.select(path_col, content_col).mapInPandas(write, SUMMARY_SCHEMA)


def write_partition_files(df: DataFrame, root: str, render: Callable[[pd.DataFrame], bytes],
                          head: bytes = b"", tail: bytes = b"", suffix: str = "",
                          separator: bytes = b"") -> DataFrame:
    """Writes each partition of ``df`` as one file ``root/part-<partition><suffix>``:
    ``head``, the rendered batches joined by ``separator``, then ``tail``. Returns the
    lazy per-file summary. The name depends only on the partition, so a retried task
    replaces its own file instead of adding a second copy."""
    root = root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        fs, base = resolve(root)
        part = TaskContext.get().partitionId()
        f = None
        rows = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if f is None:
                f = _AtomicFile(fs, f"{base}/part-{part:05d}{suffix}")
                f.write(head, 0)
            else:
                f.write(separator, 0)
            f.write(render(pdf), len(pdf))
            rows += len(pdf)
        if f is not None:
            f.write(tail, 0)
            yield pd.DataFrame([f.commit()], columns=["path", "lines", "bytes"])

    ship_package(df.sparkSession)
    return df.mapInPandas(write, SUMMARY_SCHEMA)


def write_file(uri: str, data: bytes) -> None:
    """Writes one small file from the driver."""
    f = _AtomicFile(*resolve(uri))
    f.write(data, 0)
    f.commit()


def make_folder(uri: str) -> None:
    fs, path = resolve(uri)
    fs.create_dir(path, recursive=True)


def run(summary: DataFrame) -> tuple[int, int]:
    """Evaluates a writer's summary and returns (files, lines) -- one small row."""
    row = summary.agg(F.count(F.lit(1)).alias("files"),
                      F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")).collect()[0]
    return int(row["files"]), int(row["lines"])


def path_exists(uri: str) -> bool:
    """Whether a file or folder exists at ``uri`` (any filesystem pyarrow can reach)."""
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound
