"""Raw log files: export log lines as text files and scan text files back as lines.

A scan yields one row per line with the file it came from, relative to the scanned
root and decoded to its original name (spaces, '+', brackets and non-ASCII letters
intact). Nested folders are read recursively. Plain text splits across tasks by byte
range, so one large file does not serialise the scan. Spark passes over names that start
with '_' or '.'; those files are read through ``sources.inbox`` and added.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.sources.files import make_folder, run, write_grouped_lines
from sensorlogs.sources.inbox import is_hidden, list_files, read_lines


def write_log_files(lines: DataFrame, root: str) -> tuple[int, int]:
    """Writes each ``file_name``'s values, in ``line_no`` order, as a text file at
    ``root/<file_name>`` (LF line ends, final LF). Returns (files, lines)."""
    make_folder(root)
    return run(write_grouped_lines(lines, root, "file_name", "line_no", "value", "\n"))


def relative_name(file_path: Column, root: str) -> Column:
    """The path of a scanned file relative to ``root``, percent-decoding undone.

    Paths come back URI-encoded; '+' is literal in them, so it is protected before
    decoding.
    """
    marker = urlparse(root).path.rstrip("/") + "/"
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, F.instr(decoded, F.lit(marker)) + len(marker), 1 << 30)


def read_log_files(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """``file_name, value``: one row per line of every file under ``root``."""
    roots = [root] if isinstance(root, str) else list(root)
    df = spark.read.option("recursiveFileLookup", "true").text(roots)
    name = relative_name(F.col("_metadata.file_path"), roots[0]) if len(roots) == 1 \
        else F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    out = df.select(name.alias("file_name"), "value")
    for r in roots:
        hidden = [(n, size) for n, size, _ in list_files(r) if is_hidden(n)]
        if hidden:
            lines = read_lines(spark.createDataFrame(hidden, "name string, size long"), r)
            full = F.col("name") if len(roots) == 1 else F.concat(F.lit(r.rstrip("/") + "/"), "name")
            out = out.union(lines.select(full, "value"))
    return out
