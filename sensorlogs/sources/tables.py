"""Parquet tables of the log service, read lazily from one folder.

A folder holds one ``<name>.parquet`` per table. Reads are lazy, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("log_lines", "log_blobs", "file_arrivals", "equipment", "equipment_sensors")


class Tables:
    """Accessor for the tables in ``folder``; each attribute is a fresh lazy scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        # All times in the tables are UTC, and so are the calendar days derived from them.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    @property
    def log_blobs(self) -> DataFrame:
        return self.read("log_blobs")

    @property
    def file_arrivals(self) -> DataFrame:
        return self.read("file_arrivals")

    @property
    def equipment(self) -> DataFrame:
        return self.read("equipment")

    @property
    def equipment_sensors(self) -> DataFrame:
        return self.read("equipment_sensors")


def stream_path(path: str) -> str:
    """A path the file stream source accepts. A single parquet file becomes a glob that
    matches only itself, because the source treats a plain path as its base folder."""
    if path.endswith(".parquet") and not any(c in path for c in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path
