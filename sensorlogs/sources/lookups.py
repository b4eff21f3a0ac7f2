"""The two lookup exports: the wiring list as ';'-separated CSV and the asset register
as a multi-line JSON array.

Readers bind CSV columns by header name (so swapped or extra columns are harmless) and
read JSON in FAILFAST mode (a truncated or malformed register is an error, never an
empty or partial lookup). Writers produce the exports' exact layout: a header and CRLF
line ends in every CSV part; one tab-indented, CRLF-terminated JSON array per part.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.sources.files import run, write_file, write_partition_files

CRLF = "\r\n"
WIRING_COLUMNS = ("equipment_id", "sensor_id")
EQUIPMENT_COLUMNS = ("equipment_id", "code", "group_name")
EQUIPMENT_DDL = "equipment_id bigint, code string, group_name string"


def _render_csv(pdf: pd.DataFrame) -> bytes:
    rows = map(";".join, zip(*(pdf[c].fillna("") for c in WIRING_COLUMNS)))
    return "".join(r + CRLF for r in rows).encode("utf-8")


def write_sensor_map_csv(wiring: DataFrame, root: str) -> tuple[int, int]:
    """Writes the wiring list under ``root`` as ';'-separated CSV with header
    'equipment_id;sensor_id', CRLF line ends and an empty cell for NULL."""
    head = (";".join(WIRING_COLUMNS) + CRLF).encode()
    # As strings, since pandas would turn a column of ids with a NULL into floats.
    cells = wiring.select(*[F.col(c).cast("string").alias(c) for c in WIRING_COLUMNS])
    done = run(write_partition_files(cells, root, _render_csv, head=head, suffix=".csv"))
    if not done[0]:  # an export without rows still has its header
        write_file(f"{root}/part-00000.csv", head)
    return done


def read_sensor_map(spark: SparkSession, path: str) -> DataFrame:
    """``equipment_id, sensor_id`` (bigint) from ';'-separated CSV with a header,
    columns bound by header name; an empty cell is NULL."""
    raw = (spark.read.option("header", "true").option("sep", ";")
           .option("inferSchema", "false").csv(path))
    return raw.select(*[F.trim(F.col(c)).try_cast("bigint").alias(c) for c in WIRING_COLUMNS])


def _render_json(pdf: pd.DataFrame) -> bytes:
    cols = list(pdf.columns)
    objs = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        fields = []
        for c, v in zip(cols, rec):
            if hasattr(v, "item"):
                v = v.item()
            fields.append(f"\t\t{json.dumps(c)}: {json.dumps(v, ensure_ascii=False)}")
        objs.append("\t{" + CRLF + ("," + CRLF).join(fields) + CRLF + "\t}")
    return ("," + CRLF).join(objs).encode("utf-8")


def write_equipment_json(equipment: DataFrame, root: str) -> tuple[int, int]:
    """Writes the register under ``root`` as JSON arrays of objects spread over
    tab-indented CRLF lines (one array per part file); NULL is written as null."""
    done = run(write_partition_files(equipment, root, _render_json, head=("[" + CRLF).encode(),
                                     tail=(CRLF + "]" + CRLF).encode(), suffix=".json",
                                     separator=("," + CRLF).encode()))
    if not done[0]:
        write_file(f"{root}/part-00000.json", ("[" + CRLF + "]" + CRLF).encode())
    return done


def read_equipment(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The register: one row per array element, equipment_id bigint, code and
    group_name kept exactly as strings, extra fields carried after them. Fails on
    malformed or truncated input.

    Without ``schema`` the fields are inferred, which costs one extra pass over the
    files; passing the schema (for example ``EQUIPMENT_DDL``) skips that pass and
    drops fields it does not name.
    """
    reader = spark.read.option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.json(path)
    present = set(raw.columns)
    fixed = [F.col("equipment_id").cast("bigint").alias("equipment_id") if "equipment_id" in present
             else F.lit(None).cast("bigint").alias("equipment_id")]
    for c in ("code", "group_name"):
        fixed.append(F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c))
    extra = [c for c in raw.columns if c not in EQUIPMENT_COLUMNS and c != "_corrupt_record"]
    return raw.select(*fixed, *extra)
