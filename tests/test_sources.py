"""Round trips through the raw formats, with odd names, odd rows and broken files."""

from __future__ import annotations

import gzip
import os
import zlib

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from sensorlogs.plans.reports import read_gzip_uploads
from sensorlogs.sources.logs import read_log_files, write_log_files
from sensorlogs.sources.lookups import (read_equipment, read_sensor_map, write_equipment_json,
                                        write_sensor_map_csv)

LINES_SCHEMA = "file_name string, line_no int, value string"


def test_log_files_round_trip_keeps_names_and_blank_lines(spark, scratch):
    names = ["2026/01/05/kiln-2/failures-0000001.log", "2026/01/05/kiln 2/a+b [1].log",
             "2026/01/06/mühle/ü.log", "top.log"]
    rows = []
    for n in names:
        rows += [(n, 1, "first line"), (n, 2, ""), (n, 3, "  trailing blanks  "), (n, 4, "first line")]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    files, written = write_log_files(lines, f"{scratch}/inbox")
    assert (files, written) == (4, 16)
    back = read_log_files(spark, f"{scratch}/inbox")
    assert back.columns == ["file_name", "value"]
    assert sorted(map(tuple, back.collect())) == sorted((n, v) for n, _, v in rows)
    with open(f"{scratch}/inbox/2026/01/05/kiln 2/a+b [1].log", "rb") as f:
        assert f.read() == b"first line\n\n  trailing blanks  \nfirst line\n"


def test_log_files_are_written_in_line_order(spark, scratch):
    rows = [("f.log", i, f"line {i}") for i in range(500, 0, -1)]
    write_log_files(spark.createDataFrame(rows, LINES_SCHEMA).repartition(7), f"{scratch}/in")
    with open(f"{scratch}/in/f.log") as f:
        assert f.read().splitlines() == [f"line {i}" for i in range(1, 501)]


def test_sensor_map_csv_layout_and_nulls(spark, scratch):
    wiring = spark.createDataFrame([(1, 10), (1, None), (2, 10), (2, 10)],
                                   "equipment_id bigint, sensor_id bigint")
    write_sensor_map_csv(wiring.coalesce(1), f"{scratch}/csv")
    part = [p for p in os.listdir(f"{scratch}/csv") if p.endswith(".csv")]
    assert len(part) == 1
    with open(f"{scratch}/csv/{part[0]}", "rb") as f:
        raw = f.read()
    assert raw.startswith(b"equipment_id;sensor_id\r\n") and raw.count(b"\r\n") == 5
    assert b"1;\r\n" in raw
    # Several parts each carry the header, so every part reads on its own.
    write_sensor_map_csv(wiring.repartition(3), f"{scratch}/csv3")
    for p in os.listdir(f"{scratch}/csv3"):
        if p.endswith(".csv"):
            with open(f"{scratch}/csv3/{p}", "rb") as f:
                assert f.read().startswith(b"equipment_id;sensor_id\r\n")
    assert read_sensor_map(spark, f"{scratch}/csv3").count() == 4
    back = read_sensor_map(spark, f"{scratch}/csv")
    assert dict(back.dtypes) == {"equipment_id": "bigint", "sensor_id": "bigint"}
    assert sorted(back.collect(), key=str) == sorted(wiring.collect(), key=str)


def test_sensor_map_binds_columns_by_header_name(spark, scratch):
    os.makedirs(f"{scratch}/swapped")
    with open(f"{scratch}/swapped/w.csv", "wb") as f:
        f.write(b"note;sensor_id;equipment_id\r\nx;10;1\r\ny;;2\r\n")
    back = read_sensor_map(spark, f"{scratch}/swapped")
    assert back.columns == ["equipment_id", "sensor_id"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, 10), (2, None)], key=str)


def test_equipment_json_layout_and_exact_strings(spark, scratch):
    eq = spark.createDataFrame([(1, "00A1B2C3", "kiln-2 "), (2, "12345678", None), (2, "12345678", "Kiln-2")],
                               "equipment_id bigint, code string, group_name string")
    write_equipment_json(eq.coalesce(1), f"{scratch}/json")
    part = [p for p in os.listdir(f"{scratch}/json") if p.endswith(".json")][0]
    with open(f"{scratch}/json/{part}", "rb") as f:
        raw = f.read()
    assert raw.startswith(b"[\r\n\t{\r\n\t\t\"equipment_id\": 1,") and raw.endswith(b"\r\n]\r\n")
    assert b"\"group_name\": null" in raw
    back = read_equipment(spark, f"{scratch}/json")
    assert back.columns == ["equipment_id", "code", "group_name"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, eq.collect()), key=str)


def test_equipment_json_carries_extra_fields(spark, scratch):
    os.makedirs(f"{scratch}/extra")
    with open(f"{scratch}/extra/e.json", "w") as f:
        f.write('[\r\n\t{"equipment_id": 7, "code": "0007", "group_name": "g", "site": "north"}\r\n]\r\n')
    back = read_equipment(spark, f"{scratch}/extra")
    assert back.columns == ["equipment_id", "code", "group_name", "site"]
    assert tuple(back.collect()[0]) == (7, "0007", "g", "north")


def test_truncated_equipment_json_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/e.json", "w") as f:
        f.write('[\r\n\t{"equipment_id": 7, "code": "0007"},\r\n\t{"equipment_id": 8, "co')
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_equipment(spark, f"{scratch}/bad").collect()


def _blob_rows():
    text = b"line one\r\nline two\n\nlast line\n"
    good = gzip.compress(text)
    multi = gzip.compress(b"a\nb") + gzip.compress(b"\nc\n")
    cut = gzip.compress(b"x\n" * 1000)[:-20]
    bad_crc = bytearray(gzip.compress(b"y\n"))
    bad_crc[-8] ^= 0xFF
    junk_tail = gzip.compress(b"z\n") + b"not gzip"
    # Made-up uploads for the test: two readable, three broken in different ways.
    return [("good.log.gz", good), ("multi.log.gz", multi), ("cut.log.gz", cut),
            ("crc.log.gz", bytes(bad_crc)), ("tail.log.gz", junk_tail)]


def test_gzip_job_lists_the_uploads_it_cannot_decode(spark, scratch):
    blobs = spark.createDataFrame(_blob_rows(), "name string, content binary")
    blobs.write.parquet(f"{scratch}/log_blobs.parquet")
    lines = read_gzip_uploads(spark, scratch, f"{scratch}/undecodable")
    assert {r["name"] for r in lines.collect()} == {"good.log.gz", "multi.log.gz"}
    listed = spark.read.parquet(f"{scratch}/undecodable").collect()
    assert sorted(r["name"] for r in listed) == ["crc.log.gz", "cut.log.gz", "tail.log.gz"]


def test_equipment_json_with_declared_schema(spark, scratch):
    from sensorlogs.sources.lookups import EQUIPMENT_DDL
    os.makedirs(f"{scratch}/declared")
    with open(f"{scratch}/declared/e.json", "w") as f:
        f.write('[\r\n\t{"equipment_id": 7, "code": "0007", "group_name": null, "site": "north"}\r\n]\r\n')
    back = read_equipment(spark, f"{scratch}/declared", EQUIPMENT_DDL)
    assert back.columns == ["equipment_id", "code", "group_name"]
    assert tuple(back.collect()[0]) == (7, "0007", None)
    with open(f"{scratch}/declared/e.json", "w") as f:
        f.write('[\r\n\t{"equipment_id": 7, "co')
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_equipment(spark, f"{scratch}/declared", EQUIPMENT_DDL).collect()


def test_exporting_again_replaces_part_files(spark, scratch):
    wiring = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "equipment_id bigint, sensor_id bigint")
    for _ in range(2):
        write_sensor_map_csv(wiring.repartition(2), f"{scratch}/again")
    assert read_sensor_map(spark, f"{scratch}/again").count() == 3
