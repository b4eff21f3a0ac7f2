"""Files that land in an inbox folder: odd names, restarts, broken uploads and repeats."""

from __future__ import annotations

import gzip
import os

import pyarrow as pa
import pytest
from sensorlogs.plans import inbox as jobs
from sensorlogs.sources.inbox import Claim, InboxReader, list_files, range_lines
from sensorlogs.sources.logs import read_log_files, write_log_files
from sensorlogs.sources.lookups import write_equipment_json, write_sensor_map_csv

LINE = "[2026-01-05 06:12:55] ERROR sensor[{}]: (temperature 61.27, vibration -3.41)\n"


@pytest.fixture()
def inbox(spark, scratch):
    """An inbox with made-up lookups: sensors 1 and 2 sit on machine 7."""
    found = jobs.Inbox(f"{scratch}/in", f"{scratch}/wiring", f"{scratch}/register", f"{scratch}/out", max_files=2)
    write_sensor_map_csv(spark.createDataFrame([(7, 1), (7, 2)], "equipment_id long, sensor_id long"), found.equipment_sensors)
    write_equipment_json(spark.createDataFrame([(7, "0A", "kiln")], "equipment_id long, code string, group_name string"), found.equipment)
    return found


def land(inbox, name: str, content: bytes | str) -> None:
    path = f"{inbox.folder}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content if isinstance(content, bytes) else content.encode())


def by_file(spark, inbox) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {}
    for r in jobs.loaded_rows(spark, inbox).collect():
        out.setdefault(r["name"], []).append(r["sensor_id"])
    return {name: sorted(ids) for name, ids in out.items()}


def test_every_name_loads_once_and_files_end_under_their_outcome(spark, inbox):
    packed = gzip.compress((LINE.format(2) * 3).encode())
    land(inbox, "2026/a b+[1].log", LINE.format(1) + "\n" + LINE.format(2))
    land(inbox, "_hidden/.ü.log", LINE.format(1))
    land(inbox, "ok.log.gz", packed)
    land(inbox, "cut.log.gz", packed[:-9])
    land(inbox, "junk.log", "####\n")
    land(inbox, "empty.log", "")
    jobs.load_waiting(spark, inbox)
    land(inbox, "_late.log", LINE.format(2) * 2)   # after a restart
    land(inbox, "junk.log", LINE.format(1))        # a used name
    jobs.load_waiting(spark, inbox)

    assert by_file(spark, inbox) == {"2026/a b+[1].log": [1, 2], "_hidden/.ü.log": [1], "ok.log.gz": [2, 2, 2],
                                     "_late.log": [2, 2], "junk.log": [1]}
    assert list_files(inbox.folder) == []
    day = os.listdir(f"{inbox.root}/processed")[0]
    moved = {name for name, *_ in list_files(f"{inbox.root}/processed/{day}")}
    assert moved == {"2026/a b+[1].log", "_hidden/.ü.log", "ok.log.gz", "junk.log", "junk.log.1", "empty.log", "_late.log"}
    with open(f"{inbox.root}/failed/{day}/cut.log.gz", "rb") as f:
        assert f.read() == packed[:-9]


def test_a_repeated_batch_adds_nothing_and_moves_the_rest(spark, inbox, monkeypatch):
    land(inbox, "one.log", LINE.format(1))
    land(inbox, "two.log", LINE.format(2))
    files = spark.createDataFrame(list_files(inbox.folder), "name string, size long, modified long")
    with monkeypatch.context() as m:               # stopped before anything was moved
        m.setattr(jobs, "move_files", lambda *a: None)
        jobs.load_batch(spark, files, "000000000000", inbox)
    os.rename(f"{inbox.folder}/one.log", f"{inbox.folder}/../one-moved-before.log")
    jobs.load_batch(spark, files, "000000000000", inbox)
    assert by_file(spark, inbox) == {"one.log": [1], "two.log": [2]}
    assert list_files(inbox.folder) == []


def test_lines_of_few_files_are_not_broadcast(spark, inbox, monkeypatch):
    """However short the list of files, their lines may be many."""
    land(inbox, "long.log", "".join(LINE.format(1 + n % 2) for n in range(50_000)))
    files = spark.createDataFrame(list_files(inbox.folder), "name string, size long, modified long")
    plans, write = [], jobs.write_batch

    def watched(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args)

    monkeypatch.setattr(jobs, "write_batch", watched)
    jobs.load_batch(spark, files, "000000000000", inbox)
    assert len(by_file(spark, inbox)["long.log"]) == 50_000
    # The lookup is the left side of the join, the lines are the right one.
    assert "BuildLeft" in plans[0] and "BuildRight" not in plans[0]


def test_a_file_is_handed_out_once_also_after_a_restart(scratch):
    os.makedirs(f"{scratch}/in")
    put = lambda name: open(f"{scratch}/in/{name}", "w").close()
    names = lambda reader, a, b: [f[0] for c in reader.partitions({"claim": a}, {"claim": b}) for f in reader.read(c)]
    for name in ("a", "b", "c"):
        put(name)
    reader = InboxReader(f"{scratch}/in", f"{scratch}/claims", 2)
    assert reader.latestOffset() == {"claim": 1} and names(reader, 0, 1) == ["a", "b"]
    again = InboxReader(f"{scratch}/in", f"{scratch}/claims", 2)
    assert again.latestOffset() == {"claim": 2} and names(again, 1, 2) == ["c"]
    assert again.latestOffset() == {"claim": 2}
    for name in ("a", "b", "c"):
        os.rename(f"{scratch}/in/{name}", f"{scratch}/{name}")
    again.commit({"claim": 2})
    put("a")
    assert again.latestOffset() == {"claim": 3} and list(again.read(Claim(3)))[0][0] == "a"


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_ranges_give_every_line_once(block):
    text = b"one\ntwo\r\n\nthree\rfour\n" + "fünf".encode() + b"\n\nlast"
    want = ["one", "two", "", "three", "four", "fünf", "", "last"]
    for size in range(1, len(text) + 2):
        got = [line for start in range(0, len(text), size)
               for line in range_lines(pa.BufferReader(text), start, start + size, block)]
        assert got == want, size


def test_log_files_with_hidden_names_are_read_with_the_others(spark, scratch):
    rows = [(n, i, f"{n} {i}") for n in ("_a.log", "day/.b.log", "_day/c.log", "d.log") for i in (1, 2)]
    write_log_files(spark.createDataFrame(rows, "file_name string, line_no int, value string"), f"{scratch}/in")
    assert sorted(map(tuple, read_log_files(spark, f"{scratch}/in").collect())) == sorted((n, v) for n, _, v in rows)


def test_empty_tables_round_trip(spark, scratch, data_root):
    from sensorlogs.plans import batch
    for name in ("log_lines", "equipment", "equipment_sensors"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (batch.scan_log_text, batch.scan_sensor_map_csv, batch.scan_equipment_json, batch.process_logs_job):
        assert job(spark, scratch).collect() == [], job
