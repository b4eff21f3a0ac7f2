"""Compaction keeps every row, also when it is stopped midway or rows arrive meanwhile."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_bag, duck
from sensorlogs.plans import compaction
from sensorlogs.plans import reports_sql as S
from sensorlogs.plans.sinks import append_partitioned, read_equipment_logs
from sensorlogs.schemas import EQUIPMENT_LOGS


def rows(spark, day: int | None, n: int):
    at = None if day is None else dt.datetime(2026, 1, day, 12)
    return spark.createDataFrame([(i % 3, "c", None, 1, at, 1.0, None, at and at.date()) for i in range(n)], EQUIPMENT_LOGS)


@pytest.fixture()
def table(spark, scratch):
    """Made-up rows: two crowded days, one of them without date, and a compact one."""
    path = f"{scratch}/equipment_logs"
    for _ in range(3):
        append_partitioned(rows(spark, 5, 40).union(rows(spark, None, 20)), path, ["event_date"])
    append_partitioned(rows(spark, 6, 10).coalesce(1), path, ["event_date"])
    return path


def state(spark, path):
    return sorted(map(str, read_equipment_logs(spark, path).collect())), {k: len(v) for k, v in compaction.partition_files(path).items()}


def test_crowded_days_are_merged_and_others_stay(spark, table):
    before, _ = state(spark, table)
    compact_day = compaction.partition_files(table)["event_date=2026-01-06"]
    assert compaction.compact(spark, table) == 2
    after, files = state(spark, table)
    assert after == before
    assert files == {"event_date=2026-01-05": 1, "event_date=2026-01-06": 1, "event_date=__HIVE_DEFAULT_PARTITION__": 1}
    assert compaction.partition_files(table)["event_date=2026-01-06"] == compact_day
    assert compaction.compact(spark, table) == 0
    assert state(spark, table) == (after, files)


def test_files_follow_the_target_size():
    files = {"d=1": {"a": 60, "b": 60, "c": 60}, "d=2": {"a": 90, "b": 90}, "d=3": {"a": 500}, "d=4": {"a": 0, "b": 0}}
    assert compaction.crowded(files, 100) == {"d=1": 2, "d=4": 1}


@pytest.mark.parametrize("moves", range(6))
def test_a_stopped_run_is_finished_by_the_next(spark, table, monkeypatch, moves):
    """The run ends after some renames; rows were appended since it read the table."""
    before, _ = state(spark, table)
    compaction.write_merged(spark, table)
    append_partitioned(rows(spark, 5, 7), table, ["event_date"])
    resolve, left = compaction.resolve, [moves]

    class Stops:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def move(self, *paths):
            if not left[0]:
                raise OSError("stopped")
            left[0] -= 1
            self.fs.move(*paths)

    with monkeypatch.context() as m:
        m.setattr(compaction, "resolve", lambda uri: (Stops(resolve(uri)[0]), resolve(uri)[1]))
        try:
            compaction.finish_swaps(table)
        except OSError:
            pass
    compaction.compact(spark, table)
    after, files = state(spark, table)
    assert after == sorted(before + [str(r) for r in rows(spark, 5, 7).collect()])
    assert max(files.values()) == 1


def test_job_equals_reference_sql(spark, data_root):
    path = f"{data_root}/odd"
    assert_same_bag(compaction.compact_equipment_log(spark, path), duck(path), S.LOADED_READINGS)
