"""Rate-limited alerts: the first candidate of a (machine, sensor) is an alert, and a
later candidate is one when it lies at least ``min_gap`` after the previous alert.

The chain is sequential, but it restarts after any empty ``min_gap``-wide time bucket:
the last alert then lies before that bucket, so the next candidate is at least
``min_gap`` later. Candidates are therefore split into runs of consecutive non-empty
buckets, found with an ordered scan over one summary row per bucket, and each run is
processed on its own. No task ever holds a sensor's whole history, only one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.operators.sequence import with_session_start
from sensorlogs.session import ship_package

KEYS = ["equipment_id", "sensor_id"]
ALERT_SCHEMA = "equipment_id bigint, sensor_id bigint, alert_us bigint, temperature double"


def _chain(min_gap_us: int):
    """Keeps the alerts of rows sorted by run and time, any number of runs to a task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, last = None, 0
        for batch in batches:
            keep = []
            times = batch["alert_us"].to_pylist()
            for i, key in enumerate(zip(*(batch[c].to_pylist() for c in (*KEYS, "_run")))):
                if key != run or times[i] >= last + min_gap_us:
                    keep.append(i)
                    run, last = key, times[i]
            yield batch.take(pa.array(keep, pa.int64())).select([*KEYS, "alert_us", "temperature"])
    return scan


def alerts_from_candidates(candidates: DataFrame, min_gap_seconds: int) -> DataFrame:
    """``equipment_id, sensor_id, alert_us, temperature`` from candidates
    ``equipment_id, sensor_id, t`` (microseconds, one row per distinct time) and
    ``temperature`` (the peak at that time)."""
    gap_us = min_gap_seconds * 1_000_000
    c = candidates.withColumn("_b", F.floor(F.col("t") / gap_us))
    buckets = (c.select(*KEYS, "_b").distinct()
               .withColumn("_start", F.timestamp_micros(F.col("_b") * gap_us))
               .withColumn("_end", F.timestamp_micros((F.col("_b") + 1) * gap_us)))
    # A run continues while the next non-empty bucket starts where the previous ends.
    runs = with_session_start(buckets, KEYS, "_start", "_end", 0, "_run")
    ship_package(candidates.sparkSession)
    return (c.join(runs.select(*KEYS, "_b", "_run"), [*KEYS, "_b"])
            .select(*KEYS, "_run", F.col("t").alias("alert_us"), "temperature")
            .repartition(*KEYS, "_run").sortWithinPartitions(*KEYS, "_run", "alert_us")
            .mapInArrow(_chain(gap_us), ALERT_SCHEMA))


def temperature_alerts(readings: DataFrame, threshold: float, min_gap_seconds: int) -> DataFrame:
    """Batch form: alerts of enriched readings above ``threshold``."""
    cand = (readings.where(F.col("event_timestamp").isNotNull() & (F.col("temperature") > threshold))
            .groupBy(*KEYS, F.unix_micros("event_timestamp").alias("t"))
            .agg(F.max("temperature").alias("temperature")))
    return alerts_from_candidates(cand, min_gap_seconds).select(
        *KEYS, F.timestamp_micros("alert_us").alias("alert_time"), "temperature")
