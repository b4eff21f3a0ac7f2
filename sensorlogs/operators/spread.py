"""Dealing rows out by several columns at once.

Rows that come from a join by sensor are already together by sensor, and Spark groups them
where they are when the sensor is among the grouping columns. All readings of a chattering
sensor would then be grouped in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = "_spread"


def spread_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` dealt over all shuffle partitions by a hash of ``columns``, which is added as
    ``SPREAD``. Grouping by it and ``columns`` then needs no other shuffle."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SPREAD, F.xxhash64(*columns)).repartition(parts, SPREAD)
