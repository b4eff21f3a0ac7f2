"""Stratified random sampling with exact per-group sizes.

Every row gets a pseudo-random key from a seeded hash of its identity, so the sample
depends only on the seed and the data, not on partitioning or retries. A group keeps
its ``ceil(fraction * m)`` smallest keys. Instead of sorting each group (one task for
a group that may hold a third of the data), keys are counted in 4,096 buckets per
group; the cumulative counts locate the single boundary bucket, and only that
bucket's rows are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlogs.operators.spread import SPREAD, spread_by

BUCKET_BITS = 12


def stratified_sample(df: DataFrame, group: str, fraction: float, seed: int,
                      identity: Sequence[str]) -> DataFrame:
    """Exactly ``ceil(fraction * m)`` rows of each ``group`` value (NULL is a group),
    drawn uniformly without replacement. Rows equal on ``identity`` are numbered, so each
    is drawn on its own."""
    copy = F.row_number().over(Window.partitionBy(SPREAD, *identity).orderBy(F.lit(0)))
    keyed = spread_by(df, identity).withColumn("_copy", copy)
    keyed = keyed.withColumn("_key", F.xxhash64(F.lit(int(seed)), "_copy", *identity)).drop("_copy", SPREAD)
    keyed = keyed.withColumn(
        "_bucket", F.shiftright(F.col("_key"), 64 - BUCKET_BITS) + (1 << (BUCKET_BITS - 1)))
    g = F.col(group)

    hist = keyed.groupBy(g.alias("_g"), "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("_g").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("_c").over(upto))
            .withColumn("_m", F.sum("_c").over(Window.partitionBy("_g")))
            .withColumn("_k", F.ceil(F.lit(fraction) * F.col("_m"))))
    boundary = (hist.where(F.col("_cum") >= F.col("_k"))
                .groupBy("_g").agg(F.min(F.struct("_bucket", "_cum", "_c", "_k")).alias("_b"))
                .select("_g", F.col("_b._bucket").alias("_edge"),
                        (F.col("_b._k") - (F.col("_b._cum") - F.col("_b._c"))).alias("_need")))

    joined = keyed.join(boundary, g.eqNullSafe(F.col("_g")), "inner")
    below = joined.where(F.col("_bucket") < F.col("_edge"))
    edge = joined.where(F.col("_bucket") == F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy("_g", "_bucket").orderBy("_key"))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge).drop("_key", "_bucket", "_g", "_edge", "_need")
