"""Replace-by-key upserts into a parquet table, for streaming sinks.

The table is hash-partitioned into ``buckets`` folders by its key. Upserting a batch
rewrites only the buckets its keys fall in: existing rows of those buckets whose key
is not in the batch are kept, and the batch's rows are added, so every key in the
batch ends with exactly the batch's rows for it. The merged buckets are materialised
with a reliable checkpoint before being written back with dynamic partition overwrite,
so repeating the same batch (a replay after a failure) gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.session import ensure_checkpoint_dir
from sensorlogs.sources.files import path_exists

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


def key_bucket(keys: Sequence[str], buckets: int) -> F.Column:
    """Hash bucket of the key columns, the folder a key's rows are filed in."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(path)


def upsert_by_key(updates: DataFrame, path: str, keys: Sequence[str],
                  buckets: int = DEFAULT_BUCKETS, bucket_by: Sequence[str] | None = None) -> None:
    """Makes every key present in ``updates`` hold exactly its rows in ``updates``.

    Rows are filed by a hash of ``bucket_by`` (default: the key), which must be a
    subset of the key; filing by a coarser column keeps related keys together."""
    spark = updates.sparkSession
    keys = list(keys)
    updates = updates.withColumn(BUCKET, key_bucket(list(bucket_by or keys), buckets))
    if _exists(spark, path):
        touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]
        existing = (spark.read.schema(updates.schema).parquet(path)
                    .where(F.col(BUCKET).isin(touched)))
        # NULL-safe key match: a NULL group is a real key.
        replaced = updates.select(*[F.col(k).alias(f"_u{i}") for i, k in enumerate(keys)]).distinct()
        match = [existing[k].eqNullSafe(replaced[f"_u{i}"]) for i, k in enumerate(keys)]
        kept = existing.join(replaced, match, "left_anti")
        merged = kept.unionByName(updates)
    else:
        merged = updates
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def read_upserted(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The upserted table's rows."""
    return spark.read.parquet(path).select(*columns)


def read_keys(spark: SparkSession, path: str, keys: DataFrame, bucket_by: Sequence[str],
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows of the upserted table whose ``bucket_by`` values are in ``keys``, reading
    only the buckets those values hash to."""
    touched = [r[0] for r in keys.select(key_bucket(list(bucket_by), buckets)).distinct().collect()]
    rows = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    return rows.join(keys.select(*bucket_by).distinct(), list(bucket_by), "left_semi")
