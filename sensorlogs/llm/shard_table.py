"""Placement of documents on shards by a permutation-filled lookup table.

The table has a prime number of slots. Each shard prefers the slots in an order of its own
(an offset and a skip, both hashed from its name), and the shards take turns claiming their
best slot still free. All shards so own almost the same number of slots, and adding or
removing one moves few slots between the others. A document's key is hashed to a slot; the
table is broadcast, so placing a row takes constant time and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table: a prime well above the number of shards, which bounds the broadcast.
SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_slots(preferences: list[tuple[int, int]], slots: int = SLOTS) -> list[int]:
    """The shard (its position in ``preferences``) that owns each slot. A preference is an
    offset below ``slots`` and a skip from 1 to ``slots - 1``."""
    if not _is_prime(slots):
        raise ValueError(f"the number of slots must be a prime, not {slots}")
    if not 0 < len(preferences) <= slots:
        raise ValueError(f"{len(preferences)} shards don't fit a table of {slots} slots")
    owner, wanted = [-1] * slots, [offset for offset, _ in preferences]
    free = slots
    while True:
        for shard, (_, skip) in enumerate(preferences):
            slot = wanted[shard]
            while owner[slot] >= 0:
                slot = (slot + skip) % slots
            owner[slot], wanted[shard] = shard, (slot + skip) % slots
            free -= 1
            if not free:
                return owner


def shard_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The table as a DataFrame ``slot, shard``, one row for each slot. ``shards`` are
    distinct names; their order doesn't matter."""
    names = sorted(shards)
    if len(set(names)) < len(names):
        raise ValueError("shard names must be distinct")
    named = spark.sql("select explode(:names) as name", args={"names": F.array(*map(F.lit, names))})
    preferences = named.select(
        F.pmod(F.xxhash64("name", F.lit("offset")), F.lit(slots)),
        F.pmod(F.xxhash64("name", F.lit("skip")), F.lit(slots - 1)) + 1, "name").collect()
    owner = fill_slots([(r[0], r[1]) for r in sorted(preferences, key=lambda r: r["name"])], slots)
    return (spark.range(1).select(F.posexplode(F.split(F.lit(",".join(map(str, owner))), ",")))
            .select(F.col("pos").alias("slot"),
                    F.element_at(F.array(*map(F.lit, names)), F.col("col").cast("int") + 1).alias("shard")))


def place(docs: DataFrame, shards: list[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` of each row's key and the ``shard`` that owns it.

    Equal keys share a shard, null keys too. Rows and columns stay as they are; columns
    named ``slot`` or ``shard`` are replaced."""
    table = shard_table(docs.sparkSession, shards, slots)
    key = F.coalesce(F.col(key_col).cast("string"), F.lit(""))
    return (docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "slot", "left")
            .select(*[F.col(c) for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"))
