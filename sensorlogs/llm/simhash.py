"""Near-duplicate texts by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into two halves, fewer than the bits allowed to differ, so one
half of two close fingerprints differs by at most one bit. Each half is indexed once for
every bit with that bit blanked out (64 signatures); close fingerprints share a signature.
Two fingerprints that share one are compared. Where more share one, comparing all of them
would take a number of pairs that grows with the square of a group of copies. Instead each
looks up its midpoints, the numbers at most one bit away: fingerprints with a common midpoint
are at most two bits apart, all close ones have one, and no midpoint has more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.operators.graph import connected_components
from sensorlogs.session import ship_package
from sensorlogs.store import stored

HALVES = (0, 32)  # the lowest bit of each


def fingerprint(text: str, words: int) -> int:
    """A bit is set if it is in over half of the hashes (XXH64, seed 42) of the text's
    shingles; ASCII letters in lower case, repeats included."""
    import xxhash
    found = text.encode().lower().split()
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else (
        [b" ".join(found)] if found else [])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    if not len(hashes):
        return 0
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k:k + 65_536]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with ``fp``, each whole text's fingerprint as a signed 64-bit integer. Texts
    with fewer words than a shingle are hashed whole; null and wordless texts get zero."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fp(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return docs.withColumn("fp", fp(F.col(text_col)))


def _signatures(fps: DataFrame) -> DataFrame:
    """``fp, key``: each half of a fingerprint with one bit blanked out. The key's upper half
    says which bit that is."""
    halves = {low: F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(0xFFFFFFFF)) for low in HALVES}
    keys = [halves[low].bitwiseAND(F.lit(0xFFFFFFFF & ~(1 << k))) + F.lit((low + k) << 32)
            for low in HALVES for k in range(32)]
    # Each fingerprint makes 64 rows, so they are dealt out over all tasks first.
    dealt = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    return dealt.select("fp", F.explode(F.array(*keys)).alias("key"))


def _midpoints(fps: DataFrame) -> DataFrame:
    """``fp, point``: every number that differs from a fingerprint in at most one bit."""
    flips = ["0L", *(f"{1 << k}L" for k in range(63)), "shiftleft(1L, 63)"]
    dealt = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    return dealt.select("fp", F.explode(F.expr(f"array({','.join(f'fp ^ {m}' for m in flips)})")).alias("point"))


def close_pairs(fps: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that differ in one or two bits.
    Whatever can be reached over all such pairs can be reached over these."""
    shared = stored(_signatures(fps).groupBy("key")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"),
                    "shared-signatures")
    twos = shared.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)
    many = stored(shared.where("n > 2").select("key"), "signatures-of-many")
    members = stored(_signatures(fps).join(many, "key", "left_semi").select("fp").distinct(), "fingerprints-of-many")
    near = _midpoints(members).groupBy("point").agg(F.array_sort(F.collect_set("fp")).alias("near")).where(F.size("near") > 1)
    stars = near.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, 64)).alias("b"))
    return twos.union(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id, fp, component_id`` for each row: the smallest id that can be reached over
    fingerprints at two or fewer differing bits, its own included.

    Equal fingerprints are one node, so copies cost no links. Texts without words all have
    fingerprint zero and are linked like others. Null ids stay, and are never the smallest
    unless a group has no other. Repeated rows stay repeated; other columns are left out."""
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(with_fingerprint(ids, words=words).select("id", "fp"), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    links = stored(close_pairs(nodes.select("fp")), "close-fingerprints")
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    edges = edges.union(edges.select("dst", "src"))
    groups = connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)
    grouped = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fp", "component_id"), "fp")
