"""A Merkle manifest of a dataset: one root hash, and for each row the proof that ties it to it.

The rows of a group (for example a source) are its leaves, in order. Runs of 16 nodes are
hashed to one until one node, the group's own root, remains; the groups' roots are hashed
alike to the root of the dataset.

A leaf's rank is written in base 16, and its digits are grouped away one after another: each
grouping nests the children in a struct beside their hash. Three digits make a block of up to
4,096 leaves, so no row grows with the data; what is left of the rank numbers the blocks, which
are the leaves of the next tier. On the way down each block is exploded, and a leaf finds its
siblings in the struct around it. Only the path above a block is joined, one row for a block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlogs.store import stored

DIGITS = ("digit_0", "digit_1", "digit_2")
BLOCK = 16 ** len(DIGITS)
PATH = "array<struct<left:string,right:string>>"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it and ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``rank`` (from 0, by ``order``) within ``tree`` and the tree's ``size``.
    A tree may spread over many partitions; only their counts are added up."""
    part = F.shiftright("at", 33)
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves").withColumn("part", part)
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift"))


def _nested(nodes: DataFrame) -> DataFrame:
    """``tree, size, block, hash, kids`` for each block of ``nodes`` (``tree, size, rank, hash, kids``)."""
    digits = [F.shiftright("rank", 4 * k).bitwiseAND(F.lit(15)).alias(d) for k, d in enumerate(DIGITS)]
    block = F.shiftright("rank", 4 * len(DIGITS)).alias("block")
    rows = nodes.select("tree", "size", block, *digits, "hash", "kids").repartition("tree", "block")
    for k, digit in enumerate(DIGITS):
        run = F.sort_array(F.collect_list(F.struct(digit, "hash", "kids")))
        rows = rows.groupBy("tree", "size", "block", *DIGITS[k + 1:]).agg(run.alias("kids"))
        # A tree that one node was left of has ended below this level.
        rows = rows.withColumn("hash", F.when(F.col("size") > 16 ** k, F.sha2(F.array_join("kids.hash", ""), 256))
                               .otherwise(F.col("kids")[0]["hash"]))
    return rows


def _with_path(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``kids`` of each node, with ``path``: the siblings on its left and right at each level up
    to the root. ``above`` gets ``tree, hash`` of each tree's root and returns ``tree``, the
    path from there and columns to pass on to all its nodes."""
    blocks = stored(_nested(nodes), "blocks-of-leaves")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        tops = above(blocks.select("tree", "hash")).withColumn("block", F.lit(0).cast("long"))
    else:
        upper = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "hash",
                              F.struct("tree", "block").alias("kids"))
        tops = _with_path(upper, above).select("kids.*", "*").drop("kids")
    passed = [c for c in tops.columns if c not in ("tree", "block", "path")]
    rows = blocks.drop("hash").join(stored(tops, "paths-of-blocks"), ["tree", "block"])
    for k in reversed(range(len(DIGITS))):
        rows = rows.select("size", "path", *passed, F.col("kids.hash").alias("run"), F.posexplode("kids").alias("at", "kid"))
        beside = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("left"),
                          F.array_join(F.slice("run", F.col("at") + 2, F.lit(16)), "").alias("right"))
        path = F.when(F.col("size") > 16 ** k, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
        rows = rows.select("size", path.alias("path"), *passed, F.col("kid.kids").alias("kids"))
    return rows.drop("size")


def _groups(roots: DataFrame) -> DataFrame:
    """The tree over the groups' own roots (``tree, hash``)."""
    leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash", F.struct("tree", "hash").alias("kids"))
    end = F.array().cast(PATH)
    found = _with_path(_ranked(leaves, ["group"]), lambda top: top.select("tree", end.alias("path"), F.col("hash").alias("root")))
    return found.select("kids.tree", "path", F.col("kids.hash").alias("subroot"), "root")


def manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
             received: Mapping[str, Column] | None = None) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row of ``docs``.

    ``leaf`` covers ``columns``. Leaves are ordered by id within their group, groups by the
    bytes of their name, nulls first. ``received`` gives values to check against the manifest in
    place of stored ones, by column: ``folded_root`` is computed from them and the stored
    siblings, and ``verified`` says whether it is the root. ``proof_sha256`` is the hash of all
    siblings on the way to the root.

    Null values differ from empty ones. Rows that repeat an id are ordered by their leaf, so
    equal rows get equal leaves and places beside each other. Columns not named take no part.
    An empty table gives no rows, and no root."""
    now = {c: F.col(c) for c in columns} | dict(received or {})
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                         F.col(id_col).alias("id"), leaf_hash([F.col(c) for c in columns]).alias("hash"),
                         leaf_hash([now[c] for c in columns]).alias("got"))
    nodes = _ranked(leaves, ["id", "hash"]).withColumn("kids", F.struct("id", "hash", "got"))
    found = _with_path(nodes, _groups).select("kids.*", "path", "subroot", "root")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("got"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    return found.select("id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
