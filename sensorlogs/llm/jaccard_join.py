"""Texts that share most of their word n-grams, found by a blocked sparse matrix product.

A text is a row of a 0/1 matrix whose columns are hashed n-grams; the product of two rows is
the number of n-grams both texts have. Two texts reach the similarity only if they share one
of their first few columns, whose number follows from the size of their sets. Columns are
ordered from rare to frequent, so few texts meet there. Texts that meet, directly or through
others, form a family, and only blocks of one family are multiplied: the product adds up
overlaps over one range of columns after another and drops texts of which no pair can still
reach the bound that its sizes set. A block returns links that connect what belongs together,
not all pairs, so a group of thousands of near copies costs few rows.

The order of columns decides the work, not the result. N-grams are first counted over all texts
in ``BINS`` bins of their hashes, and those in a bin that a thousandth of the texts reach come
last. Of the others, those with a hash below ``COUNTED`` are counted one by one and come first,
rare ones before others.

N-grams and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlogs.operators.graph import connected_components
from sensorlogs.session import ship_package
from sensorlogs.store import stored

WORDS, PERCENT = 5, 80
#: Bins that n-grams are counted in, and the texts that a frequent one has at least: so many, and
#: one in so many of all.
BINS, FREQUENT, ONE_IN = 1 << 20, 20, 1000
COUNTED = np.uint64(int(0.4 * 2 ** 64))
#: Texts of a block, and columns multiplied at a time.
BLOCK, COLUMNS = 256, 4096
#: Parts that the texts of one frequent n-gram are dealt to.
PARTS = 32
#: Columns that one task sorts, few enough for its memory.
SORTED = 1_000_000
#: Words of 64 bits that mark the texts to multiply.
MARKS = 1 << 18


def grams(text: str | None, words: int = WORDS) -> np.ndarray:
    """The text's distinct n-grams as sorted hashes, ASCII letters in lower case. Fewer words
    than ``words`` are one n-gram; no words, none."""
    import xxhash
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    size = min(words, len(found))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found, repeat(size)), np.uint64, len(found))
    out = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k:len(hashes) - size + 1 + k]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(out ^ out >> np.uint64(32))


def set_hash(columns: np.ndarray) -> int:
    import xxhash
    return int(np.uint64(xxhash.xxh3_64_intdigest(columns.tobytes())).astype(np.int64))


def columns_to_meet(n: int, percent: int = PERCENT) -> int:
    """Of two sets that reach the similarity, each has a shared element among its first so many."""
    return n - -(-n * percent // 100) + 1


def frequent_grams(docs: DataFrame, words: int) -> np.ndarray:
    """For each bin of n-grams, the power of two of the texts that have one of them if these are
    many, else 0. All texts are counted; copies that one task reads count once."""
    pieces = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, seen = np.zeros(BINS, np.uint32), set()
        for batch in batches:
            for t in batch["text"]:
                own = grams(t.as_py(), words)
                node = set_hash(own)
                if node not in seen:
                    texts[own % np.uint64(BINS)] += np.uint32(1)
                if len(seen) >= 1 << 20:
                    seen.clear()
                seen.add(node)
        yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array([x.tobytes() for x in np.split(texts, pieces)])],
                                         ["piece", "texts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.int64) for x in table["texts"])
        return pa.table({"piece": table["piece"][:1], "texts": [total.tobytes()]})

    found = (docs.select("text").mapInArrow(count, "piece int, texts binary").groupBy("piece")
             .applyInArrow(add, "piece int, texts binary").toArrow().sort_by("piece"))
    if not len(found):
        return np.zeros(BINS, np.uint8)
    texts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in found["texts"]])
    # Rare n-grams fill every bin of a large table; frequent ones stand out from them.
    many = max(FREQUENT, docs.count() / ONE_IN, 4 * texts.mean())
    return np.where(texts >= many, np.log2(np.maximum(texts, 1)), 0).astype(np.uint8)


def first_columns(own: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The set's counted columns; those behind them that are needed in any case; and how many
    of the counted ones are too many."""
    rank = frequent[own % np.uint64(BINS)]
    counted = (rank == 0) & (own < COUNTED)
    spare = int(counted.sum()) - columns_to_meet(len(own), percent)
    others = np.flatnonzero(~counted)
    return own[counted], own[others[np.argsort(rank[others], kind="stable")[:max(0, -spare)]]], spare


def _sets(docs: DataFrame, frequent, words: int, percent: int) -> DataFrame:
    """``id, text_hash, node, n, spare`` of each text: its set's hash and size."""
    @F.arrow_udf("struct<node:long,n:long,spare:long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [grams(t.as_py(), words) for t in texts]
            spare = [first_columns(g, frequent.value, percent)[2] for g in found]
            yield pa.StructArray.from_arrays([pa.array(map(set_hash, found), pa.int64()), pa.array(map(len, found), pa.int64()),
                                              pa.array(spare, pa.int64())], ["node", "n", "spare"])

    return docs.withColumn("set", describe("text")).select("id", F.xxhash64("text").alias("text_hash"), "set.*")


def _columns(docs: DataFrame, frequent, words: int, percent: int) -> DataFrame:
    """``gram, counted, node``: the columns in which each set may have to meet others."""
    kind = pa.struct([("gram", pa.int64()), ("counted", pa.bool_()), ("node", pa.int64())])

    @F.arrow_udf("array<struct<gram:long,counted:boolean,node:long>>")
    def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[int] = set()  # copies of a set meet the same others
        for texts in batches:
            ends, parts = [0], []
            for t in texts:
                own = grams(t.as_py(), words)
                node = set_hash(own)
                if not len(own) or node in seen:
                    ends.append(ends[-1])
                    continue
                if len(seen) >= 1 << 20:
                    seen.clear()
                seen.add(node)
                counted, others, _ = first_columns(own, frequent.value, percent)
                all_ = np.concatenate((counted, others))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(all_.view(np.int64)), pa.array(np.arange(len(all_)) < len(counted)), pa.array(np.full(len(all_), node))],
                    fields=list(kind)))
                ends.append(ends[-1] + len(all_))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(parts) if parts else pa.array([], kind))

    return docs.select(F.inline(first("text")))


def _meetings(docs: DataFrame, sets: DataFrame, frequent, words: int, percent: int) -> DataFrame:
    """``src, dst``: sets that share one of their first columns, each with the least one there."""
    # Columns that are not counted may be in very many texts, so these are dealt to parts.
    part = F.when(F.col("counted"), 0).otherwise(F.pmod("node", F.lit(PARTS))).cast("int")
    there = Window.partitionBy("gram", "part").orderBy("node")
    everyone = there.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = sets.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(most * (int(COUNTED) / 2 ** 64) / SORTED))
    rows = (_columns(docs, frequent, words, percent).withColumn("part", part).repartition(tasks, "gram", "part")
            .withColumn("new", ~F.lag("node").over(there).eqNullSafe(F.col("node")))
            .withColumn("texts", F.count_if("new").over(everyone)).where("new and (texts > 1 or not counted)").drop("new"))
    rows = stored(rows, "shared-columns")
    # Of a set's counted columns, the rarest are needed. Those that no other set has are not in ``rows``.
    own = Window.partitionBy("node")
    counted = rows.where("counted").join(sets.where("spare > 0").select("node", "spare").distinct(), "node", "left")
    needed = (counted.withColumn("place", F.row_number().over(own.orderBy("texts", "gram")))
              .withColumn("all", F.count(F.lit(1)).over(own)).where("place <= all - coalesce(spare, 0)"))
    kept = stored(needed.select("gram", "part", "node").union(rows.where("not counted").select("gram", "part", "node"))
                  .withColumn("least", F.first("node").over(there)), "first-columns")
    # The least set of each part joins the parts of a column. Sets that share many columns mostly
    # have the same least one there, so a large group gives few pairs.
    heads = kept.where("node = least").withColumn("least", F.min("node").over(Window.partitionBy("gram")))
    return (kept.union(heads).select(F.col("least").alias("src"), F.col("node").alias("dst"))
            .where("src != dst").distinct())


def overlaps(left: list[np.ndarray], right: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Whether each set of ``left`` reaches the similarity with each of ``right``: the product
    of both blocks, a range of columns at a time."""
    sizes = [np.array([len(g) for g in side], np.int64) for side in (left, right)]
    everything = np.concatenate([*left, *right])
    columns, column, times = np.unique(everything, return_inverse=True, return_counts=True)
    used = times > 1
    place = np.where(used, np.cumsum(used) - 1, -1)[column]
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    row, place = row[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    # a/(m+n-a) >= p/100 if a*(100+p) >= p*(m+n)
    need = percent * (sizes[0][:, None] + sizes[1][None, :])
    got = np.zeros(need.shape, np.int64)
    rest = [np.bincount(row, minlength=len(left) + len(right))[at] for at in (slice(0, len(left)), slice(len(left), None))]
    alive = (100 + percent) * np.minimum(rest[0][:, None], rest[1][None, :]) >= need
    for start in range(0, int(used.sum()), COLUMNS):
        a, b = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        if not len(a):
            break
        lo, hi = np.searchsorted(place, (start, start + COLUMNS))
        block = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        block[row[lo:hi], place[lo:hi] - start] = 1
        one, two = block[:len(left)], block[len(left):]
        got[np.ix_(a, b)] += (one[a] @ two[b].T).astype(np.int64)
        rest[0] = rest[0] - one.sum(1).astype(np.int64)
        rest[1] = rest[1] - two.sum(1).astype(np.int64)
        alive &= (100 + percent) * (got + np.minimum(rest[0][:, None], rest[1][None, :])) >= need
    return alive


def spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links ``i, j`` of ``linked`` (rows by columns, two sides of a graph) that connect all
    that it connects."""
    rows, cols = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for start in range(linked.shape[0]):
        wave = [start] if rows[start] else []
        rows[start] = False
        while wave:
            ahead = []
            for i in wave:
                for j in np.flatnonzero(linked[i] & cols).tolist():
                    cols[j] = False
                    yield i, j
                    for k in np.flatnonzero(linked[:, j] & rows).tolist():
                        rows[k] = False
                        ahead.append(k)
                        yield k, j
            wave = ahead


def _product(sides: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: links between the sides ``left`` and not ``left`` of each block. Rows
    whose ``left`` is null are on both."""
    def multiply(table: pa.Table) -> pa.Table:
        node, found = np.asarray(table["node"]), [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        a, b = (np.flatnonzero(np.asarray(table["left"].fill_null(side)) == side) for side in (True, False))
        links = list(spanning(overlaps([found[i] for i in a], [found[i] for i in b], percent))) if len(a) and len(b) else []
        src, dst = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"src": node[a[src]], "dst": node[b[dst]]})

    return sides.groupBy("family", "one", "two").applyInArrow(multiply, "src long, dst long").where("src != dst")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("dst", "src")).distinct()


def _grouped(edges: DataFrame) -> DataFrame:
    edges = _both_ways(edges)
    return connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``text_hash`` is not in ``wanted``. The marks take
    4 MB whatever the number of texts, so no text has to move to be left out."""
    place, bit = F.pmod(F.shiftright("text_hash", 6), F.lit(MARKS)).cast("int"), F.expr("shiftleft(1L, cast(text_hash & 63 as int))")
    marks = wanted.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("marks"))
    return (texts.withColumn("place", place).join(F.broadcast(marks), "place")
            .where(F.col("marks").bitwiseAND(bit) != 0).drop("place", "marks"))


def links(docs: DataFrame, sets: DataFrame, frequent, words: int, percent: int) -> DataFrame:
    """``src, dst`` between different sets, enough to reach whatever all links reach."""
    met = stored(_meetings(docs, sets, frequent, words, percent), "sets-that-meet")
    families = stored(_grouped(met).withColumnRenamed("component", "family"), "families")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    sized = families.groupBy("family").agg(F.count(F.lit(1)).alias("size")).select("family", blocks.alias("blocks"))
    dealt = families.join(sized, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    @F.arrow_udf("binary")
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([grams(t.as_py(), words).tobytes() for t in texts], pa.binary())

    wanted = stored(sets.join(dealt, "node").groupBy("node", "family", "blocks", "block").agg(F.min("text_hash").alias("text_hash")),
                    "wanted-texts")
    texts = _marked(docs.select("text", F.xxhash64("text").alias("text_hash")), wanted).join(wanted, "text_hash")
    matrix = stored(texts.dropDuplicates(["node"]).select("node", "family", "blocks", "block", rows("text").alias("grams")), "matrix-rows")

    # Each block with itself and, in a family of several, with the next one.
    own = F.array(F.struct("block", F.col("block").alias("other"), F.lit(None).cast("boolean").alias("left")))
    after = F.pmod(F.col("block") + 1, F.col("blocks"))
    previous = F.pmod(F.col("block") - 1, F.col("blocks"))
    near = F.array(F.struct("block", after.alias("other"), F.lit(True).alias("left")),
                   F.struct(previous.alias("block"), F.col("block").alias("other"), F.lit(False).alias("left")))
    sides = F.when(F.col("blocks") > 1, F.concat(own, near)).otherwise(own)
    first = stored(_product(matrix.withColumn("side", F.explode(sides)).select(
        "family", F.col("side.block").alias("one"), F.col("side.other").alias("two"), "side.left", "node", "grams"), percent), "links")
    large = matrix.where("blocks > 1")
    if large.isEmpty():
        return first
    # What is still apart from the largest group of its family meets all blocks.
    joined = _grouped(first)
    placed = stored(large.select("node", "family", "blocks").join(joined, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "placed-sets")
    most = (placed.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("most")))
    apart = placed.join(most, "family").where("component != most")
    several = apart.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("groups"))
    group = F.pmod(F.xxhash64("node", F.lit(1)), "groups").cast("int")
    queries = (large.join(apart.select("node"), "node", "left_semi").join(several, "family")
               .select("family", group.alias("one"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("two"),
                       F.lit(True).alias("left"), "node", "grams"))
    others = large.join(several, "family").select(
        "family", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("one"), F.col("block").alias("two"),
        F.lit(False).alias("left"), "node", "grams")
    return first.union(stored(_product(queries.union(others), percent), "links-of-the-rest"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """``id, n_shingles, component_id`` for each row: the size of its set of word n-grams, and
    the smallest id that can be reached over texts whose sets have at least ``percent`` percent
    of their union in common, its own included.

    Null texts and texts without words have an empty set and are linked with nothing, not even
    each other. Repeated rows stay repeated. A null id stays, and is never the smallest unless
    its group has no other. Other columns are left out."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_grams(docs, words))
    sets = stored(_sets(docs, frequent, words, percent), "sets")
    full = sets.where("n > 0")
    groups = _grouped(links(docs, full, frequent, words, percent))
    least = stored(full.groupBy("node").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
                   .join(groups, "node", "left"), "smallest-ids")
    joined = least.where("component is not null")
    reached = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    # Texts on their own reach only themselves, so only the others are joined.
    several = (joined.join(reached, "component").select("node", "component_id")
               .union(least.where("component is null and copies > 1").select("node", "least")))
    groups = stored(several.withColumn("grouped", F.lit(True)), "groups-of-sets")
    found = F.when((F.col("n") > 0) & F.col("grouped"), F.col("component_id")).otherwise(F.col("id"))
    return sets.join(groups, "node", "left").select("id", F.col("n").alias("n_shingles"), found.alias("component_id"))
