"""Hard negatives for contrastive training: rows of another label that score almost as high
with an anchor as its positives do.

Scores are integer inner products. Before any is computed, angles bound it: each row's angles
to a few reference directions are stored, and by the triangle inequality the angle between an
anchor and a row lies between the difference and the sum of their angles to each reference.
Rows with similar angles form windows; the cosine interval of a window times the norms gives
bounds of its scores, widened by more than rounding can amount to. A window is scored only for
the anchors whose wanted scores it can hold. Vectors without any structure are all about
equally far apart, so there every window is scored; the result is the same.

Rows are dealt out in parts of a bounded size. All anchors stream through each part, and what
a part returns for an anchor is as much as its result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlogs.session import ship_package
from sensorlogs.store import stored

#: Rows of a part and of a window, anchors scored at a time, and reference directions.
PART, WINDOW, ANCHORS, REFERENCES = 1 << 17, 512, 1024, 16
FOUND = "anchor long, positive int, id long, score long"


def integers(vectors: list, scale: int) -> np.ndarray:
    """Rows of integer components; a shorter vector ends in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[:len(v)] = np.floor(scale * np.asarray(v, float))
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def directions(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other: each is the row that is least like those before it."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen, near = [0], np.full(len(unit), -2.0)
    while len(chosen) < min(n, len(unit)):
        near = np.maximum(near, unit @ unit[chosen[-1]])
        chosen.append(int(near.argmin()))
    return unit[chosen]


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each reference. A zero vector has any angle; its scores are zero."""
    vectors, references = _same_width(vectors, references)
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


class Windows:
    """The rows of one part, sorted so that rows with similar angles are neighbours."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray):
        norms, to = angles(vectors, references)
        nearest = to.argmin(1)
        order = np.lexsort((to[np.arange(len(to)), nearest], nearest))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.arange(0, len(ids), WINDOW)
        self.low, self.high = (f.reduceat(to[order], self.starts) for f in (np.minimum, np.maximum))
        self.norms = [f.reduceat(norms[order], self.starts) for f in (np.minimum, np.maximum)]

    def bounds(self, norms: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each anchor (rows) in each window (columns)."""
        least, most = np.zeros((len(to), len(self.starts))), np.full((len(to), len(self.starts)), np.pi)
        for r in range(to.shape[1]):
            own = to[:, r, None]
            least = np.maximum(least, np.maximum(self.low[:, r] - own, own - self.high[:, r]))
            most = np.minimum(most, own + self.high[:, r])
        # Arc cosines are off by up to 1e-7 near 0 and pi.
        cosines = np.cos(np.minimum(most + 1e-6, np.pi)), np.cos(np.maximum(least - 1e-6, 0))
        ends = [norms[:, None] * n * c for n in self.norms for c in cosines]
        slack = 1 + 1e-9 * norms[:, None] * self.norms[1]
        return np.minimum.reduce(ends) - slack, np.maximum.reduce(ends) + slack


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]


def search(rows: Windows, anchors: dict[str, np.ndarray], references: np.ndarray, k: int, percent: int) -> tuple[np.ndarray, ...]:
    """``query, id, score``: the part's first ``k`` rows for each query.

    Without ``caps`` a query is an anchor, and rows of its label are wanted. With them it is an
    anchor's positive, and rows of other labels that score from ``percent`` percent of the cap
    up to the cap are wanted."""
    vectors, mine = _same_width(anchors["vectors"], rows.vectors)
    norms, to = angles(vectors, references)
    lowest, highest = rows.bounds(norms, to)
    caps = anchors.get("caps")
    if caps is None:
        floor = np.full(len(norms), -np.inf)
    else:
        floors = np.where(np.isnan(caps), np.nan, np.ceil(percent * caps / 100))
        floor, ceiling = np.fmin.reduce(floors, axis=1), np.fmax.reduce(caps, axis=1)
    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    for w in np.argsort(-highest.max(0)):
        wanted = highest[:, w] >= floor
        if caps is not None:
            wanted &= lowest[:, w] <= ceiling
        a = np.flatnonzero(wanted)
        if not len(a):
            continue
        at = slice(rows.starts[w], rows.starts[w] + WINDOW)
        scores = vectors[a] @ mine[at].T
        same = anchors["labels"][a, None] == rows.labels[at]
        if caps is None:
            fits = same & (anchors["ids"][a, None] != rows.ids[at])
            i, j = np.nonzero(fits & (scores >= floor[a, None]))
            query = a[i]
        else:
            i, j = np.nonzero(~same & (scores >= floor[a, None]) & (scores <= ceiling[a, None]))
            s = scores[i, j][:, None]
            pick, positive = np.nonzero((s <= caps[a[i]]) & (s >= floors[a[i]]))
            i, j = i[pick], j[pick]
            query = a[i] * caps.shape[1] + positive
        held = [np.concatenate(x) for x in zip(held, (query, rows.ids[at][j], scores[i, j]))]
        keep = best(*held, k)
        held = [x[keep] for x in held]
        if caps is None:  # an anchor with k rows needs no lower score
            full = np.flatnonzero(np.bincount(held[0], minlength=len(norms)) >= k)
            last = np.full(len(norms), np.inf)
            np.minimum.at(last, held[0], held[2])
            floor[full] = last[full]
    return tuple(held)


def _first(rows: DataFrame, anchors: DataFrame, references: np.ndarray, parts: int, k: int, percent: int, scale: int) -> DataFrame:
    """``anchor, positive, id, score``: the first ``k`` rows of each query over all parts."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own, windows = None, [], None
        for batch in batches:
            for now, is_anchor in sorted(set(zip(batch["part"].to_pylist(), batch["is_anchor"].to_pylist()))):
                some = batch.filter(pa.array((np.asarray(batch["part"]) == now)
                                             & (batch["is_anchor"].to_numpy(zero_copy_only=False) == is_anchor)))
                if now != part:
                    part, own, windows = now, [], None
                if not is_anchor:
                    own.append((np.asarray(some["id"]), np.asarray(some["label"]), integers(some["vector"].to_pylist(), scale)))
                    continue
                if windows is None:
                    if not own:
                        continue
                    width = max(v.shape[1] for *_, v in own)
                    windows = Windows(*(np.concatenate(x) for x in list(zip(*own))[:2]),
                                      np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for *_, v in own]), references)
                    own = []
                for start in range(0, len(some), ANCHORS):
                    few = some.slice(start, ANCHORS)
                    asked = {"ids": np.asarray(few["id"]), "labels": np.asarray(few["label"]),
                             "vectors": integers(few["vector"].to_pylist(), scale)}
                    caps, each = few["caps"].to_pylist(), 1
                    if caps[0] is not None:
                        each = max(map(len, caps))
                        asked["caps"] = np.array([[*map(float, c), *[np.nan] * (each - len(c))] for c in caps])
                    query, ids, scores = search(windows, asked, references, k, percent)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.asarray(few["anchor"])[query // each]), pa.array(query % each, pa.int32()),
                         pa.array(ids, pa.int64()), pa.array(scores.astype(np.int64))], ["anchor", "positive", "id", "score"])

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("is_anchor"),
                        F.lit(None).cast("long").alias("anchor"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("caps"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("is_anchor"),
                            "anchor", "id", "label", "vector", "caps")
    found = (dealt.union(asking).repartitionById(parts, "part").sortWithinPartitions("part", "is_anchor")
             .mapInArrow(score, FOUND))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of ``floor(scale * component)``; it has to stay below 2**53.
    An anchor's positives are its first ``positives`` other rows of the same label, by score and
    then by smaller id. For each of them the first ``negatives`` rows of another label are
    returned that score from ``percent`` percent of the positive's score up to all of it.

    Rows without id, label or vector, or with a component that is null or not finite, take no
    part. Vectors may differ in length; missing components are zero. Rows that repeat an id are
    rows of their own but never each other's partners. Other columns are left out."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .where("id is not null and label is not null and vector is not null").where(whole))
    anchors = stored(rows.where("asks").withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    sample = integers([r["vector"] for r in anchors.select("vector").limit(4096).toLocalIterator()], scale)
    references = directions(sample) if len(sample) else np.zeros((1, 1))
    parts = max(spark.sparkContext.defaultParallelism, -(-rows.count() // PART))
    none = F.lit(None).cast("array<long>")
    close = stored(_first(rows, anchors.withColumn("caps", none), references, parts, positives, percent, scale)
                   .select("anchor", F.col("id").alias("positive_id"), "rank", F.col("score").alias("positive_score")), "positives")
    caps = close.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score")))["positive_score"].alias("caps"))
    hard = _first(rows, anchors.join(caps, "anchor"), references, parts, negatives, percent, scale)
    place = F.col("positive") + 1
    paired = hard.select("anchor", place.alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = anchors.select("anchor", F.col("id").alias("anchor_id"))
    return (paired.join(close.withColumnRenamed("rank", "place"), ["anchor", "place"]).join(named, "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
