"""Training texts that contain items of a benchmark.

The items are the indexed side: an inverted index of their words with BM25 weights, in
blocks of items that each keep the highest weight of every word. Every training text is a
query. Adding up the block maxima of its words bounds what any item in a block can score, so
most blocks are skipped without reading their postings (block-max WAND, a block at a time).
Items that reach the threshold are then verified word by word: the text must share
five-word shingles with both the item's question and its answer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.session import ship_package
from sensorlogs.store import stored

BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
SHINGLE = 5
#: Bytes of items in one index. A larger benchmark is split over several, one after another.
INDEX_BYTES = 16 << 20

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """A text's words in lower case, without punctuation."""
    return _WORD.findall((text or "").lower())


def run_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """The distinct 64-bit hashes of all runs of ``length`` word numbers, in ascending order.
    Runs with a negative number, an unknown word, are left out."""
    n = len(numbers) - length + 1
    if length < 1 or n < 1:
        return np.empty(0, np.uint64)
    unknown = np.cumsum(np.append(0, numbers < 0))
    starts = np.flatnonzero(unknown[length:] == unknown[:n])
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = (out ^ (numbers[starts + k].astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _share(runs: np.ndarray, own: np.ndarray) -> float:
    """The share of ``runs`` that stand in ``own``, which is in ascending order."""
    if not len(own):
        return 0.0
    return float((own[np.minimum(np.searchsorted(own, runs), len(own) - 1)] == runs).mean())


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``starts[0]`` to ``ends[0]`` (without), then the next range, and so on, in one array."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def question_and_answer(item: str, answer: str | None) -> tuple[list[str], list[str]]:
    """An item's two parts. Without an answer of its own, the last third of its words is
    taken for it."""
    words = words_of(item)
    if answer is not None:
        return words, words_of(answer)
    cut = len(words) - len(words) // 3
    return words[:cut], words[cut:]


class ItemIndex:
    """Inverted index over ``(item_id, question words, answer words)``.

    An item's BM25 weights are divided by their sum, so a text with all its words scores 1.
    If these are only some of a benchmark's items, ``whole`` tells of all of them how many have
    words, their mean number of words, and how many contain each word that occurs here.

    Everything lies in flat arrays: the postings sorted by word and item, where each block of
    a word's postings starts, and the hashes of the items' shingles."""

    def __init__(self, items: Iterable[tuple[int, list[str], list[str]]], block_items: int = BLOCK_ITEMS,
                 whole: tuple[int, float, dict[str, int]] | None = None):
        found: dict[str, int] = {}
        self.items, parts, numbers = [], [0], array("q")
        for item, *both in items:
            if any(both):
                self.items.append(item)
                for words in both:
                    numbers.extend(found.setdefault(w, len(found)) for w in words)
                    parts.append(len(numbers))
        # Words are numbered in alphabetical order, so weights add up alike in every index.
        names = sorted(found)
        self.words = {w: k for k, w in enumerate(names)}
        renumbered = np.empty(len(names), np.int64)
        renumbered[[found[w] for w in names]] = np.arange(len(names))
        words = renumbered[np.frombuffer(numbers, np.int64)] if numbers else np.empty(0, np.int64)

        runs = [words[a:b] for a, b in zip(parts, parts[1:])]
        self.run_lengths = [min(SHINGLE, len(r)) for r in runs]
        hashes = [run_hashes(r, n) for r, n in zip(runs, self.run_lengths)]
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.hashes_at = np.cumsum([0, *map(len, hashes)])

        n_items, n_words = len(self.items), max(1, len(names))
        sizes = np.diff(np.array(parts)[::2])
        pairs, times = np.unique(words * n_items + np.repeat(np.arange(n_items), sizes), return_counts=True)
        word, self.item = pairs // max(1, n_items), pairs % max(1, n_items)
        n, mean, df = whole or (n_items, sizes.mean() if n_items else 1.0, None)
        df = np.bincount(word, minlength=n_words) if df is None else np.array([df[w] for w in names])
        norm = K1 * (1 - B + B * sizes[self.item] / mean)
        weight = np.log(1 + (n - df[word] + 0.5) / (df[word] + 0.5)) * times * (K1 + 1) / (times + norm)
        self.weight = weight / np.bincount(self.item, weight, n_items)[self.item]

        self.n_blocks = -(-n_items // block_items)
        block = word * max(1, self.n_blocks) + self.item // block_items
        blocks, at = np.unique(block, return_index=True)
        self.block, self.block_at = blocks % max(1, self.n_blocks), np.append(at, len(block))
        self.block_max = np.maximum.reduceat(self.weight, at) if len(at) else self.weight
        self.word_at = np.searchsorted(blocks // max(1, self.n_blocks), np.arange(len(names) + 1))

    def search(self, words: set[str], threshold: float) -> list[tuple[int, float]]:
        """Positions and scores of all items that reach the threshold. Only the postings of
        blocks that can hold such an item are read."""
        known = np.array(sorted(self.words[w] for w in words if w in self.words), np.int64)
        listed = _ranges(self.word_at[known], self.word_at[known + 1])
        bound = np.bincount(self.block[listed], self.block_max[listed], self.n_blocks)
        listed = listed[bound[self.block[listed]] >= threshold - 1e-9]
        if not len(listed):
            return []
        read = _ranges(self.block_at[listed], self.block_at[listed + 1])
        scores = np.bincount(self.item[read], self.weight[read], len(self.items))
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold - 1e-9)]

    def matches(self, text: str, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """``item_id, score, question overlap, answer overlap`` of verified items."""
        words = words_of(text)
        candidates = self.search(set(words), threshold)
        if not candidates:
            return []
        numbers = np.array([self.words.get(w, -1) for w in words], np.int64)
        own: dict[int, np.ndarray] = {}  # the text's runs by their length
        out = []
        for position, score in candidates:
            shares = []
            for part in (2 * position, 2 * position + 1):
                n, runs = self.run_lengths[part], self.hashes[self.hashes_at[part]:self.hashes_at[part + 1]]
                if n and n not in own:
                    own[n] = run_hashes(numbers, n)
                shares.append(_share(runs, own[n]) if n else 1.0)
            if min(shares) >= overlap:
                out.append((self.items[position], score, *shares))
        return out


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text", answer_col: str | None = None,
               index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap``: every item that a whole
    text contains, by at least ``overlap`` of the shingles of question and answer.

    ``threshold`` is the share of an item's BM25 weight that a text must reach to be
    verified; it lies well below what an overlap of 0.8 leaves. Items without words match
    nothing, texts without words neither; repeated rows on either side give repeated matches."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = [texts.select("doc_id", F.explode(_matches(index, threshold, overlap)("text")).alias("_m")).select("doc_id", "_m.*")
             for index in _indexes(items, answer_col, index_bytes)]
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8, text_col: str = "text",
                  answer_col: str | None = None, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The rows of ``docs`` whose texts contain no item, by the measure of :func:`find_leaks`.
    Each row is judged where it lies, without a join; null and empty texts stay."""
    for index in _indexes(items, answer_col, index_bytes):
        docs = docs.where(F.size(_matches(index, threshold, overlap)(F.col(text_col))) == 0)
    return docs


def _indexes(items: DataFrame, answer_col: str | None, index_bytes: int) -> Iterator:
    """Broadcast indexes that together hold all items, each of about ``index_bytes`` of them."""
    spark = items.sparkSession
    ship_package(spark)
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = items.select(F.col("item_id").cast("long"), F.col("text"), answer.alias("answer"))
    size = rows.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    parts = size // index_bytes + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    if parts > 1:
        words = stored(_item_words(rows), "benchmark-words")
        n, mean = words.agg(F.count(F.lit(1)), F.avg("n_words")).first()
        each = words.select("part", F.explode("words").alias("word"))
        frequencies = stored(each.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "benchmark-word-frequencies")
    for part in range(parts):
        own = rows.where(F.col("part") == part).collect()
        whole = None
        if parts > 1:
            here = each.where(F.col("part") == part).select("word").distinct()
            whole = n, mean, dict(map(tuple, frequencies.join(here, "word", "left_semi").select("word", "n").collect()))
        yield spark.sparkContext.broadcast(
            ItemIndex(((r.item_id, *question_and_answer(r.text, r.answer)) for r in own), whole=whole))


def _item_words(items: DataFrame) -> DataFrame:
    """``part, n_words, words`` of each item that has words: their number and the distinct ones."""
    @F.arrow_udf("struct<n_words: long, words: array<string>>")
    def found(texts: pa.Array, answers: pa.Array) -> pa.Array:
        words = [words_of(t.as_py()) + words_of(a.as_py()) for t, a in zip(texts, answers)]
        return pa.StructArray.from_arrays([pa.array([len(w) for w in words], pa.int64()),
                                           pa.array([sorted(set(w)) for w in words], pa.list_(pa.string()))],
                                          ["n_words", "words"])

    return items.select("part", found("text", "answer").alias("_w")).select("part", "_w.*").where("n_words > 0")


def _matches(index, threshold: float, overlap: float):
    """A function of a text column: the items that each text contains."""
    @F.arrow_udf("array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                   ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
        names = [f.name for f in kind.value_type]
        for texts in batches:
            yield pa.array([[dict(zip(names, m)) for m in index.value.matches(t.as_py() or "", threshold, overlap)]
                            for t in texts], kind)

    return leaks
