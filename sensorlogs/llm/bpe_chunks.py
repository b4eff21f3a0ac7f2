"""Byte-level BPE by ranks, for texts of any length.

A long text is cut into overlapping chunks, and the chunks are split into pre-tokens side
by side. A chunk may begin inside a pre-token, but its boundaries soon fall on those of the
chunk before. The text is stitched at the first boundary that both find in their overlap,
and the pieces between the stitches are encoded side by side. Decoding joins the bytes of
the ids. Texts of one chunk are encoded where they are, without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.session import ship_package
from sensorlogs.store import stored

#: Splits a text into pre-tokens; a property of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 4_096  # characters

_PRE_TOKENS = regex.compile(PATTERN)
_OWN: dict = {}


def encoding(ranks_text: str):
    """The encoder and decoder for a rank file's text; kept by each Python worker."""
    import tiktoken
    if ranks_text not in _OWN:
        ranks = {base64.b64decode(token): int(rank) for token, rank in
                 (line.split() for line in ranks_text.splitlines() if line)}
        _OWN[ranks_text] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _OWN[ranks_text]


def encode_piece(ranks_text: str, text: str) -> bytes:
    """The ids of a text as little-endian 32-bit integers."""
    return np.array(encoding(ranks_text).encode_ordinary(text), "<u4").tobytes()


def decode(ranks_text: str, ids: bytes) -> bytes:
    """The bytes that the ids stand for."""
    return encoding(ranks_text).decode_bytes(np.frombuffer(ids, "<u4").tolist())


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Where pre-tokens found in ``text`` begin, from ``start`` up to ``end``. Only those at
    a space between two other characters count: there, a piece can end without changing how
    the text before it is split."""
    return [m.start() for m in _PRE_TOKENS.finditer(text)
            if start <= m.start() < end and m.start() and text[m.start()] == " "
            and not text[m.start() - 1].isspace() and not text[m.start() + 1:m.start() + 2].isspace()]


def stitches(heads: list[list[int]], tails: list[list[int]], length: int) -> list[int]:
    """Where the pieces of a text begin and end. ``heads[k]`` and ``tails[k]`` are the
    boundaries that chunk ``k`` finds in its overlaps with the chunks before and after it.
    Two chunks that share no boundary stay in one piece; each cut is valid by itself."""
    cuts = [0]
    for tail, head in zip(tails, heads[1:]):
        common = set(tail) & set(head)
        if common:
            cuts.append(min(common))
    return [*cuts, length]


def encode_texts(docs: DataFrame, ranks_text: str, text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole text as little-endian 32-bit
    integers in a binary column. No special tokens are added or recognised.

    A null or empty text has no ids. Equal long texts are encoded once; repeated rows stay
    repeated. A column named ``ids`` is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(ranks_text)
    docs = docs.drop("ids")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([encode_piece(ranks.value, t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("head array<int>, tail array<int>")
    def overlaps(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.int32())
        for texts, starts in batches:
            heads, tails = [], []
            for text, start in zip(texts.to_pylist(), starts.to_pylist(), strict=True):
                found = boundaries(text, 0, len(text))
                heads.append([start + b for b in found if b < overlap])
                tails.append([start + b for b in found if b >= chunk])
            yield pa.StructArray.from_arrays([pa.array(heads, kind), pa.array(tails, kind)], ["head", "tail"])

    @F.arrow_udf("array<int>")
    def cut(heads: pa.Array, tails: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array([stitches(*x) for x in zip(heads.to_pylist(), tails.to_pylist(), lengths.to_pylist())],
                        pa.list_(pa.int32()))

    length = F.coalesce(F.char_length(text_col), F.lit(0))
    short = docs.where(length <= chunk + overlap).withColumn("ids", encode(F.col(text_col)))
    long = docs.where(length > chunk + overlap)
    texts = stored(long.groupBy(F.sha2(text_col, 256).alias("_key")).agg(F.first(text_col).alias("_text")), "long-texts")
    starts = texts.withColumn("_start", F.explode(F.sequence(F.lit(0), F.char_length("_text") - 1, F.lit(chunk))))
    chunks = starts.select("_key", "_start", F.substr("_text", F.col("_start") + 1, F.lit(chunk + overlap)).alias("_part"))
    ends = (chunks.repartition("_key", "_start").withColumn("_ends", overlaps("_part", "_start"))
            .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_start", "_ends.head", "_ends.tail"))).alias("_at")))
    cuts = (texts.join(ends, "_key")
            .withColumn("_cuts", cut(F.col("_at.head"), F.col("_at.tail"), F.char_length("_text"))))
    pieces = cuts.select("_key", "_text", "_cuts", F.posexplode(F.slice("_cuts", F.lit(1), F.size("_cuts") - 1)).alias("_n", "_from"))
    pieces = pieces.select("_key", "_n", F.substr("_text", F.col("_from") + 1,
                                                  F.element_at("_cuts", F.col("_n") + 2) - F.col("_from")).alias("_piece"))
    encoded = (pieces.repartition("_key", "_n").select("_key", "_n", encode("_piece").alias("_ids"))
               .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_n", "_ids"))).alias("_all"))
               .select("_key", F.aggregate("_all", F.lit(b""), lambda a, x: F.concat(a, x["_ids"])).alias("ids")))
    return short.unionByName(long.withColumn("_key", F.sha2(text_col, 256)).join(encoded, "_key").drop("_key"))


def decode_texts(encoded: DataFrame, ranks_text: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that each row's ids stand for (null for null)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(ranks_text)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array([None if (x := r.as_py()) is None else decode(ranks.value, x) for r in rows], pa.binary())

    return encoded.withColumn("decoded", bytes_of(F.col(ids_col)))
