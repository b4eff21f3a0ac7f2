"""Token counts of whole texts without shuffling a single word.

Two tiers serve the look-ups, both on the map side. The first is a compact table of
frequent words and their token counts, broadcast to every executor. It is taken from the
tokenizer's vocabulary, whose entries are the strings that were frequent when it was made,
so its size is bounded by the vocabulary and no pass over the texts is needed. The second
is a cache in each Python worker for the words that the table lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.llm.word_cache import load_tokenizer, splits_at_spaces, worker_cache
from sensorlogs.session import ship_package


def frequent_word_counts(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are a word after a space. At most
    one entry for each id of the vocabulary."""
    if not splits_at_spaces(tokenizer_json):
        return {}
    tokenizer = load_tokenizer(tokenizer_json)
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    words = sorted({e[1:] for e in entries if e[:1] == " " and e[1:] and "�" not in e
                    and not any(c.isspace() for c in e[1:])})
    encoded = tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(words, encoded, strict=True)}


def count_tokens(docs: DataFrame, tokenizer_json: str, text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of each whole text.

    Tokens are those the ``tokenizers`` library gives, without added begin or end tokens;
    the strings of special tokens inside a text count as the library's default has it. A
    null text counts as empty: 0 bytes, 0 tokens. Repeated rows stay repeated. Columns of
    ``docs`` named like an output are replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast((tokenizer_json, frequent_word_counts(tokenizer_json)))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, frequent = table.value
        cache = worker_cache(tokenizer, len, frequent)
        for texts in batches:
            yield pa.array([sum(cache.values(t.as_py() or "")) for t in texts], pa.int64())

    return (docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
        "n_tokens": n_tokens(F.col(text_col))})
        .withColumn("over_limit", F.col("n_tokens") > limit))
