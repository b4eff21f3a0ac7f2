"""The operators of this package applied to a folder of tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.llm import (benchmark_leaks, bpe_chunks, jaccard_join, line_frequency, packed_ids, quality_rules,
                            repeated_passages, shard_table, simhash, token_counts, warc)
from sensorlogs.sources.tables import Tables

#: Where the training documents are split to.
TRAINING_SHARDS = [f"shard-{i:03d}" for i in range(128)]


def tokenizer_file(name: str) -> str:
    """The text of a file in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of training documents."""
    return Tables(spark, tables_dir).read("documents")


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the boilerplate lines of its source."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return line_frequency.drop_boilerplate_lines(docs).select("doc_id", "text", "n_lines_dropped")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of each document."""
    return shard_table.place(documents(spark, tables_dir).select("doc_id", "source"), TRAINING_SHARDS)


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' token ids written as packed files, and a checksum of each document's
    ids as read back from them."""
    index = packed_ids.write_packed(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"),
                                    vocabulary=50_257, end_id=2)
    placed = packed_ids.with_global_start(index)
    checked = packed_ids.read_packed(placed, "ids_crc32", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return checked.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text and whether it and its source pass the rules."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    measured = quality_rules.apply_host_rules(docs, text_col="text")
    return measured.select("doc_id", *quality_rules.MEASURES, "base_failed", "host_rate", "kept")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages that stand in earlier documents takes from each document."""
    kept = repeated_passages.drop_repeated_passages(documents(spark, tables_dir))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, tables_dir), words=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest document of each group whose texts share most of their five-word runs."""
    return jaccard_join.similar_groups(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return benchmark_leaks.find_leaks(documents(spark, tables_dir), Tables(spark, tables_dir).read("benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's token ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = documents(spark, tables_dir).select("doc_id", "text")
    decoded = bpe_chunks.decode_texts(bpe_chunks.encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written as web archives, and what the record of each says when it is looked
    up by its URL."""
    pages = Tables(spark, tables_dir).read("pages")
    index = warc.write_index(warc.write_archives(pages))
    found = warc.read_records(warc.look_up(index, pages), payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
