"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; between stages the
documents are written to the cluster's shared folder. All but the last return the columns of
``documents``. A text that a stage changes gets a new ``n_chars``.

Ids may be null or repeated; no stage takes rows for one another because of them. Extra columns
pass through, also those named like an operator's outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlogs.llm import benchmark_leaks, bpe_chunks, line_frequency, quality_rules, simhash
from sensorlogs.llm.jobs import documents, tokenizer_file
from sensorlogs.sources.tables import Tables
from sensorlogs.store import stored


def _aside(docs: DataFrame, used: tuple[str, ...], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of ``docs``, in which only the ``used`` columns keep their names
    meanwhile, so that none is taken for an output."""
    names = {c: f"_aside_{i}" for i, c in enumerate(docs.columns) if c not in used}
    out = operator(docs.withColumnsRenamed(names))
    return out.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out texts that fail the quality rules, by themselves or with their source. Null
    and empty texts fail; repeated rows stay or go together."""
    return _aside(docs, ("source", "text"), lambda d: quality_rules.apply_host_rules(d).where("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes the boilerplate lines of each source out of its texts. Null texts stay null, and
    rows without a source count as one source."""
    out = _aside(docs, ("source", "text"), line_frequency.drop_boilerplate_lines)
    return out.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, that with the smallest id.

    Ids may be null or repeated, so each row gets a number, which is stored with it: counted
    again, the rows could get other numbers."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash.near_duplicates(numbered.select(key.alias("key"), "text"), id_col="key", words=3)
    first = groups.where("id = component_id").select("id._row")
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that contain an item of the benchmark. Equal texts go or stay
    together, whatever their ids; null texts contain nothing and stay."""
    return benchmark_leaks.without_leaks(docs, Tables(spark, tables_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids (little-endian 32-bit integers) and their number; none for a
    null or empty text."""
    encoded = bpe_chunks.encode_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
