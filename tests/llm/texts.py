"""Made-up texts for the tests of text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and harbour lantern 12 kettle's meadow, copper; drift? Ünïcode 東京 slow--quick".split()

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a  b", " lead", "trail ", "tab\tand\x0bmore \x1c odd space",
    "line one\nline two \n line three\n\nline one", "x" * 3000, "ab " * 2000, "<|endoftext|> and <|endoftext|>",
    "it's we'll 3.14 --- !!", "née 東京 🙂🙂 Ünïcodé ࢏ new", "  sep 　wide",
]


def prose(seed: int, n: int) -> str:
    """``n`` words that follow from ``seed``."""
    return " ".join(WORDS[(seed * 7919 + i * i * 31 + i * seed) % len(WORDS)] + str((seed * i) % 97) for i in range(n))


def frame(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """Documents with the given texts, three sources, and columns that clash with outputs."""
    rows = [(first_id + i, t, f"s{i % 3}" if i % 5 else None, "kept?", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, n_tokens long")
