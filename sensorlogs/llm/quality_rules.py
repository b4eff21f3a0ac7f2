"""Quality rules of single texts, and of the hosts they come from.

Each text is measured and judged by four rules. Too few words, or too many words inside
repeated runs of three, reject a text by itself. Many symbols or repeated lines do not: tables
and code have them too. But a host whose texts mostly fail any one of the rules is not worth
reading, so failures are added up by host and rule. A host with few documents says little about
itself; its rates are shrunk towards those of all hosts by a beta prior, fitted for each rule to
the hosts' own rates. Documents of hosts above a given rate are rejected even if they pass by
themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlogs.session import ship_package
from sensorlogs.store import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\f\v"


def rules() -> dict[str, Column]:
    """What each rule rejects: under 50 words, over half of the words in repeated runs, over
    one symbol for ten words, over 30% of the lines repeated."""
    return {"few_words": F.col("n_words") < 50,
            "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
            "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
            "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")}


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """Of one text: words (runs without the six ASCII blanks), their characters, symbols,
    lines with a word that equal an earlier line, words inside three-word runs that occur more
    than once, and all lines with a word."""
    words = text.encode().split()
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    repeated = 0
    if len(seen) < len(runs):
        end = 0
        for i, run in enumerate(runs):
            if seen[run] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text and ``base_failed``: fewer than 50
    words, or over half of them in repeated runs. A null text has no words."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [measure(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(len(MEASURES))], list(MEASURES))

    out = docs.withColumn("_measures", measures(F.col(text_col)))
    out = out.withColumns({m: F.col(f"_measures.{m}") for m in MEASURES}).drop("_measures")
    return out.withColumn("base_failed", rules()["few_words"] | rules()["repeated_words"])


def host_rates(measured: DataFrame, failed: Mapping[str, Column], host_col: str = "source") -> DataFrame:
    """``host, n_docs`` and, for each rule in ``failed``, a column with the share of the host's
    documents that fail it, shrunk by a beta prior.

    The prior's mean is the share of all documents that fail the rule. Its weight follows from
    how much more the hosts' rates scatter than chance alone explains (method of moments); if
    they don't, every host gets the common rate."""
    hosts = (measured.groupBy(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
             .agg(F.count(F.lit(1)).alias("n_docs"), *[F.count_if(c).alias(r) for r, c in failed.items()]))
    n, k, nn = F.sum("n_docs"), F.count(F.lit(1)), F.sum(F.pow("n_docs", F.lit(2)))
    priors = []
    for r in failed:
        mean = F.try_divide(F.sum(r), n)
        spread = F.sum(F.pow(r, F.lit(2)) / F.col("n_docs")) - n * mean * mean  # between hosts, weighted by documents
        variance = F.try_divide(spread - (k - 1) * mean * (1 - mean), n - F.try_divide(nn, n))
        strength = F.when(variance > 0, F.greatest(mean * (1 - mean) / variance - 1, F.lit(0.0)))
        priors.append(F.struct(mean.alias("mean"), strength.alias("strength")).alias(r))
    prior = hosts.agg(*priors).first()  # two numbers for each rule
    shrunk = [F.lit(prior[r]["mean"]) if prior[r]["strength"] is None else
              (F.col(r) + prior[r]["strength"] * prior[r]["mean"]) / (F.col("n_docs") + prior[r]["strength"]) for r in failed]
    return hosts.select("host", "n_docs", *[x.cast("double").alias(r) for r, x in zip(failed, shrunk)])


def apply_host_rules(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     max_rate: float = 0.5) -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``host_rate`` (the highest of the host's
    shrunk rates) and ``kept``: false for texts that fail by themselves, and for all texts of
    hosts that fail any one rule at a rate above ``max_rate``.

    The texts are read and measured once; a written table then serves both the rates and the
    verdicts. Rows without a host form one host. Repeated rows stay repeated and count each;
    columns named like an output are replaced."""
    outputs = {*MEASURES, "base_failed", "host_rate", "kept"}
    measured = stored(measure_texts(docs.drop(*(outputs - {host_col, text_col})), text_col), "measured-texts")
    rates = host_rates(measured, rules(), host_col).select(F.col("host").alias("_host"),
                                                           F.greatest(*rules()).alias("host_rate"))
    return (measured.join(rates, F.coalesce(F.col(host_col).cast("string"), F.lit("")) == F.col("_host"), "left")
            .drop("_host").withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_rate)))
