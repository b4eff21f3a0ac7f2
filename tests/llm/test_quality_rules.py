"""Text measures against a plain count, and the rates of hosts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import quality_rules


def plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside), len(lines))


def test_measures(spark):
    texts = [*ODD_TEXTS, "a a a a", "a b c x a b c", "p q r p q r p q # $ |", prose(5, 200), prose(5, 60) + "\n" + prose(5, 60)]
    rows = quality_rules.apply_host_rules(frame(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r[m] for m in quality_rules.MEASURES) for r in rows] == [plain(t or "") for t in texts]
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def hosts(spark, failed_of: dict):
    rows = [(h, k < f) for h, (f, n) in failed_of.items() for k in range(n)]
    return {r.host: r.rate for r in quality_rules.host_rates(
        spark.createDataFrame(rows, "source string, bad boolean"), {"rate": F.col("bad")}).collect()}


def test_small_hosts_are_shrunk_towards_the_common_rate(spark):
    rates = hosts(spark, {"bad": (95, 100), "tiny": (1, 1), None: (5, 100), "good": (5, 100), "fine": (8, 100)})
    assert rates["bad"] > 0.9 and rates["good"] < 0.1 and rates[""] < 0.1
    assert rates["good"] < rates["tiny"] < 1


def test_rates_follow_the_formula(spark):
    failed_of = {"a": (9, 10), "b": (30, 100), "c": (5, 100), "d": (1, 1), "e": (0, 40)}
    n, f = sum(x for _, x in failed_of.values()), sum(x for x, _ in failed_of.values())
    mean = f / n
    spread = sum(size * (bad / size - mean) ** 2 for bad, size in failed_of.values())
    chance = (len(failed_of) - 1) * mean * (1 - mean)
    variance = (spread - chance) / (n - sum(size ** 2 for _, size in failed_of.values()) / n)
    strength = mean * (1 - mean) / variance - 1
    expected = {h: (bad + strength * mean) / (size + strength) for h, (bad, size) in failed_of.items()}
    assert strength > 0 and hosts(spark, failed_of) == pytest.approx(expected)


def test_a_host_that_fails_one_rule_goes(spark):
    lines = "\n".join(["read more here"] * 9)  # repeated lines, in few of a text's words
    rows = [(i, prose(i % 90 + 1, 80) + ("\n" + lines if i % 10 else ""), "lists") for i in range(100)]
    rows += [(100 + i, prose(i % 90 + 1, 80) + (" $ # |" * 5 if i % 10 else ""), "symbols") for i in range(100)]
    rows += [(200 + i, prose(i % 90 + 1, 80) + (" $ # |" * 5 if i % 10 == 0 else ""), "good") for i in range(100)]
    judged = quality_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("base_failed").count() == 0
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(200, 300))


def test_hosts_that_differ_by_chance_share_one_rate(spark):
    assert set(hosts(spark, {"a": (1, 10), "b": (1, 10)}).values()) == {0.1}


def test_documents_of_a_failing_host_go(spark):
    rows = [(i, prose(i % 90 + 1, 80) if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(100 + i, prose(i % 90 + 1, 80), "good") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.apply_host_rules(docs).where("kept").collect()}
    assert kept == set(range(100, 200))
    assert quality_rules.apply_host_rules(docs.limit(0)).count() == 0
