"""Benchmark items in texts, with made-up items."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import benchmark_leaks as leaks

ITEMS = [prose(i + 1, 30) for i in range(40)]


def plain_scores(text: str) -> list[float]:
    """BM25 of a text against every item, by the formula, divided by the item's own total."""
    items = [Counter(leaks.words_of(t)) for t in ITEMS]
    mean = sum(c.total() for c in items) / len(items)
    words, out = set(leaks.words_of(text)), []
    for item in items:
        weights = {}
        for w, k in item.items():
            df = sum(w in other for other in items)
            idf = math.log(1 + (len(items) - df + 0.5) / (df + 0.5))
            weights[w] = idf * k * 2.2 / (k + 1.2 * (0.25 + 0.75 * item.total() / mean))
        out.append(sum(x for w, x in weights.items() if w in words) / sum(weights.values()))
    return out


def test_search_finds_all_that_reach_the_threshold():
    items = [(i, *leaks.question_and_answer(t, None)) for i, t in enumerate(ITEMS)]
    for block_items in (1, 4, 100):
        index = leaks.ItemIndex(items, block_items=block_items)
        for text in (prose(50, 400), ITEMS[7] + " " + prose(9, 50), "nothing known", ""):
            scores = plain_scores(text)
            for threshold in (0.2, 0.5, 0.9):
                found = dict(index.search(set(leaks.words_of(text)), threshold))
                assert found == pytest.approx({i: x for i, x in enumerate(scores) if x >= threshold})


def test_overlaps_equal_a_plain_count():
    def runs(words):
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    items = [(i, *leaks.question_and_answer(t, a)) for i, (t, a) in enumerate(
        [(ITEMS[0], None), (ITEMS[1], "kettle's 7"), ("one", "two words"), (ITEMS[2], "")])]
    index = leaks.ItemIndex(items)
    cut = ITEMS[0].split()
    text = " ".join([*cut[:12], "unknown", *cut[13:], ITEMS[1], "kettle's 7 two words one"]) + " " + ITEMS[2]
    words = leaks.words_of(text)
    found = {i: shares for i, _, *shares in index.matches(text, 0.1, 0.0)}
    assert found.keys() == {0, 1, 2, 3}
    for i, *parts in items:
        for part, share in zip(parts, found[i]):
            own = {tuple(words[k:k + min(5, len(part))]) for k in range(len(words))}
            assert share == pytest.approx(len(runs(part) & own) / len(runs(part)) if part else 1.0)


def test_leaks(spark):
    half = " ".join(ITEMS[3].split()[:15])
    texts = [*ODD_TEXTS, prose(77, 300) + " " + ITEMS[5].upper() + "! " + prose(78, 100), half, ITEMS[3] + "\n" + ITEMS[9], prose(88, 500)]
    items = spark.createDataFrame([*enumerate(ITEMS), (90, None), (91, ""), (92, "tiny item")], "item_id long, text string")
    n = len(ODD_TEXTS)
    for size in (leaks.INDEX_BYTES, 1000):
        rows = leaks.find_leaks(frame(spark, texts), items, index_bytes=size).collect()
        assert sorted((r.doc_id, r.item_id) for r in rows) == [(n, 5), (n + 2, 3), (n + 2, 9)]
        kept = leaks.without_leaks(frame(spark, texts), items, index_bytes=size).collect()
        assert sorted(r.doc_id for r in kept) == [i for i in range(len(texts)) if i not in (n, n + 2)]
        assert all(min(r.score, r.question_overlap, r.answer_overlap) > 0.99 for r in rows)
    assert leaks.find_leaks(frame(spark, texts), items.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    items = spark.createDataFrame([*enumerate(ITEMS), (90, None), (91, "")], "item_id long, text string")
    texts = [" ".join(t.split()[:k]) for t in ITEMS for k in (18, 24)]
    one, many = ({(r.doc_id, r.item_id): r.score for r in leaks.find_leaks(
        frame(spark, texts), items, threshold=0.3, overlap=0.0, index_bytes=size).collect()} for size in (leaks.INDEX_BYTES, 3000))
    assert one and one == many
