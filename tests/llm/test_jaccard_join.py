"""Similarity groups against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorlogs.llm import jaccard_join

SCHEMA = "doc_id long, text string, n long, component string"


def brute_force(rows, words=5, percent=80):
    sets = []
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append((i, {tuple(w[k:k + words]) for k in range(max(len(w) - words, 0) + 1)} if w else set()))
    group = list(range(len(sets)))
    for a, (_, s) in enumerate(sets):
        for b, (_, t) in enumerate(sets[:a]):
            if s and t and 100 * len(s & t) >= percent * len(s | t) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, sets):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, len(s), least.get(g) if s else i) for g, (i, s) in zip(group, sets)), key=str)


def varied(draw, words, changes):
    out = list(words)
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"w{draw.randrange(10**6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    page = [[f"p{k}-{i}" for i in range(60)] for k in range(6)]
    notice = " ".join(f"notice{i}" for i in range(30))
    texts = [varied(draw, draw.choice(page), draw.randrange(5)) for _ in range(150)]
    texts += [varied(draw, page[0], draw.randrange(4)) for _ in range(120)]           # one large group
    texts += [f"{notice} {varied(draw, [f'own{k}'] * 1 + [f'o{k}-{i}' for i in range(40)], 0)}" for k in range(90)]
    texts += [None, "", " \n\t", "One", "one", "one two three", "One two  THREE", "é É", "é é", texts[0], texts[0].upper()]
    texts += [" ".join(f"long{i}" for i in range(30_000)), " ".join(f"long{i}" for i in range(29_000))]
    draw.shuffle(texts)
    return [(i, t, 7, "x") for i, t in enumerate(texts)] + [(3, texts[3], 7, "x"), (None, texts[5], 7, "x"), (None, "alone here", 7, "x")]


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 16])
def test_equals_brute_force(spark, rows, monkeypatch, block):
    """Also where a family takes many blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA))
    want = brute_force(rows)
    assert got.columns == ["id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert len({c for _, _, c in want}) < len(want) - 100


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_product_over_several_ranges_of_columns():
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 1 << 60, 9000, dtype=np.uint64))
    sets = [np.sort(draw.choice(base, int(len(base) * share), replace=False)) for share in (1, .95, .9, .82, .7, .3, .001)]
    want = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert jaccard_join.overlaps(sets, sets).tolist() == want


def test_spanning_links_connect_what_all_links_connect():
    linked = np.zeros((5, 4), bool)
    linked[[0, 0, 1, 1, 2, 4], [0, 1, 1, 0, 2, 2]] = True
    assert sorted(jaccard_join.spanning(linked)) == [(0, 0), (0, 1), (1, 0), (2, 2), (4, 2)]


def test_frequent_grams_are_counted_over_all_texts(spark):
    """Here in 30 of 30,000 texts, of which a part would show too few."""
    texts = [(f"t{i} u{i} v{i} w{i} x{i}" + (" one two three four five" if i % 1000 == 0 else ""),) for i in range(30_000)]
    bins = jaccard_join.frequent_grams(spark.createDataFrame(texts, "text string"), 5)
    assert bins[jaccard_join.grams("one two three four five") % np.uint64(jaccard_join.BINS)].tolist() == [4]
    assert np.count_nonzero(bins) < 10


def test_texts_without_a_partner_are_left_out_before_they_move(spark):
    texts = spark.range(20_000).selectExpr("id", "xxhash64(id) as text_hash")
    wanted = texts.where("id % 100 = 0")
    marked = jaccard_join._marked(texts, wanted)
    assert marked.join(wanted, "id", "left_semi").count() == 200
    assert marked.count() < 250
    assert "Exchange hashpartitioning(text_hash" not in marked._jdf.queryExecution().toString()
