"""Shard placement: even, stable and complete."""

from __future__ import annotations

from collections import Counter

import pytest
from texts import frame

from sensorlogs.llm import shard_table

NAMES = [f"n{i}" for i in range(7)]


def owners(spark, names, slots=1009):
    return {r.slot: r.shard for r in shard_table.shard_table(spark, names, slots).collect()}


def test_every_slot_has_an_owner_and_shares_are_even(spark):
    table = owners(spark, NAMES)
    assert sorted(table) == list(range(1009))
    shares = Counter(table.values())
    assert set(shares) == set(NAMES) and max(shares.values()) - min(shares.values()) <= 1


def test_order_of_names_does_not_matter_and_removal_moves_little(spark):
    table = owners(spark, NAMES)
    assert owners(spark, NAMES[::-1]) == table
    fewer = owners(spark, NAMES[:-1])
    moved = sum(fewer[s] != n for s, n in table.items() if n != NAMES[-1])
    assert moved < 0.2 * 1009


def test_preferences_are_followed_in_turn():
    # Shard 0 prefers 0, 2, 4, 1, 3 and shard 1 prefers 0, 1, 2, 3, 4.
    assert shard_table.fill_slots([(0, 2), (0, 1)], 5) == [0, 1, 0, 1, 0]
    for wrong in (([(0, 1)], 4), ([], 5)):
        with pytest.raises(ValueError):
            shard_table.fill_slots(*wrong)


def test_place_keeps_rows(spark):
    docs = frame(spark, ["a", None, "a"]).unionByName(frame(spark, ["again"]))
    docs = docs.selectExpr("nullif(doc_id, 1) as doc_id", "text", "'old' as shard")
    rows = shard_table.place(docs, NAMES, slots=1009).collect()
    assert len(rows) == 4 and all(r.shard in NAMES for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 0}) == 1
    assert shard_table.place(docs.limit(0), NAMES).count() == 0
