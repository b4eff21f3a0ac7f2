"""Repeated passages against comparing all strings of the texts."""

from __future__ import annotations

import random

import pytest
from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import repeated_passages


def plain(texts: list, length: int) -> list[bytes]:
    seen, out = set(), []
    for t in texts:
        text = (t or "").encode()
        gone = set()
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone |= set(range(i, i + length))
            seen.add(text[i:i + length])
        out.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return out


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_suffix_order(letters):
    draw = random.Random(letters)
    for _ in range(300):
        text = [draw.randrange(letters) for _ in range(draw.randrange(40))]
        assert repeated_passages.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("rows_a_block", [3, 10_000])
def test_removes_what_stands_earlier(spark, rows_a_block):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_a_block))
    a, b = prose(3, 120), prose(4, 90)
    texts = [*ODD_TEXTS, a, b, a, b[:300] + a[200:520] + b[300:], "x" + a[:400], a[1:99] + "!", a[300:401] * 3,
             *(f"{i} {b[100:260]} {i * i}" for i in range(40))]
    rows = sorted(repeated_passages.drop_repeated_passages(frame(spark, texts)).collect(), key=lambda r: r.id)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [bytes(r.kept) for r in rows] == plain(texts, 100)
    for r, t in zip(rows, texts):
        assert r.n_bytes == len((t or "").encode()) == len(r.kept) + sum(s.until - s.lo for s in r.spans)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = prose(5, 60)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    rows = repeated_passages.drop_repeated_passages(docs).collect()
    assert sorted((r.id or 0, len(r.kept)) for r in rows) == [(0, 0), (0, len(text.encode())), (1, 0), (1, 0)]
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_only_rows_that_may_share_a_string_are_sorted():
    core = b"C" * 6
    texts = [b"ab" + core + b"xy", b"ab" + core + b"xz", b"qb" + core + b"xy", b"rb" + core + b"zz", b"1" + core, b"2" + core]
    rows = repeated_passages.rows_to_sort([1, 2, 2, 3, 3, 4], texts[:1] + texts, [2] * 6, 6, 9)
    assert rows == [0, 1, 2, 5]
    assert repeated_passages.longest_start([b"abc", b"b", b"abd", b"", b"a"]) == 2
