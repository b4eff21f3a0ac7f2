"""The manifest against a plain recursive one, on rows made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sensorlogs.llm import manifest

SCHEMA = "doc_id long, source string, text string, hash string, size int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and each one's siblings, left and right, level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = proofs([sha(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *above[r]] for r, run in enumerate(runs) for k in range(len(run))]


def test_equals_a_recursive_tree(spark):
    rows = [(i * 3, "big", f"text {i}", "x", 1) for i in range(4200)]                 # more than one block
    rows += [(i, f"site-{i % 19}", "É\n" * (i % 3), None, None) for i in range(400)]
    rows += [(5, None, None, "", 0), (None, None, "no id", "", 0), (None, "", "", "", 0), (7, "twice", "same", "", 0),
             (7, "twice", "same", "", 0), (7, "twice", "other", "", 0), (1, "alone", "z" * 300_000, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.manifest(docs, ["doc_id", "source", "text"],
                            received={"text": F.when(F.col("doc_id") % 5 != 0, F.col("text")).otherwise(F.upper("text"))})

    groups: dict = {}
    for i, source, text, *_ in rows:
        now = text.upper() if text is not None and (i is None or i % 5 == 0) else text
        groups.setdefault(source, []).append((i, leaf(i, source, text), leaf(i, source, now)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for s in names:
        groups[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    own = [proofs([r[1] for r in groups[s]]) for s in names]
    root, above = proofs([r for r, _ in own])
    want = []
    for s, (subroot, paths), upper in zip(names, own, above):
        for (i, stored, received), path in zip(groups[s], paths):
            node = received
            for left, right in path + upper:
                node = sha(left, node, right)
            want.append((i, stored, subroot, root, sha(*(x for pair in path + upper for x in pair)), node, node == root))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {w[-1] for w in want} == {True, False}


def test_one_row_and_no_row(spark):
    one = manifest.manifest(spark.createDataFrame([(1, "a", None, "", 0)], SCHEMA), ["text"]).collect()[0]
    assert (one["leaf"], one["subroot"], one["root"], one["verified"]) == (leaf(None),) * 3 + (True,)
    assert one["proof_sha256"] == sha()
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), ["text"]).collect() == []
