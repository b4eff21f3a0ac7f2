"""Chunked encoding against encoding whole texts."""

from __future__ import annotations

from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import bpe_chunks, jobs

RUNS = ["x" * 900, "spaces" + " " * 700 + "end", "a " * 400, "\n \n" * 300]
TEXTS = [*ODD_TEXTS, *RUNS, *[prose(i, 90 * i) for i in range(8)], prose(4, 500), prose(4, 500)]


def test_stitched_ids_are_those_of_whole_texts(spark):
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    whole = bpe_chunks.encoding(ranks)
    docs = frame(spark, TEXTS)
    for chunk, overlap in ((200, 40), (65_536, 4_096)):
        out = bpe_chunks.decode_texts(bpe_chunks.encode_texts(docs, ranks, chunk=chunk, overlap=overlap), ranks)
        rows = {r.doc_id: r for r in out.collect()}
        assert len(rows) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            assert bytes(rows[i].ids) == b"".join(t.to_bytes(4, "little") for t in whole.encode_ordinary(text or ""))
            assert bytes(rows[i].decoded) == (text or "").encode()
    assert bpe_chunks.encode_texts(docs.limit(0), ranks).count() == 0


def test_a_missing_boundary_joins_two_chunks_only():
    heads, tails = [[], [110], [215], [310]], [[105], [210], [310], []]
    assert bpe_chunks.stitches(heads, tails, 400) == [0, 310, 400]
    assert bpe_chunks.stitches([[], [105], [1], [310]], [[105], [210], [310], []], 400) == [0, 105, 310, 400]
