"""Token counts and packed ids against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import jobs, packed_ids, token_counts, word_cache

TEXTS = [*ODD_TEXTS, *[prose(i, 40 * i) for i in range(12)], prose(3, 120), prose(3, 120)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def spec(request) -> str:
    return jobs.tokenizer_file(request.param)


def ids_of(spec: str, texts: list) -> list[list[int]]:
    tokenizer = word_cache.load_tokenizer(spec)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_cache_gives_the_tokenizers_ids_when_it_forgets(spec):
    cache = word_cache.WordCache(spec, word_cache.ids_bytes, remembered=50)
    for text, ids in zip(TEXTS, ids_of(spec, TEXTS), strict=True):
        assert np.frombuffer(b"".join(cache.values(text or "")), "<u4").tolist() == ids
    assert len(cache.known) < 500


def test_count_tokens(spark, spec):
    rows = token_counts.count_tokens(frame(spark, TEXTS), spec, limit=100).collect()
    expected = [(i, len((t or "").encode()), len(ids), len(ids) > 100)
                for i, (t, ids) in enumerate(zip(TEXTS, ids_of(spec, TEXTS), strict=True))]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == expected


def test_count_tokens_of_no_documents(spark, spec):
    assert token_counts.count_tokens(frame(spark, ["a"]).limit(0), spec).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
def test_pack_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    data = packed_ids.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (packed_ids.unpack(data, bits, 1001) == ids).all()


def test_pack_refuses_ids_that_do_not_fit():
    with pytest.raises(ValueError):
        packed_ids.pack(np.array([8], "<u4"), 3)


def test_random_access_over_blocks(tmp_path):
    docs = [np.arange(n, dtype="<u4") * 7 % 5000 for n in (0, 5, 64, 200, 1, 0, 63)]
    writer = packed_ids.PackedWriter(open(tmp_path / "x.ids", "wb"), 13, block_ids=64)
    firsts = [writer.append(d) for d in docs]
    writer.close()
    from pyarrow import fs
    reader = packed_ids.PackedReader(fs.LocalFileSystem().open_input_file(str(tmp_path / "x.ids")))
    for first, ids in reversed(list(zip(firsts, docs, strict=True))):
        assert reader.read(first, len(ids)).tolist() == ids.tolist()


def test_packed_files_hold_all_ids_in_order(spark, spec):
    docs = frame(spark, TEXTS).unionByName(frame(spark, ["twice", None], first_id=3)).repartition(5)
    index = packed_ids.write_packed(docs, spec, vocabulary=50_257, end_id=2)
    placed = packed_ids.with_global_start(index)
    rows = sorted(packed_ids.read_packed(placed, "total", lambda ids: int(ids.sum())).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 3, 4])
    sums = sorted((i, sum(ids) + 2) for i, ids in [*enumerate(ids_of(spec, TEXTS)), *zip((3, 4), ids_of(spec, ["twice", None]))])
    assert sorted((r.doc_id, r.total) for r in rows) == sums
    before = 0
    for r in rows:
        assert r.start == before
        before += r.n_tokens


def test_tokenizer_files_come_from_the_named_folder():
    assert os.environ["TOKENIZER_DIR"]
