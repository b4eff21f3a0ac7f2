"""Near-duplicate groups against comparing all fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import simhash


def plain_fingerprint(text: str) -> int:
    text = "".join(c.lower() if c.isascii() else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fps: list[int]) -> list[int]:
    least = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_of_texts(spark):
    base = prose(3, 900)
    texts = [*ODD_TEXTS, base, base.replace("lantern", "lamp", 1), base.upper(), base, prose(8, 100), "a b c", "A B c"]
    rows = sorted(simhash.near_duplicates(frame(spark, texts)).collect(), key=lambda r: r.id)
    fps = [plain_fingerprint(t or "") for t in texts]
    assert [r.fp % (1 << 64) for r in rows] == fps
    assert [r.component_id for r in rows] == groups(fps)
    assert simhash.near_duplicates(frame(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("seed", [5, 6])
def test_pairs_reach_all_close_fingerprints(spark, seed):
    draw = random.Random(seed)
    fps = {draw.getrandbits(64) for _ in range(30)}
    for _ in range(90):  # flips bits of earlier ones, so chains and crowds arise
        x = draw.choice(sorted(fps)[:8])
        for _ in range(draw.choice((1, 2, 2, 3))):
            x ^= 1 << draw.randrange(64)
        fps.add(x)
    fps = sorted(fps)
    signed = [x - (1 << 64) if x >> 63 else x for x in fps]
    frame_ = spark.createDataFrame([(x,) for x in signed], "fp long")
    pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_pairs(frame_).collect()]
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in pairs)
    least = {x: x for x in fps}
    for _ in fps:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert [fps.index(least[x]) for x in fps] == groups(fps)
