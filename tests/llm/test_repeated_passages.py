"""Removal of repeated passages against a plain set of all 50-byte strings, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from workhours.llm import repeated_passages as rp


def plain(rows, length=50):
    """Per row: its removed runs and remaining bytes."""
    texts = sorted((i, (t or "").encode()) for i, t in rows if i is not None)
    firsts = {}
    for i, t in texts:
        for k in range(len(t) - length + 1):
            firsts.setdefault(t[k : k + length], i)
    found = []
    for i, t in [(i, (t or "").encode()) for i, t in rows]:
        gone = [False] * (len(t) + 1)
        for k in range(len(t) - length + 1 if i is not None else 0):
            if firsts[t[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        found.append((i, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
    return found


def check(spark, rows):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, version string, start int")
    got = [(*r[:5], bytes(r[5])) for r in rp.remove_repeats(table.repartition(3)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(got, key=key) == sorted(plain(rows), key=key)


def made_texts(rng):
    """Texts that share passages of around 50 bytes and more, whole or in part, and some that don't."""
    words = ["the", "river", "of", "größe", "日本", "stone", "a", "light", "running", "\n"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    passages = [prose(rng.randrange(5, 30)) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [prose(rng.randrange(12)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            parts.insert(rng.randrange(3), p[rng.randrange(20) :])
        rows.append((i * 3, "".join(parts)))
    return rows


def test_equals_a_set_of_all_strings(spark, monkeypatch):
    monkeypatch.setattr(rp, "BUCKET_STRINGS", 500)
    rows = made_texts(random.Random(1))
    rows += [(1000, None), (1001, ""), (1002, "x" * 49), (1003, "x" * 50), (1004, "x" * 9000), (1005, "\0" * 80), (1006, "\0" * 60 + "a")]
    rows += [(1, rows[5][1]), (1, rows[6][1]), (2000, rows[5][1]), (2000, rows[5][1]), (None, rows[7][1])]
    rows += [(3000, "ab" * 700_000 + rows[8][1])]  # longer than a chunk
    check(spark, rows)


def test_nothing_to_remove(spark):
    check(spark, [(1, "short"), (2, None)])
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_levels_find_earlier_documents(seed):
    """Batches in order of document; the levels stay few and hold every string once."""
    import numpy as np

    rng, levels, firsts, docs = random.Random(seed), rp.SuffixLevels(), {}, 0
    for _ in range(60):
        rows = []
        for _ in range(rng.randrange(1, 40)):
            docs += rng.random() < 0.3
            rows.append((str(rng.randrange(300)).ljust(50), docs))
        got = levels.add(np.array([s.encode() for s, _ in rows], "S50"), np.array([d for _, d in rows]))
        for (s, d), repeated in zip(rows, got):
            assert repeated == (firsts.setdefault(s, d) < d)
    assert sum(len(level[0]) for level in levels.levels) >= len(firsts) and len(levels.levels) < 10
