"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from workhours.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, score string"


def plain(rows, anchor, k=5):
    fits = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, va, la in fits:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in fits if i != a)
        for p, pid, _ in [s for s in scored if s[2] == la][:k]:
            near = [s for s in scored if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            found |= {(a, pid, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def mined(spark, rows):
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("at_once", [4096, 20])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, at_once):
    """Clusters, ties, zero vectors, shorter vectors and rows that take no part; in one block of anchors and in several."""
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.08) for c in centres[i % 6]], rng.randrange(4)) for i in range(700)]
    rows += [(700 + i, centres[0], i % 3) for i in range(90)]  # one vector many times
    rows += [(800, [0.0] * 12, 1), (801, [0.5] * 5, 1), (802, [], 2), (803, None, 2), (810, centres[1], None), (811, [None] * 12, 1), (820, [math.nan] * 12, 1), (821, [math.inf] * 12, 1)]
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and mined(spark, rows) == want


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(4)
    rows, queries, directions = rng.normal(size=(50, 8)) + 1, rng.normal(size=(40, 8)), rng.normal(size=(4, 8))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    sizes = [np.linalg.norm(m, axis=1) for m in (rows, queries)]
    none = np.zeros(40)
    searches = hard_negatives.Searches(none, none, queries, sizes[1], hard_negatives.angles_to(queries, sizes[1], directions), True, none, none)
    low, high = hard_negatives.score_bounds(searches, sizes[0], hard_negatives.angles_to(rows, sizes[0], directions))
    scores = queries @ rows.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all() and (high < 40).any()


def test_nothing_to_mine(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0], 1)]) == set()
