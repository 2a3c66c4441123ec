"""Hard negatives and their cover tree against brute force. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martworks.llm import cover_tree, hard_negatives
from martworks.llm.cover_tree import CoverTree


@pytest.mark.parametrize("spread", [0, 0.1, 3])
def test_tree_equals_brute_force(spread, monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 8)
    monkeypatch.setattr(cover_tree, "TOGETHER", 6)
    monkeypatch.setattr(cover_tree, "AT_ONCE", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 9)) * 100
    vectors = np.rint(centres[rng.integers(12, size=700)] + spread * 30 * rng.normal(size=(700, 9)))
    ids, marked = rng.permutation(700), rng.random((21, 700)) < 0.7
    queries = np.vstack([vectors[:20], np.zeros(9)])
    scores = queries @ vectors.T
    top = scores.max(1)
    low = np.column_stack([np.full(21, -np.inf), 0.5 * top, 0.2 * top, np.ones(21)])
    high = np.column_stack([np.full(21, np.inf), 0.95 * top, 0.3 * top, np.zeros(21)])
    found = CoverTree(vectors).best(queries, low, high, 4, ids, lambda q, p: marked[np.ix_(q, p)])
    want = set()
    for q, w in np.ndindex(low.shape):
        inside = np.flatnonzero((scores[q] >= low[q, w]) & (scores[q] <= high[q, w]) & marked[q])
        want |= {(q, w, ids[i], scores[q, i]) for i in sorted(inside, key=lambda i: (-scores[q, i], ids[i]))[:4]}
    assert set(zip(*found)) == want and len(found[0]) == len(want)


def test_tree_leaves_nodes_out():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=20_000)] + 0.01 * rng.normal(size=(20_000, 16))
    looked_at = []

    def allowed(queries, points):
        looked_at.append(len(points))
        return np.ones((len(queries), len(points)), bool)

    always = np.array([[np.inf]])
    CoverTree(vectors).best(vectors[:1], -always, always, 5, np.arange(len(vectors)), allowed)
    assert 5 <= sum(looked_at) < 4000


def brute_force(rows, anchors):
    rows = {(i, label, tuple(v)) for i, v, label in rows if i is not None and label and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a, label, query in rows:
        if a not in anchors:
            continue
        score = lambda r: sum(x * y for x, y in zip(r[2], query))
        order = lambda r: (-score(r), r[0])
        for p in sorted((r for r in rows if r[1] == label and r[0] != a), key=order)[:5]:
            near = [r for r in rows if r[1] != label and 50 * score(p) <= 100 * score(r) <= 95 * score(p)]
            found |= {(a, p[0], k + 1, r[0], score(p), score(r)) for k, r in enumerate(sorted(near, key=order)[:3])}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 12)
    rng = np.random.default_rng(5)
    rows = [(i, np.rint(60 * rng.normal(size=5) + 40).tolist(), "abc"[i % 3]) for i in range(500)]
    rows += [(1000 + i, rows[7][1], "b") for i in range(200)] + [rows[3]] * 20
    rows += [(None, rows[0][1], "a"), (2000, None, "a"), (2001, [], "a"), (2002, [1.0, None, 3.0, 1.0, 1.0], "a")]
    rows += [(2003, [1.0, float("nan"), 3.0, 1.0, 1.0], "a"), (2004, rows[0][1], None), (2005, [0.0] * 5, "a"), (2010, rows[5][1], "lone")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label string, score int")
    anchor = (F.col("vec_id") % 10 == 0) & (F.col("vec_id") != 1000)
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, anchor).collect()]
    want = brute_force(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0 and r[0] != 1000})
    assert set(got) == want and len(got) == len(want) > 500
    assert hard_negatives.hard_negatives(table.limit(0), anchor).isEmpty()
