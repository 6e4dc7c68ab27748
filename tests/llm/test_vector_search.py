"""Exact nearest vectors against brute force, over vectors made up for the test."""

import math

import numpy as np
import pytest

from shillscope.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, lane string, floor int"


def brute_force(rows, k=5, share=50):
    sound = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in [i for i in sound if i % share == 0]:
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows):
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in vector_search.neighbour_report(frame).collect())


@pytest.fixture
def vectors():
    """A tight group, loose vectors, ties, unequal lengths, and some that can't be scored."""
    r = np.random.default_rng(3)
    centre = r.normal(size=8)
    rows = [(i, (centre + r.normal(size=8) * 0.02).tolist()) for i in range(300)]
    rows += [(1000 + i, (r.normal(size=8) * r.uniform(0.1, 3)).tolist()) for i in range(300)]
    rows += [(2000 + i, [0.5] * 8) for i in range(60)] + [(3000, [1.0]), (3001, []), (3050, None), (3051, [1.0, None]), (3100, [float("nan")]), (3101, [float("inf")] * 8)]
    return rows


@pytest.mark.parametrize("lane, queries", [(65536, 64), (40, 3)])
def test_search_equals_brute_force(spark, monkeypatch, vectors, lane, queries):
    monkeypatch.setattr(vector_search, "LANE", lane)
    monkeypatch.setattr(vector_search, "QUERIES", queries)
    assert search(spark, vectors) == brute_force(vectors)


def test_few_or_no_vectors(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, [(0, [1.0]), (1, [0.5]), (1, [0.5])]) == [(0, 1, 1, 256 * 128)]


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [2.0**20, 1.0]), (1, [2.0**20, 3.0]), (2, [1e30, 1.0]), (3, [2.0**20, 5.0])]
    top = 2**56
    assert search(spark, rows) == [(0, 1, 3, top + 5 * 2**16), (0, 2, 1, top + 3 * 2**16)]


def test_bounds_rule_out_far_vectors():
    r = np.random.default_rng(1)
    v = np.vstack([r.integers(-5, 5, (500, 4)), r.integers(995, 1005, (500, 4))])
    pivots = v[[0, 999]].astype(float)
    lane = vector_search.Lane(np.arange(1000), v, vector_search.distances(v.astype(float), pivots), 5)
    seen = []
    lane.best = lambda query, q, table, limits, floor: seen.append((limits >= floor).sum()) or []
    q = np.full((1, 4), 1000)
    list(lane.search(np.array([5000]), q, vector_search.distances(q.astype(float), pivots), np.array([3.9e6])))
    assert 0 < seen[0] <= 500
