"""Vector operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from skillmatch.llm import centroids, hard_negatives
from skillmatch.llm.cover_tree import CoverTree, Queries

SCHEMA = "vec_id long, embedding array<float>, label int, id int, query string, cluster int, _vector string"
SIZE = 6


def rows(n: int, seed: int, size: int = SIZE) -> list[tuple]:
    """Vectors around a few centres, with copies, missing values and other lengths."""
    r = random.Random(seed)
    middles = [[r.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    found = [(i, [float(np.float32(m + r.gauss(0, .2))) for m in r.choice(middles)], r.randrange(4)) for i in range(n)]
    found += [(n + i, found[3][1], i % 3) for i in range(20)]
    found += [(n + 30, None, 1), (n + 31, [1.0] * (size - 1) + [None], 1), (n + 32, [math.nan] * size, 1), (n + 33, [math.inf] * size, 1),
              (n + 34, [], 1), (n + 35, [0.0] * size, 2), (n + 36, found[0][1], None), (n + 37, [0.5] * (size + 2), 3)]
    return [(*row, 1, "q", 2, "v") for row in found]


def whole(row: tuple, scale: int) -> list[int] | None:
    if row[1] is None or any(x is None or not math.isfinite(x) for x in row[1]):
        return None
    return [math.floor(scale * x) for x in row[1]]


def plain_clusters(table: list[tuple], k: int, rounds: int) -> dict[int, tuple]:
    points = {row[0]: v for row in table if (v := whole(row, 64)) is not None and len(v) == SIZE}
    middles = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for moving in range(rounds + 1):
        owner = {i: min((far(v, m), j) for j, m in enumerate(middles)) for i, v in points.items()}
        if moving < rounds:
            for j in range(len(middles)):
                own = [points[i] for i, (_, c) in owner.items() if c == j]
                middles[j] = [sum(x) // len(own) for x in zip(*own)] if own else middles[j]
    total = sum(d for d, _ in owner.values())
    return {i: (c, d, sum(e for e, b in owner.values() if b == c), total, hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest())
            for i, (d, c) in owner.items()}


@pytest.mark.parametrize("n, k", [(300, 7), (1, 30)])
def test_clusters_equal_comparing_all(spark, n, k):
    table = rows(n + 3, seed=n)
    got = centroids.cluster_vectors(spark.createDataFrame(table, SCHEMA).repartition(3), clusters=k, size=SIZE, leading=2)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_clusters(table, k, 3)


def test_clusters_of_one_vector_and_of_none(spark):
    one = spark.createDataFrame([(9, [0.5] * SIZE)], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in centroids.cluster_vectors(one, size=SIZE).collect()] == [(9, 0, 0, 0, 0)]
    assert centroids.cluster_vectors(one.limit(0), size=SIZE).count() == 0


def test_few_centroids_are_compared():
    """Around separate middles, the stored coordinates rule out most centroids."""
    r = np.random.default_rng(1)
    middles = r.integers(-500, 500, (16, 64))
    points = middles[r.integers(0, 16, 2000)] + r.integers(-20, 20, (2000, 64))
    axes = np.linalg.svd(points - points.mean(0), full_matrices=False)[2][:12].T
    found = centroids.Centroids(middles, points.mean(0), axes)
    best, distance, compared = found.nearest(points, *found.rotated(points))
    exact = ((points[:, None] - middles) ** 2).sum(2)
    assert (best == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert compared < 2 * len(points)


def plain_negatives(table: list[tuple], anchor) -> set[tuple]:
    known = {}
    for row in table:
        if (v := whole(row, 256)) is not None and row[0] is not None and row[2] is not None:
            known[row[0]] = min(known.get(row[0], (row[2], v)), (row[2], v))
    found = set()
    for a, (label, v) in known.items():
        if anchor(a):
            ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
            for p, i, _ in [r for r in ranked if r[2] == label][:5]:
                inside = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
                found |= {(a, i, place, j, -p, -s) for place, (s, j, _) in enumerate(inside, 1)}
    return found


def test_hard_negatives_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SLOT_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "GROUP_QUERIES", 30)
    table = rows(600, seed=4)
    table += [table[0], table[10], (10, [0.3] * SIZE, 0, 1, "q", 2, "v"), (None, [0.1] * SIZE, 1, 1, "q", 2, "v")]
    docs = spark.createDataFrame(table, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(docs, docs.vec_id % 10 == 0).collect()
    assert len(got) > 300 and len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_negatives(table, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(docs.limit(0), docs.vec_id % 10 == 0).count() == 0


def test_tree_skips_far_nodes(monkeypatch):
    """Around separate middles, most leaves are never compared."""
    r = np.random.default_rng(2)
    points = np.repeat(r.integers(-200, 200, (40, 16)), 400, 0) + r.integers(-5, 5, (16000, 16))
    tree = CoverTree(points.astype(float), np.arange(16000), np.zeros(16000, int))
    compared = []
    compare = tree._compare
    monkeypatch.setattr(tree, "_compare", lambda rows, *rest: (compared.append(len(rows)), compare(rows, *rest)))
    asked = points[:1].astype(float)
    high = float(asked[0] @ asked[0]) * .9
    q, rows_, scores = tree.best(Queries(asked, np.array([-1]), np.zeros(1, int), np.array([high / 2]), np.array([high]), True), 5)
    exact = points @ points[0]
    exact = np.sort(exact[(exact >= high / 2) & (exact <= high)])[::-1][:5]
    assert scores.tolist() == exact.tolist()
    assert sum(compared) < 8000
