"""Clustering on small made-up vectors against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from reelflow.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int"


def plain(rows, k, rounds, width):
    """Cluster and squared distance of each row, and the centroids, all by comparing everything with everything."""
    whole = [
        (i, [math.floor(256 * float(np.float32(x))) for x in e])
        for i, e in rows
        if e is not None and len(e) == width and all(x is not None and math.isfinite(x) for x in e)
    ]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        near = assign()
        for j in range(len(centroids)):
            if mine := [v for (_, v), (_, c) in zip(whole, near) if c == j]:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(whole, assign())), centroids


@pytest.mark.parametrize("width, k", [(5, 7), (1, 3), (24, 20)])
def test_equals_comparing_every_vector_with_every_centroid(spark, width, k):
    rng = random.Random(width)
    middles = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]) for i in range(400)]
    # Ties, repeated rows and vectors that take no part.
    rows += [(400 + i, [round(x) / 2 for x in rows[i][1]]) for i in range(60)] + rows[:3]
    rows += [(900, None), (901, []), (902, [0.5] * (width + 1)), (903, [None] * width), (904, [math.nan] * width), (905, [math.inf] * width)]
    got = clustering.cluster(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA), k=k, rounds=3, width=width).collect()
    want, centroids = plain(rows, k, 3, width)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_bounds_enclose_the_true_distance():
    rng = np.random.default_rng(1)
    points = rng.integers(-500, 500, (60, 12))
    simplex = clustering.Simplex(points[:30], most=6)
    apexes = simplex.apexes(clustering.squares(points, simplex.pivots))
    true = np.sqrt(clustering.squares(points, points))
    along = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(2)
    assert (np.sqrt(along + (apexes[:, None, -1] - apexes[None, :, -1]) ** 2) <= true + 1e-4).all()
    assert (np.sqrt(along + (apexes[:, None, -1] + apexes[None, :, -1]) ** 2) >= true - 1e-4).all()


def test_few_equal_or_no_vectors(spark):
    equal = spark.createDataFrame([(i, [0.25, 0.5], "x", 0) for i in range(5)], SCHEMA)
    rows = clustering.cluster(equal, k=40, width=2).collect()
    assert [(r["cluster"], r["distance"]) for r in rows] == [(0, 0)] * 5
    assert clustering.cluster(equal.limit(0), width=2).count() == 0
