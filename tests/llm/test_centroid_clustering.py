"""Clusters against a plain Python version of the same rounds."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tillpark.llm.centroid_clustering import VantageTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, dimensions):
    kept = [
        (i, [math.floor(4 * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    own = {}
    for _, n, d in found:
        own[n] = own.get(n, 0) + d
    return sorted(
        (i, n, d, own[n], sum(own.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, n, d in found
    )


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(5)
    # Few distinct values, so that vectors lie equally near to several centroids.
    rows = [(i, [draw.choice([-1.0, -0.3, 0.0, 0.5]) for _ in range(3)]) for i in range(300)]
    rows += rows[:20] + [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [float("nan"), 0.0, 0.0]), (904, [0.0, float("inf"), 0.0]), (905, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    got = cluster_vectors(table, k=7, rounds=3, dimensions=3, scale=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 7, 3, 3)


def test_tree_finds_the_nearest_point_with_the_smallest_number():
    draw = np.random.default_rng(3)
    for k in (1, 2, 3, 16, 40):
        points, vectors = draw.integers(-3, 4, (k, 4)), draw.integers(-4, 5, (500, 4))
        squared = ((vectors[:, None] - points[None]) ** 2).sum(2)
        number, distance = VantageTree(points).nearest(vectors)
        assert (number == squared.argmin(1)).all() and (distance == squared.min(1)).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], "x"), (2, [5.0, 1.0], "x")], SCHEMA)
    got = {r.vec_id: (r.distance, r.inertia) for r in cluster_vectors(two, dimensions=2).collect()}
    assert got == {1: (0, 0), 2: (0, 0)}
    assert cluster_vectors(two.limit(0), dimensions=2).count() == 0
    assert cluster_vectors(two, dimensions=3).count() == 0
