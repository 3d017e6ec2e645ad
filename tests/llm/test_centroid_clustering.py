"""Clustering against plain k-means on integers."""

import hashlib
from collections import defaultdict

import numpy as np

from kerbside.llm import centroid_clustering as cc


def plain_clusters(rows, clusters, rounds, dimensions, scale):
    """Rows of (vec_id, cluster, distance, inertia of the cluster, centroid digest), without bounds."""
    kept = [(i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted((i is None, hashlib.sha256(f"1:{i}".encode()).hexdigest() if i is not None else "", v) for i, v in kept)[:clusters]
    centroids = [v for *_, v in first]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((square(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    inertia = defaultdict(int)
    for _, v in kept:
        d, n = nearest(v)
        inertia[n] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i if i is not None else -1, nearest(v)[1], nearest(v)[0], inertia[nearest(v)[1]], digest[nearest(v)[1]]) for i, v in kept))


def check(spark, rows, monkeypatch=None, **options):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cc.cluster_vectors(table, **options)
    found = got.collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.cluster, r.distance, r.cluster_inertia, r.centroid_sha256) for r in found) \
        == plain_clusters(rows, options["clusters"], options["rounds"], options["dimensions"], options["scale"])
    assert {r.inertia for r in found} <= {sum(r.distance for r in found)}


def test_clusters_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(cc, "BLOCK", 50)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 3))
    rows = [(i, (centres[i % 6] + random.normal(scale=.3, size=3)).tolist()) for i in range(400)]
    rows += [(400 + i, [0.5, 0.5, 0.5]) for i in range(120)]  # many copies
    rows += [(None, [1.0, 2.0, 3.0]), (7, rows[7][1]), (900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 0.0]),
             (905, [float("inf"), 0.0, 0.0])]
    for rounds in (0, 1, 6):
        check(spark, rows, clusters=7, rounds=rounds, dimensions=3, scale=64)


def test_ties_and_few_vectors(spark):
    square = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [2.0, 0.0]), (3, [2.0, 2.0]), (4, [1.0, 1.0])]
    check(spark, square, clusters=4, rounds=3, dimensions=2, scale=1)
    check(spark, square, clusters=9, rounds=2, dimensions=2, scale=1)
    check(spark, square, clusters=1, rounds=2, dimensions=2, scale=1)
    empty = cc.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert empty.count() == 0 and "centroid_sha256" in empty.columns


def test_few_vectors_are_compared_again():
    """Once the centroids rest, no vector leaves its heap."""
    random = np.random.default_rng(5)
    vectors = random.integers(-50, 50, (500, 4))
    centroids = vectors[:5].copy()
    block = cc.Block(vectors, [[] for _ in centroids])
    block.place(np.arange(500), centroids, np.zeros(5))
    compared = []
    block.place = lambda places, *rest: compared.extend(places) or cc.Block.place(block, places, *rest)
    block.advance(centroids, np.full(5, 0.5), np.zeros((5, 5), np.int64))
    _, gap = cc.nearest_two(vectors, centroids)
    assert sorted(compared) == np.flatnonzero(gap <= 0.5).tolist() and len(compared) < 100
