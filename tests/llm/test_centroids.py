"""Clustering against a plain k-means in Python integers, and the parts that prune."""

import hashlib
import itertools
import math

import numpy as np

from shipment_analytics.llm.centroids import candidates, cluster_report, cluster_vectors, hilbert_keys


def plain(rows, k=8, rounds=10, width=64, scale=1024):
    """``(id, cluster, distance)`` and the centroids, comparing every vector with every centroid."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), np.array(row[1], np.int32).tobytes())
    centroids = [v for _, v in sorted(kept, key=name)[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(x) // len(group) for x in zip(*group)]
    return sorted((i, n, d) for i, v in kept for d, n in [nearest(v)]), centroids


def test_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        want, centroids = plain(rows)
        got = cluster_report(spark, folder).collect()
        assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
        for r in got:
            assert r.inertia == sum(d for _, _, d in want) and r.cluster_inertia == sum(d for _, n, d in want if n == r.cluster)
            assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(i % 5, 0.3, 3).tolist()) for i in range(3000)] + [(i, [1.0, 2.0, -3.0]) for i in range(5000, 7000)]
    rows += [(1, [0.5, 0.5, 0.5])] * 3 + [(7, None), (8, []), (9, [1.0]), (10, [1.0, None, 2.0]), (11, [math.nan, 0.0, 0.0]), (12, [math.inf, 0.0, 0.0]), (None, [0.0] * 3)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got, centroids = cluster_vectors(frame.repartition(5), k=6, rounds=4, width=3)
    want, want_centroids = plain(rows, 6, 4, 3)
    assert sorted(tuple(r) for r in got.collect()) == want and centroids.tolist() == want_centroids


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 1.0])], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in cluster_vectors(frame, width=2)[0].collect()) == [0, 0]
    labelled, _ = cluster_vectors(frame, width=64)
    assert labelled.columns == ["vec_id", "cluster", "distance"] and labelled.count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for width, bits in ((1, 3), (2, 3), (3, 2), (4, 2)):
        grid = np.array(list(itertools.product(range(1 << bits), repeat=width)))
        keys = hilbert_keys(grid, bits)
        path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
        assert len(set(keys)) == len(grid) and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_candidates_hold_every_nearest_centroid():
    draw = np.random.default_rng(1)
    pruned = 0
    for _ in range(200):
        x, centroids = draw.integers(-20, 20, (30, 3)) + draw.integers(-60, 60, 3), draw.integers(-90, 90, (8, 3))
        nearest = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        left = candidates(x.min(axis=0), x.max(axis=0), centroids)
        assert set(nearest.tolist()) <= set(left.tolist())
        pruned += 8 - len(left)
    assert pruned > 400
