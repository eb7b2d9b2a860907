"""Centroid clustering against a plain search of every centroid, with exact whole numbers.

All vectors here are made up for the tests.
"""

import hashlib
import math

import numpy as np

from carehouse.llm.centroids import cluster_totals, cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, `row` int, cluster string"


def _plain(rows, dims, k, rounds):
    """The same clustering with Python's own whole numbers."""
    kept = [
        (i, [math.floor(1024 * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign())), centroids


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.float32(rng.normal(i % 3, 0.7, 4))]) for i in range(300)]
    rows += [(400 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(150)]  # one vector many times
    rows += [(600, None), (601, []), (602, [1.0]), (603, [1.0, None, 0.0, 0.0]), (604, [float("nan")] * 4)]
    rows += [(605, [float("inf"), 0.0, 0.0, 0.0]), (606, [0.0] * 4), (607, [900.0, 0.0, 0.0, -900.0])]
    expected, centres = _plain(rows, 4, 8, 10)
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(5)
    clustered, centroids = cluster_vectors(table, dims=4)
    assert centroids == centres
    assert sorted((r.row.vec_id, r.cluster, r.distance) for r in clustered.collect()) == expected
    totals = cluster_totals(clustered, centroids).collect()
    assert [t.cluster_inertia for t in totals] == [sum(d for _, c, d in expected if c == j) for j in range(8)]
    assert {t.inertia for t in totals} == {sum(d for _, _, d in expected)}


def test_few_vectors_none_and_too_long_ones(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [3.0, 4.0], 0, ""), (3, [1e30, 0.0], 0, "")], SCHEMA)
    clustered, centroids = cluster_vectors(few, dims=2)
    assert sorted(centroids) == [[1024, 2048], [3072, 4096]]
    assert sorted((r.row.vec_id, r.distance) for r in clustered.collect()) == [(1, 0), (2, 0)]
    clustered, centroids = cluster_vectors(few.where("false"), dims=2)
    assert (clustered.count(), centroids, cluster_totals(clustered, centroids).count()) == (0, [], 0)


def test_equally_near_centroids_go_by_number():
    rng = np.random.default_rng(5)
    for k in (1, 2, 9):
        vectors, centroids = rng.integers(-2, 3, (500, 3)), rng.integers(-2, 3, (k, 3))
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, distance = nearest_centroids(vectors, centroids)
        assert nearest.tolist() == apart.argmin(axis=1).tolist()
        assert distance.tolist() == apart.min(axis=1).tolist()
