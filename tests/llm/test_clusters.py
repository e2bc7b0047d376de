"""Clusters against plain integer arithmetic."""

import hashlib

import numpy as np
import pytest

from panelkit.llm import clusters, jobs


def brute_force(rows, count, rounds):
    """Cluster and squared distance per row, from ``(id, vector)`` pairs."""
    values = np.array([[int(np.floor(256 * float(x))) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    centroids = values[order[:count]]
    for left in range(rounds, -1, -1):
        away = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if not left:
            return nearest, away.min(axis=1), centroids
        centroids = np.array([values[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])


def test_clusters_equal_brute_force(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in jobs.read(spark, tables, "embeddings").collect()]
    nearest, away, centroids = brute_force(rows, 40, 5)
    found = {r.vec_id: r for r in jobs.vector_clusters(spark, tables).collect()}
    assert len(found) == len(rows)
    for (name, _), k, d in zip(rows, nearest.tolist(), away.tolist(), strict=True):
        r = found[name]
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (k, d, away[nearest == k].sum(), away.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()


def test_odd_rows(spark):
    nan, rows = float("nan"), [(i, [float(i % 3), 1.0]) for i in range(9)]
    odd = [(20, None), (21, [1.0]), (22, [1.0, None]), (23, [nan, 1.0]), (24, []), (None, [1.0, 1.0]), (3, [0.0, 1.0])]
    data = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, v array<float>, cluster string")
    found = clusters.cluster_vectors(data, 5, 2, 2, id_col="id", vector_col="v").collect()
    assert sorted(r.id for r in found) == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert {r.inertia for r in found} == {0}  # three places, and the first five vectors cover them or end there
    assert clusters.cluster_vectors(data.limit(0), 5, 2, 2, id_col="id", vector_col="v").count() == 0


@pytest.mark.parametrize("spread", [1, 50, 100_000])
def test_bounds_hold_and_the_first_of_equals_wins(spread):
    rng = np.random.default_rng(spread)
    vectors, centroids = rng.integers(-spread, spread + 1, (3000, 6)), rng.integers(-spread, spread + 1, (25, 6))
    centroids[7] = centroids[3]
    simplex = clusters.Simplex(centroids, 5)
    apexes = simplex.apexes(clusters.squared_distances(vectors, simplex.pivots))
    lower, upper = clusters.bounds(apexes, simplex.apexes(clusters.squared_distances(centroids, simplex.pivots)))
    away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (lower <= away * (1 + 1e-9) + 1e-6).all() and (upper >= away * (1 - 1e-9) - 1e-6).all()
    numbers, distances = clusters.nearest(vectors, apexes, centroids, simplex)
    assert (numbers == away.argmin(axis=1)).all() and (distances == away.min(axis=1)).all()
