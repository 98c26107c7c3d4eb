"""Shallot clustering against plain k-means in exact integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from comanda.llm.centroids import cluster_vectors, nearest_two


def _plain(rows, k, rounds):
    """vec_id, cluster and squared distance by comparing everything with everything."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    whole.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    at = [v for _, v in whole[:k]]
    for step in range(rounds + 1):
        found = []
        for i, v in whole:
            d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in at]
            found.append((i, d.index(min(d)), min(d)))
        if step < rounds:
            for j in range(len(at)):
                own = [v for (_, v), f in zip(whole, found) if f[1] == j]
                if own:
                    at[j] = [sum(c) // len(own) for c in zip(*own)]
    return sorted(found)


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    # A coarse grid makes ties; half of the rows repeat others.
    points = np.round(rng.normal(size=(150, 4)) * 2) / 4
    rows = [(i, [float(x) for x in points[i % 100]]) for i in range(150)] + [(7, [0.0] * 4), (7, [0.5] * 4)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4),
           (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd],
                                    "vec_id long, embedding array<float>, distance string").repartition(5)
    got = cluster_vectors(vectors, centroids=12, rounds=4, dimensions=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == _plain(rows, 12, 4)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}


def test_fewer_vectors_than_centroids_and_none(spark):
    schema = "vec_id long, embedding array<double>"
    two = spark.createDataFrame([(1, [0.0, 1e300]), (None, [3.0, 4.0])], schema)
    assert cluster_vectors(two, dimensions=2).count() == 2
    assert cluster_vectors(two.limit(0), dimensions=2).count() == 0


def test_search_from_wrong_guesses_finds_the_nearest_two():
    rng = np.random.default_rng(1)
    vectors, centroids = (rng.integers(-9, 9, size=(n, 3)) for n in (400, 15))
    d = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    order = np.argsort(d, axis=1, kind="stable")
    guesses = rng.integers(0, 15, size=(2, 400))
    best, other, best_d, other_d = nearest_two(vectors, centroids, *guesses)
    assert (best == order[:, 0]).all() and (other == order[:, 1]).all()
    assert (best_d == np.sort(d, axis=1)[:, 0]).all() and (other_d == np.sort(d, axis=1)[:, 1]).all()
