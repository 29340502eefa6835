"""The centroid search and whole clusterings against measuring every distance."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from tessera.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"  # the last two clash with the operator's own


def by_all_distances(vectors, middle):
    distances = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_nearest_centroids_with_ties_equal_those_of_all_distances():
    rng = np.random.default_rng(3)
    for spread in (1, 3, 200, 1 << 26):
        vectors, middle = rng.integers(-spread, spread + 1, (500, 8)), rng.integers(-spread, spread + 1, (30, 8))
        middle[7] = middle[3]
        number, distance = centroids.Centroids(middle).nearest(vectors)
        want = by_all_distances(vectors, middle)
        assert (number == want[0]).all() and (distance == want[1]).all()


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    good = [(i, rng.normal(i % 5, 0.2, 4).astype(np.float32).tolist()) for i in range(200)]
    good += [good[3], (None, [0.0, 0.0, 0.0, 0.0])]
    bad = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 1.0, 1.0]), (905, [float("-inf")] * 4), (906, [1e30] * 4)]
    rows = spark.createDataFrame([(*row, "x", 1) for row in good + bad], SCHEMA)
    found = centroids.cluster(rows, clusters=7, rounds=3, dimensions=4)
    whole = np.floor(256 * np.array([vector for _, vector in good])).astype(int)
    order = sorted(range(len(good)), key=lambda i: (sha256(f"2:{'' if good[i][0] is None else good[i][0]}".encode()).hexdigest(), whole[i].tolist()))
    middle = whole[order[:7]]
    for _ in range(3):
        number, _ = by_all_distances(whole, middle)
        middle = np.array([whole[number == k].sum(axis=0) // (number == k).sum() if (number == k).any() else middle[k] for k in range(7)])
    number, distance = by_all_distances(whole, middle)
    assert (found.centroids == middle).all()
    got = sorted(tuple(row) for row in found.described().fillna(-1, "vec_id").collect())
    want = sorted((-1 if key is None else key, int(k), int(d), int(distance[number == k].sum()), int(distance.sum()),
                   sha256(",".join(map(str, middle[k].tolist())).encode()).hexdigest()) for (key, _), k, d in zip(good, number, distance))
    assert got == want


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = spark.createDataFrame([(1, [0.5], "x", 1), (2, [4.0], "x", 1)], SCHEMA)
    assert sorted((row.vec_id, row.distance) for row in centroids.cluster(rows, dimensions=1).assigned.collect()) == [(1, 0), (2, 0)]
    assert centroids.cluster(rows.filter("false"), dimensions=1).described().count() == 0
