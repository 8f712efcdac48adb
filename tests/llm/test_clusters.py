"""Bit-plane products and clustering against plain whole-number arithmetic."""

import hashlib

import numpy as np
import pytest

from tripforge.llm import bitplane_clusters as bc


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-500, 500, (20, 64)), rng.integers(-500, 500, (7, 64))
    a[0], b[0] = -512, 511
    planes_a, planes_b = bc.to_planes(a, 10), bc.to_planes(b, 10)
    assert (bc.from_planes(planes_a) == a).all()
    assert (bc.products(planes_a, planes_b) == a @ b.T).all()


def plain_clusters(rows, clusters, rounds):
    """``{id: (cluster, distance)}`` and the final centroids, from whole-number arrays."""
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in rows)[:clusters]
    centroids = [np.array(v) for _, v in first]

    def near(v):
        return min((int(((np.array(v) - c) ** 2).sum()), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(near(v)[1], []).append(v)
        centroids = [np.array(members[k]).sum(axis=0) // len(members[k]) if k in members else c for k, c in enumerate(centroids)]
    return {i: near(v)[::-1] for i, v in rows}, [c.tolist() for c in centroids]


@pytest.mark.parametrize("size", [0, 3, 200])
def test_clusters_match_plain_arithmetic(spark, size):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(size, 64)))]
    vectors += [(1000 + i, v) for i, v in vectors[:20]]  # ties
    odd = [(2000, None), (2001, [0.5] * 63), (2002, [None] + [0.5] * 63), (2003, [float("nan")] * 64), (2004, [float("-inf")] * 64),
           (2005, [1e30] * 64), (2006, [])]
    table = spark.createDataFrame([(i, v, 7) for i, v in vectors + odd], "id long, embedding array<double>, cluster int")
    assigned, clusters = bc.cluster_vectors(table, clusters=5)
    expected, centroids = plain_clusters([(i, np.floor(64 * np.array(v)).astype(int).tolist()) for i, v in vectors], 5, 3)
    assert {r.id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    for row in clusters.collect():
        distances = [d for k, d in expected.values() if k == row.cluster]
        assert (row.centroid, row["size"], row.inertia) == (centroids[row.cluster], len(distances), sum(distances))


def test_every_row_of_a_repeated_id_counts(spark):
    table = spark.createDataFrame([(1, [1.0] * 64), (1, [1.0] * 64), (None, [2.0] * 64)], "id long, embedding array<double>")
    assigned, clusters = bc.cluster_vectors(table, clusters=1, rounds=1)
    assert sorted((r.id or 0, r.distance) for r in assigned.collect()) == [(0, 64 * 43 ** 2), (1, 64 * 21 ** 2), (1, 64 * 21 ** 2)]
    assert clusters.first().centroid == [(64 + 64 + 128) // 3] * 64
