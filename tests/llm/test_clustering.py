import hashlib
import math
import random

import numpy as np
import pytest

from shoplens.llm.clustering import Centroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, inertia string"


def plain_clusters(rows, clusters, rounds, scale):
    """The same clusters by comparing every vector with every centroid."""
    fine = [(i, [math.floor(scale * v) for v in x]) for i, x in rows if x and len(x) == 4 and all(v is not None and math.isfinite(v) for v in x)]
    drawn = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), x) for i, x in fine if i is not None)
    centroids = [x for _, x in drawn[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, x in fine:
            groups.setdefault(nearest(x)[1], []).append(x)
        centroids = [[sum(v) // len(groups[n]) for v in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(x)) for i, x in fine]
    total = sum(gap for _, gap, _ in found)
    inertia = {n: sum(gap for _, gap, m in found if m == n) for n in range(clusters)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, gap, inertia[n], total, digest[n]) for i, gap, n in found), key=str)


def made_up_vectors(count):
    rng = random.Random(7)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.5, 1.0]) + rng.gauss(0, 0.1) for _ in range(4)]) for i in range(count)]
    same = rows[3][1]
    rows += [(1000 + i, same) for i in range(count // 2)]
    odd = [None, [], [1.0], [None, 1.0, 1.0, 1.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.0] * 4]
    return rows + [(2000 + i, x) for i, x in enumerate(odd)] + [rows[5], rows[5], (None, rows[6][1])]


@pytest.mark.parametrize("count,clusters,rounds", [(200, 6, 3), (200, 1, 2), (8, 40, 1)])
def test_clusters_match_plain_search(spark, count, clusters, rounds):
    rows = made_up_vectors(count)
    table = spark.createDataFrame([(*r, "c", "i") for r in rows], SCHEMA).repartition(5)
    got, _ = cluster_vectors(table, clusters, rounds, dimensions=4, scale=16)
    usable = len({i for i, x in rows if i is not None})
    assert sorted(map(tuple, got.collect()), key=str) == plain_clusters(rows, min(clusters, usable), rounds, 16)


def test_equally_near_centroids_go_to_the_first():
    rng = np.random.default_rng(5)
    for _ in range(50):
        points, x = rng.integers(-2, 3, (9, 2)), rng.integers(-3, 4, (60, 2))
        gaps = ((x[:, None] - points) ** 2).sum(2)
        best, gap = Centroids(points).nearest(x)
        assert (best == gaps.argmin(1)).all() and (gap == gaps.min(1)).all()


def test_no_vectors_and_vectors_too_large(spark):
    empty, centroids = cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA))
    assert empty.count() == 0 and not len(centroids)
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    with pytest.raises(OverflowError):
        cluster_vectors(spark.createDataFrame([(1, [1e300] * 64, "", "")], SCHEMA))
