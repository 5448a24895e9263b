"""Centroid clustering against a direct computation in exact integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from marketlens.llm import clusters, queries

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def by_hand(rows, k=16, rounds=3):
    """Each row's (cluster, squared distance), and the centroids."""
    rows = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(rows, key=lambda r: (SHA(f"1:{'null' if r[0] is None else r[0]}"), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [near(v)[1] for _, v in rows]
        for n in set(members):
            own = [v for (_, v), m in zip(rows, members) if m == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, *near(v)[::-1]) for i, v in rows], centroids


def embeddings(spark, rows, path):
    folder = str(path)
    spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<float>, id string, cluster int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_clusters_of_made_up_vectors(spark, tmp_path):
    rng = random.Random(1)
    number = lambda: float(np.float32(rng.gauss(0, 0.3)))
    centres = [[number() for _ in range(64)] for _ in range(12)]
    rows = [(i, [float(np.float32(x + number() / 5)) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(1000 + i, [0.0] * 64) for i in range(300)] + [(1, rows[5][1]), (None, rows[6][1])]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, [float("nan")] * 64), (2005, [float("inf")] + [0.0] * 63)]
    want, centroids = by_hand(rows)
    got = queries.embedding_clusters(spark, embeddings(spark, rows, tmp_path)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([(r.vec_id, r.cluster, r.distance) for r in got], key=key) == sorted(want, key=key)
    own = {n: sum(d for _, m, d in want if m == n) for n in range(16)}
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (own[r.cluster], sum(own.values()))
        assert r.centroid_sha256 == SHA(",".join(map(str, centroids[r.cluster])))


def test_ties_go_to_the_smaller_number_and_few_rows_are_their_own_centroids(spark):
    rows = spark.createDataFrame([(i, [x]) for i, x in enumerate([0, 10, 10, 5])], "a long, v array<int>")
    found, centroids = clusters.cluster(rows, "a", "v", rounds=0)
    assert len(centroids) == 4
    for r in found.collect():
        assert r.distance == 0 and centroids[r.cluster] == [[0], [10], [10], [5]][r.a] and r.cluster == centroids.index(centroids[r.cluster])


def test_bounds_never_change_the_nearest_centroid():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-9, 9, (5000, 6)), rng.integers(-9, 9, (40, 6))
    found, best = clusters.nearest(vectors, clusters.distances(vectors, centroids[:3]), centroids, centroids[:3])
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()


def test_huge_components_and_no_vectors(spark, tmp_path):
    rows = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.01])], "vec_id long, embedding array<float>")
    whole = clusters.whole_vectors(rows, "embedding", 2, 64)
    assert [r.embedding for r in whole.orderBy("vec_id").collect()] == [[clusters.LARGEST, -clusters.LARGEST], [0, 0]]
    assert sum(r.distance for r in clusters.cluster(whole, "vec_id", "embedding", clusters=1)[0].collect()) > 0
    assert queries.embedding_clusters(spark, embeddings(spark, [(1, None)], tmp_path)).collect() == []
