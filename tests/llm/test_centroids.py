"""Clusters against a plain loop over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from rankfold.llm import centroids
from rankfold.llm.centroids import cluster_vectors, embedding_clusters, scaled_vectors


def plain_clusters(vectors, start, rounds):
    """``vectors`` is a list of ``(id, components)``; returns the assignment, with distances, and the centroids."""
    means = [list(c) for c in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        owners = [nearest(v)[1] for _, v in vectors]
        for c in range(len(means)):
            mine = [v for (_, v), o in zip(vectors, owners) if o == c]
            if mine:
                means[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, *nearest(v)[::-1]) for i, v in vectors), means


def test_equals_plain_loop_with_ties_repeats_and_an_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 100)
    chance = random.Random(2)
    rows = [(i, [chance.randrange(-40, 40) + 60 * (i % 3) for _ in range(5)]) for i in range(700)]
    rows += [(1, rows[1][1]), (900, [2**26] * 5), (901, [-(2**26)] * 5), (902, [0, 0, 0, 0, 1]), (903, [0] * 5)]
    start = [[0] * 5, [0, 0, 0, 0, 2], [60] * 5, [60] * 5, [120] * 5]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got, means = cluster_vectors(df, spark.createDataFrame([(s,) for s in start], "vector array<long>").coalesce(1), 4)
    assert (sorted(tuple(r) for r in got.collect()), means) == plain_clusters(rows, start, 4)


def test_cells_settle_most_vectors(tmp_path):
    chance = np.random.default_rng(5)
    groups = chance.integers(-400, 400, (8, 64))
    vectors = (groups[chance.integers(0, 8, 5000)] + chance.integers(-60, 60, (5000, 64))).astype(np.int32)
    block = centroids._Block(centroids._Block.write(f"file://{tmp_path}", centroids.pa.array(range(5000)), vectors))
    nearest, fetched = block.nearest(groups.astype(np.int64))
    assert (nearest == centroids.squared_distances(vectors, groups).argmin(axis=1)).all()
    assert fetched < 500


def test_unusable_vectors_are_left_out(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [0.5, -0.1]), (2, [0.5]), (3, None), (4, [nan, 0.0]), (5, [inf, 0.0]), (6, [None, 0.0]), (7, []), (8, [1e9, 0.0]), (None, [0.0, 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, vector string")
    got = {r["vec_id"]: r["vector"] for r in scaled_vectors(df, 2, 1024).collect()}
    assert got == {1: [512, -103], None: [0, 1024]}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert cluster_vectors(empty, empty)[0].count() == 0


def test_registered_columns(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    vectors = [(r["vec_id"], [math.floor(1024 * x) for x in r["embedding"]]) for r in rows]
    start = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v[0]}".encode()).hexdigest())[:8]
    wanted, means = plain_clusters(vectors, [v for _, v in start], 10)
    got = embedding_clusters(spark, sf_small).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in got] == wanted
    assert {r["inertia"] for r in got} == {sum(w[2] for w in wanted)}
    for r in got:
        assert r["cluster_inertia"] == sum(w[2] for w in wanted if w[1] == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, means[r["cluster"]])).encode()).hexdigest()
