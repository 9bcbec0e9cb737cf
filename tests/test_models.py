"""ALS laws, fold-in against NumPy, gradients against finite differences, top-k against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfold import session
from rankfold.operators.approx import approx_recommend_top_k, approx_similar_items
from rankfold.operators.model import FactorModel
from rankfold.operators.profile import quality_report
from rankfold.operators.scoring import predict
from rankfold.operators.topk import popularity_places, recommend_top_k, similar_items
from rankfold.sources.tables import read_factors, read_ratings

FACTOR_SCHEMA = "id bigint, features array<double>"


def _dicts(model):
    u = {r["id"]: np.array(r["features"]) for r in model.user_factors.collect()}
    i = {r["id"]: np.array(r["features"]) for r in model.item_factors.collect()}
    return u, i


def _brute_top(users, items, seen, k):
    out = {}
    for u, p in users.items():
        cands = [(-float(np.dot(p, q)), i) for i, q in items.items() if (u, i) not in seen]
        out[u] = [i for _, i in sorted(cands)[:k]]
    return out


def test_recommendations_equal_brute_force_with_ties(spark):
    # Made-up vectors: items 3 and 4 are identical, so their scores tie and the smaller id must win.
    users = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.5, 0.5]}
    items = {1: [1.0, 1.0], 2: [2.0, 0.0], 3: [0.0, 2.0], 4: [0.0, 2.0], 5: [-1.0, 0.5], 6: [0.3, 0.3]}
    ratings = spark.createDataFrame([(1, 2, 5.0), (1, 2, 4.0), (2, 3, 0.0), (9, 1, 3.0)], "user_id bigint, item_id bigint, rating double")
    model = FactorModel(
        spark.createDataFrame(list(users.items()), FACTOR_SCHEMA), spark.createDataFrame(list(items.items()), FACTOR_SCHEMA), 2
    )
    got: dict[int, list] = {}
    for r in recommend_top_k(ratings, model, 3).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(r["item_id"])
    seen = {(1, 2), (2, 3), (9, 1)}
    assert got == _brute_top({u: np.array(p) for u, p in users.items()}, {i: np.array(q) for i, q in items.items()}, seen, 3)


def test_similar_items_skip_self_and_zero_vectors(spark):
    items = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [0.0, 1.0], 4: [0.0, 0.0], 5: [1.0, 1.0]}
    df = spark.createDataFrame(list(items.items()), FACTOR_SCHEMA)
    got = {}
    for r in similar_items(df, 2, 2).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append(r["neighbor_id"])
    assert 4 not in got and all(4 not in v and k not in v for k, v in got.items())
    assert got[1] == [2, 5] and got[3] == [5, 1]


def _recall(approx_rows, exact_rows, key, val):
    exact: dict = {}
    for r in exact_rows:
        exact.setdefault(r[key], set()).add(r[val])
    got: dict = {}
    for r in approx_rows:
        got.setdefault(r[key], set()).add(r[val])
    scores = [len(got.get(u, set()) & s) / len(s) for u, s in exact.items() if s]
    return sum(scores) / len(scores)


def test_approximate_top_k_recall(spark, sf_mid):
    ratings = read_ratings(spark, sf_mid)
    model = FactorModel(read_factors(spark, sf_mid, "user"), read_factors(spark, sf_mid, "item"), 10)
    exact = recommend_top_k(ratings, model, 10).collect()
    exact_n = similar_items(model.item_factors, 10, 10).collect()
    for probes in (None, 5):
        approx = approx_recommend_top_k(ratings, model, 10, n_clusters=14, n_probe=probes).collect()
        assert _recall(approx, exact, "user_id", "item_id") >= 0.9
        approx_n = approx_similar_items(model.item_factors, 10, 10, n_clusters=14, n_probe=probes).collect()
        assert _recall(approx_n, exact_n, "item_id", "neighbor_id") >= 0.9


def test_approximate_search_leaves_out_rated_items_and_takes_odd_catalogues(spark):
    vectors = [(i, [float(np.cos(i)), float(np.sin(i))]) for i in range(40)] + [(99, [0.0, 0.0])]
    items = spark.createDataFrame(vectors, FACTOR_SCHEMA)
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], FACTOR_SCHEMA)
    ratings = spark.createDataFrame([(1, i, 3.0) for i in range(38)] * 2, "user_id bigint, item_id bigint, rating double")
    got = approx_recommend_top_k(ratings, FactorModel(users, items, 2), 10, n_clusters=5, n_probe=1).collect()
    assert sorted(r["item_id"] for r in got if r["user_id"] == 1) == [38, 39, 99]
    assert sorted(r["rank"] for r in got if r["user_id"] == 2) == list(range(1, 11))
    near = approx_similar_items(items, 2, 3).collect()
    assert len(near) == 120 and all(99 not in (r["item_id"], r["neighbor_id"]) and r["item_id"] != r["neighbor_id"] for r in near)
    none = items.limit(0)
    assert approx_similar_items(none, 2).count() == 0 and approx_recommend_top_k(ratings, FactorModel(users, none, 2)).count() == 0


def test_equal_vectors_are_ranked_by_id(spark):
    """Matrix products may round equal scores differently; the ranking must not show it."""
    import numpy as np

    from rankfold.operators.model import FactorModel
    from rankfold.operators.topk import recommend_top_k, similar_items

    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 10))
    vectors = [(i, base[i % 60].tolist()) for i in range(1200)]
    items = spark.createDataFrame(vectors, "id long, features array<double>")
    users = spark.createDataFrame([(i, rng.normal(size=10).tolist()) for i in range(200)], "id long, features array<double>")
    ratings = spark.createDataFrame([], "user_id long, item_id long, rating double")
    lists = {}
    for r in recommend_top_k(ratings, FactorModel(users, items, 10)).orderBy("user_id", "rank").collect():
        lists.setdefault(r["user_id"], []).append(r["item_id"])
    assert len(lists) == 200 and all(x == [x[0] + 60 * j for j in range(10)] and x[0] < 60 for x in lists.values())
    near = {}
    for r in similar_items(items, 10).orderBy("item_id", "rank").collect():
        near.setdefault(r["item_id"], []).append(r["neighbor_id"])
    assert all(x == [j for j in range(i % 60, 1200, 60) if j != i][:10] for i, x in near.items()) and len(near) == 1200
    assert recommend_top_k(ratings, FactorModel(users, items.limit(0), 10)).count() == 0


def test_items_in_several_chunks_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(50, 3)), rng.normal(size=(90, 3)).round(1)
    # Made-up ratings: user 0 rated all items but two, and user 1 has none.
    seen = {(0, i) for i in range(88)} | {(int(u), int(i)) for u, i in rng.integers((2, 0), (50, 120), (900, 2))}
    ratings = spark.createDataFrame([(u, i, 1.0) for u, i in seen], "user_id long, item_id long, rating double")
    item_table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], FACTOR_SCHEMA)
    model = FactorModel(spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], FACTOR_SCHEMA), item_table, 3)
    got = {}
    for r in recommend_top_k(ratings, model, 5, chunk_bytes=700).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(r["item_id"])
    assert got == _brute_top(dict(enumerate(users)), dict(enumerate(items)), seen, 5)
    whole, chunks = similar_items(item_table, 3, 5), similar_items(item_table, 3, 5, chunk_bytes=700)
    assert sorted(whole.collect()) == sorted(chunks.collect())


def test_items_are_placed_by_popularity_in_several_tasks(spark):
    items = [(i, i * 7 % 50) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = popularity_places(spark.createDataFrame(items, "item_id long, n_users long"))
        got = {r["item_id"]: r["place"] for r in places.collect()}
        tasks = places.groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: n for n, (i, _) in enumerate(sorted(items, key=lambda x: (-x[1], x[0])), 1)}
    assert tasks > 1


def _grouping_tasks(df, *keys) -> set[int]:
    """Numbers of tasks that rows are dealt over by ``keys``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return {int(n) for n in re.findall(", ".join(f"{k}#\\d+L?" for k in keys) + r"\], (\d+)", plan.replace("RepartitionByExpression [", "["))}


def test_grouping_tasks_grow_with_the_rows(spark, monkeypatch):
    """Nearly every pair is a group of its own, so a fixed number of tasks would run out of memory."""
    monkeypatch.setattr(session, "ROWS_PER_GROUPING_TASK", 10)
    ratings = spark.range(1, 501).selectExpr("id user_id", "id % 7 + 1 item_id", "3.0D rating", "id ts")
    assert _grouping_tasks(quality_report(ratings), "user_id", "item_id") == {50}
