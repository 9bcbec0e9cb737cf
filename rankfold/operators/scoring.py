"""Scoring user-item pairs with a factor model.

A prediction is the bare dot product ``p_u . q_i``: no bias, clipping or
rounding. Factor lookups are equi-joins on the ids. Spark broadcasts a side
only when its size is under the broadcast threshold, from file statistics at
planning time or from measured shuffle output under adaptive execution;
otherwise the join shuffles on the id and adaptive execution splits a hot
item's partition. ``check_broadcast=True`` instead counts both factor tables
first and marks a side for broadcast when its rows fit the byte budget of
:func:`rankfold.session.maybe_broadcast`.

Cold-start rules, for a pair whose user or item has no vector:

* ``'drop'``: the row is left out;
* ``'null'``: the row stays with a null prediction;
* ``'init'``: the missing vector is the hashed start vector of that id,
  as an untrained gradient model would hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.hashing import hashed_vector, uniform
from rankfold.functions.vectors import dot
from rankfold.operators.model import FactorModel
from rankfold.operators.split import is_train
from rankfold.session import maybe_broadcast, spread

COLD_START = ("drop", "null", "init")


def _factor_row_bytes(rank: int) -> int:
    return 8 * rank + 48


def attach_factors(
    pairs: DataFrame, model: FactorModel, cold_start: str = "drop", check_broadcast: bool = False
) -> DataFrame:
    """``pairs`` plus ``p`` and ``q``, the user's and item's vectors, under a cold-start rule."""
    if cold_start not in COLD_START:
        raise ValueError(f"cold_start must be one of {COLD_START}")
    users = model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("p"))
    items = model.item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("q"))
    if check_broadcast:
        row_bytes = _factor_row_bytes(model.rank)
        items = maybe_broadcast(items, row_bytes)
        users = maybe_broadcast(users, row_bytes)
    how = "inner" if cold_start == "drop" else "left"
    out = pairs.join(users, "user_id", how).join(items, "item_id", how)
    if cold_start == "init":
        out = out.withColumn(
            "p", F.coalesce("p", F.when(F.col("user_id").isNotNull(), hashed_vector("user", F.col("user_id"), model.rank, model.seed)))
        ).withColumn(
            "q", F.coalesce("q", F.when(F.col("item_id").isNotNull(), hashed_vector("item", F.col("item_id"), model.rank, model.seed)))
        )
    return out


def predict(pairs: DataFrame, model: FactorModel, cold_start: str = "drop", check_broadcast: bool = False) -> DataFrame:
    """``pairs`` with every input column kept plus ``prediction``."""
    cols = pairs.columns
    scored = attach_factors(pairs, model, cold_start, check_broadcast)
    return scored.select(*cols, dot("p", "q", model.rank).alias("prediction"))


def factor_predict(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Rating rows whose user and item both have vectors: ``user_id, item_id, rating, prediction``."""
    return predict(ratings.select("user_id", "item_id", "rating"), model, "drop")


def prediction_join(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner equi-join of actual ratings with a separate predictions table on the pair.

    A pair with ``d`` rating rows and ``d`` prediction rows gives ``d * d``
    rows: each actual rating meets each prediction copy.
    """
    return ratings.select("user_id", "item_id", "rating").join(
        predictions.select("user_id", "item_id", "prediction"), ["user_id", "item_id"], "inner"
    )


def prediction_preview(ratings: DataFrame, model: FactorModel, n: int = 10) -> DataFrame:
    """The first ``n`` scored rows in ``(user_id, item_id, rating, ts)`` order, nulls first."""
    scored = predict(ratings.select("user_id", "item_id", "rating", "ts"), model, "drop")
    return (
        scored.orderBy(
            F.asc_nulls_first("user_id"), F.asc_nulls_first("item_id"), F.asc_nulls_first("rating"), F.asc_nulls_first("ts")
        )
        .limit(n)
        .select("user_id", "item_id", "rating", "prediction")
    )


def prediction_sample(
    ratings: DataFrame, model: FactorModel, n: int = 5, seed: int = 42, train_weight: float = 0.7
) -> DataFrame:
    """``n`` scored test rows chosen by the hashed draw ``uniform('sample', user, item)``.

    Ties in the draw go by ``user_id, item_id, rating, ts`` (nulls first). The
    choice is a global top-n, planned as a per-partition top-n and a merge.
    """
    test = spread(ratings).where(~is_train(train_weight, seed)).select("user_id", "item_id", "rating", "ts")
    scored = predict(test, model, "drop")
    key = uniform("sample", F.col("user_id"), F.col("item_id"), seed)
    return (
        scored.orderBy(
            key, F.asc_nulls_first("user_id"), F.asc_nulls_first("item_id"), F.asc_nulls_first("rating"), F.asc_nulls_first("ts")
        )
        .limit(n)
        .select("user_id", "item_id", "rating", "prediction")
    )


def batch_score(requests: DataFrame, model: FactorModel) -> DataFrame:
    """One row per request, none dropped: ``request_id, user_id, item_id, prediction``.

    The prediction is null when the user id is null or either id has no
    vector. Equal pairs get equal predictions.
    """
    base = requests.select("request_id", "user_id", "item_id")
    return predict(base, model, "null")


def cold_start_report(requests: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row of request counts by why the model cannot serve them.

    ``n_unknown_item`` counts unknown items whatever the user, so the causes
    may overlap; ``n_scorable`` counts requests with both vectors.
    """
    known_users = user_factors.select(F.col("id").alias("user_id")).distinct().withColumn("u_known", F.lit(True))
    known_items = item_factors.select(F.col("id").alias("item_id")).distinct().withColumn("i_known", F.lit(True))
    known_items = maybe_broadcast(known_items, 16)
    known_users = maybe_broadcast(known_users, 16)
    flagged = (
        requests.select("request_id", "user_id", "item_id")
        .join(known_users, "user_id", "left")
        .join(known_items, "item_id", "left")
    )
    u_known = F.col("u_known").isNotNull()
    i_known = F.col("i_known").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_null_user"),
        F.count(F.when(F.col("user_id").isNotNull() & ~u_known, 1)).alias("n_unknown_user"),
        F.count(F.when(~i_known, 1)).alias("n_unknown_item"),
        F.count(F.when(F.col("user_id").isNotNull() & u_known & i_known, 1)).alias("n_scorable"),
    )
