"""Jobs with the saved factor model: scoring, errors, objective, top-k, fold-in.

The saved model is the pair of tables ``user_factors`` and ``item_factors``
(``id, features``, rank 10) beside the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators import evaluate, scoring
from rankfold.operators.foldin import fold_in
from rankfold.operators.model import FactorModel, assert_model_ok, model_check
from rankfold.operators.split import split_frames
from rankfold.operators.topk import list_quality, popular_unseen, recommend_top_k, similar_items
from rankfold.session import new_work_dir, tune, write_table
from rankfold.sources.tables import RATINGS, read_factors, read_ratings, read_score_requests

#: Rank of the saved model.
SAVED_RANK = 10


def saved_model(spark: SparkSession, data_dir: str, rank: int = SAVED_RANK) -> FactorModel:
    return FactorModel(read_factors(spark, data_dir, "user"), read_factors(spark, data_dir, "item"), rank)


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return scoring.factor_predict(read_ratings(spark, data_dir), saved_model(spark, data_dir))


def saved_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.mse(read_ratings(spark, data_dir), saved_model(spark, data_dir), "drop")


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual ratings joined to a separately computed predictions table on the pair."""
    tune(spark)
    ratings = read_ratings(spark, data_dir)
    predictions = scoring.factor_predict(ratings, saved_model(spark, data_dir)).select("user_id", "item_id", "prediction")
    return scoring.prediction_join(ratings, predictions)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return scoring.prediction_preview(read_ratings(spark, data_dir), saved_model(spark, data_dir), 10)


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return scoring.prediction_sample(read_ratings(spark, data_dir), saved_model(spark, data_dir), 5)


def objective_value(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.regularized_loss(read_ratings(spark, data_dir), saved_model(spark, data_dir), 0.05)


def objective_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.loss_gradients(read_ratings(spark, data_dir), saved_model(spark, data_dir), 0.05)


def check_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side: vector count, repeated ids, bad lengths, non-finite entries, coverage."""
    tune(spark)
    model = saved_model(spark, data_dir)
    return model_check(read_ratings(spark, data_dir), model.user_factors, model.item_factors, SAVED_RANK)


def score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the saved model, score every request and write the predictions.

    Fails before scoring when the model check finds repeated ids, vectors of
    the wrong length or non-finite entries.
    """
    tune(spark)
    model = saved_model(spark, data_dir)
    report = model_check(spark.createDataFrame([], RATINGS), model.user_factors, model.item_factors, SAVED_RANK)
    assert_model_ok(report)
    out = out_dir or new_work_dir(spark, "scores")
    return write_table(scoring.batch_score(read_score_requests(spark, data_dir), model), out)


def unservable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    model = saved_model(spark, data_dir)
    return scoring.cold_start_report(read_score_requests(spark, data_dir), model.user_factors, model.item_factors)


def error_by_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.error_by_rating(read_ratings(spark, data_dir), saved_model(spark, data_dir))


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.error_by_user_activity(read_ratings(spark, data_dir), saved_model(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unseen items per known user; written as a table."""
    tune(spark)
    recs = recommend_top_k(read_ratings(spark, data_dir), saved_model(spark, data_dir), k)
    return write_table(recs, new_work_dir(spark, "recommendations"))


def recommendations_for_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unseen items per requested user, from the model or, for users it lacks, from the most popular items."""
    tune(spark)
    ratings, model = read_ratings(spark, data_dir), saved_model(spark, data_dir)
    users = read_score_requests(spark, data_dir).where("user_id IS NOT NULL").select("user_id").distinct()
    known = model.user_factors.join(users, F.col("id") == F.col("user_id"), "left_semi")
    by_model = recommend_top_k(ratings, FactorModel(known, model.item_factors, model.rank), k).withColumn("source", F.lit("model"))
    unknown = users.join(model.user_factors, F.col("id") == F.col("user_id"), "left_anti")
    popular = popular_unseen(unknown, ratings, k).withColumns({"source": F.lit("popular"), "score": F.lit(None).cast("double")})
    recs = by_model.unionByName(popular).select("user_id", "rank", "item_id", "source", "score")
    return write_table(recs, new_work_dir(spark, "recommendations"))


#: Rating from which a held-out item counts as one that the user wanted.
RELEVANT_RATING = 4.0


def evaluate_rankings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Precision, recall and NDCG of top-``k`` lists on held-out ratings, for the saved model and for plain popularity."""
    tune(spark)
    train, test = split_frames(read_ratings(spark, data_dir))
    model = saved_model(spark, data_dir)
    relevant = test.where(F.col("rating") >= RELEVANT_RATING).select("user_id", "item_id").distinct()
    relevant = relevant.join(model.user_factors, F.col("user_id") == F.col("id"), "left_semi")
    users = model.user_factors.join(relevant, F.col("user_id") == F.col("id"), "left_semi")
    lists = {
        "model": recommend_top_k(train, FactorModel(users, model.item_factors, model.rank), k),
        "popular": popular_unseen(users.select(F.col("id").alias("user_id")), train, k),
    }
    rows = [list_quality(recs, relevant, k).select(F.lit(name).alias("model"), "*") for name, recs in lists.items()]
    return rows[0].unionByName(rows[1])


def item_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tune(spark)
    return similar_items(read_factors(spark, data_dir, "item"), SAVED_RANK, k)


def fold_in_users(spark: SparkSession, data_dir: str, reg: float = 0.02) -> DataFrame:
    """Vectors for rated users the model lacks; appended to a copy of the user table."""
    tune(spark)
    model = saved_model(spark, data_dir)
    fresh = fold_in(read_ratings(spark, data_dir), model.user_factors, model.item_factors, "user", SAVED_RANK, reg)
    out = new_work_dir(spark, "user-fold-in")
    written = write_table(fresh, f"{out}/new_users")
    model.user_factors.unionByName(written.select(F.col("user_id").alias("id"), "features")).write.parquet(f"{out}/user_factors")
    return written


def fold_in_items(spark: SparkSession, data_dir: str, reg: float = 0.02) -> DataFrame:
    """Vectors for rated items the model lacks; appended to a copy of the item table."""
    tune(spark)
    model = saved_model(spark, data_dir)
    fresh = fold_in(read_ratings(spark, data_dir), model.item_factors, model.user_factors, "item", SAVED_RANK, reg)
    out = new_work_dir(spark, "item-fold-in")
    written = write_table(fresh, f"{out}/new_items")
    model.item_factors.unionByName(written.select(F.col("item_id").alias("id"), "features")).write.parquet(f"{out}/item_factors")
    return written


# Reference SQL (DuckDB) over tables registered as views under their names.

SCORED_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, list_dot_product(u.features, i.features) AS prediction
FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
"""

SAVED_MODEL_ERROR_SQL = """
SELECT count(*) AS n_scored, avg(power(r.rating - list_dot_product(u.features, i.features), 2)) AS mse
FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
"""

JOINED_PREDICTIONS_SQL = """
WITH p AS (
  SELECT r.user_id, r.item_id, list_dot_product(u.features, i.features) AS prediction
  FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
)
SELECT r.user_id, r.item_id, r.rating, p.prediction
FROM ratings r JOIN p ON r.user_id = p.user_id AND r.item_id = p.item_id
"""

PREDICTION_PREVIEW_SQL = """
SELECT r.user_id, r.item_id, r.rating, list_dot_product(u.features, i.features) AS prediction
FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
ORDER BY r.user_id NULLS FIRST, r.item_id NULLS FIRST, r.rating NULLS FIRST, r.ts NULLS FIRST
LIMIT 10
"""

PREDICTION_SAMPLE_SQL = """
SELECT r.user_id, r.item_id, r.rating, list_dot_product(u.features, i.features) AS prediction
FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
WHERE ('0x' || substr(md5(concat_ws(':', 42, 'split', r.user_id, r.item_id)), 1, 8))::BIGINT / 4294967296.0 >= 0.7
ORDER BY ('0x' || substr(md5(concat_ws(':', 42, 'sample', r.user_id, r.item_id)), 1, 8))::BIGINT / 4294967296.0,
         r.user_id NULLS FIRST, r.item_id NULLS FIRST, r.rating NULLS FIRST, r.ts NULLS FIRST
LIMIT 5
"""

REGULARIZED_LOSS_SQL = """
WITH s AS (
  SELECT r.rating - list_dot_product(u.features, i.features) AS e,
         list_dot_product(u.features, u.features) + list_dot_product(i.features, i.features) AS norms
  FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
)
SELECT count(*) AS n_scored, sum(e * e) AS sse, 0.05 * sum(norms) AS penalty, sum(e * e) + 0.05 * sum(norms) AS loss FROM s
"""

LOSS_GRADIENTS_SQL = """
WITH s AS (
  SELECT r.user_id, r.item_id, r.rating - list_dot_product(u.features, i.features) AS e, u.features AS p, i.features AS q
  FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
), k AS (SELECT range AS k FROM range(10))
SELECT 'user' AS side, user_id AS id, CAST(k AS INTEGER) AS k, sum(-2 * (e * q[k + 1] - 0.05 * p[k + 1])) AS gradient
FROM s, k GROUP BY user_id, k
UNION ALL
SELECT 'item' AS side, item_id AS id, CAST(k AS INTEGER) AS k, sum(-2 * (e * p[k + 1] - 0.05 * q[k + 1])) AS gradient
FROM s, k GROUP BY item_id, k
"""

MODEL_CHECK_SQL = """
WITH f AS (
  SELECT 'user' AS side, id, features FROM user_factors UNION ALL SELECT 'item', id, features FROM item_factors
), rated AS (
  SELECT 'user' AS side, user_id AS id FROM ratings UNION SELECT 'item', item_id FROM ratings
), stats AS (
  SELECT side, count(*) AS n_vectors, count(*) - count(DISTINCT id) AS n_repeated_ids,
         count(*) FILTER (WHERE features IS NULL OR len(features) <> 10) AS n_bad_length,
         count(*) FILTER (WHERE features IS NULL OR NOT list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN features])) AS n_non_finite
  FROM f GROUP BY side
), cover AS (
  SELECT rated.side, count(*) AS n_rated_ids,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.side = rated.side AND f.id = rated.id)) AS n_covered
  FROM rated GROUP BY rated.side
)
SELECT stats.side, n_vectors, n_repeated_ids, n_bad_length, n_non_finite, n_rated_ids, n_covered
FROM stats JOIN cover USING (side)
"""

REQUEST_SCORES_SQL = """
SELECT q.request_id, q.user_id, q.item_id, list_dot_product(u.features, i.features) AS prediction
FROM score_requests q LEFT JOIN user_factors u ON q.user_id = u.id LEFT JOIN item_factors i ON q.item_id = i.id
"""

UNSERVABLE_REQUESTS_SQL = """
SELECT count(*) AS n_requests,
       count(*) FILTER (WHERE q.user_id IS NULL) AS n_null_user,
       count(*) FILTER (WHERE q.user_id IS NOT NULL AND u.id IS NULL) AS n_unknown_user,
       count(*) FILTER (WHERE i.id IS NULL) AS n_unknown_item,
       count(*) FILTER (WHERE q.user_id IS NOT NULL AND u.id IS NOT NULL AND i.id IS NOT NULL) AS n_scorable
FROM score_requests q LEFT JOIN user_factors u ON q.user_id = u.id LEFT JOIN item_factors i ON q.item_id = i.id
"""

ERROR_BY_RATING_SQL = """
WITH s AS (
  SELECT r.rating, list_dot_product(u.features, i.features) AS prediction
  FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
)
SELECT rating, count(*) AS n_scored, avg(power(rating - prediction, 2)) AS mse, avg(prediction) AS mean_prediction
FROM s GROUP BY rating
"""

ERROR_BY_ACTIVITY_SQL = """
WITH act AS (SELECT user_id, count(*) AS activity FROM ratings GROUP BY user_id),
s AS (
  SELECT r.user_id, power(r.rating - list_dot_product(u.features, i.features), 2) AS se
  FROM ratings r JOIN user_factors u ON r.user_id = u.id JOIN item_factors i ON r.item_id = i.id
), b AS (
  SELECT s.user_id, s.se, CASE WHEN activity = 1 THEN '1' WHEN activity <= 5 THEN '2-5' WHEN activity <= 20 THEN '6-20'
                               WHEN activity <= 100 THEN '21-100' ELSE '101+' END AS bucket
  FROM s JOIN act USING (user_id)
)
SELECT bucket, count(DISTINCT user_id) AS n_users, count(*) AS n_scored, avg(se) AS mse FROM b GROUP BY bucket
"""

TOP_K_RECOMMENDATIONS_SQL = """
WITH cand AS (
  SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM user_factors u, item_factors i
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id AND r.item_id = i.id)
)
SELECT user_id, rank, item_id, score FROM (
  SELECT user_id, item_id, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
  FROM cand
) WHERE rank <= 10
"""

SIMILAR_ITEMS_SQL = """
WITH v AS (SELECT id, features, sqrt(list_dot_product(features, features)) AS norm FROM item_factors),
pairs AS (
  SELECT a.id AS item_id, b.id AS neighbor_id, list_dot_product(a.features, b.features) / (a.norm * b.norm) AS similarity
  FROM v a, v b WHERE a.id <> b.id AND a.norm > 0 AND b.norm > 0
)
SELECT item_id, rank, neighbor_id, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank FROM pairs
) WHERE rank <= 10
"""

REQUESTED_RECOMMENDATIONS_SQL = """
WITH asked AS (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL),
popular AS (SELECT item_id, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY item_id),
cand AS (
  SELECT a.user_id, i.id AS item_id, 'model' AS source, list_dot_product(u.features, i.features) AS score, NULL AS n_users
  FROM asked a JOIN user_factors u ON u.id = a.user_id, item_factors i
  UNION ALL
  SELECT a.user_id, p.item_id, 'popular', NULL, p.n_users
  FROM asked a, popular p WHERE a.user_id NOT IN (SELECT id FROM user_factors)
)
SELECT user_id, rank, item_id, source, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, n_users DESC, item_id) AS INTEGER) AS rank
  FROM cand c WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = c.user_id AND r.item_id = c.item_id)
) WHERE rank <= 10
"""

RANKING_QUALITY_SQL = """
WITH s AS (
  SELECT *, ('0x' || substr(md5(concat_ws(':', 42, 'split', user_id, item_id)), 1, 8))::BIGINT / 4294967296.0 < 0.7 AS train
  FROM ratings
),
relevant AS (SELECT DISTINCT user_id, item_id FROM s WHERE NOT train AND rating >= 4 AND user_id IN (SELECT id FROM user_factors)),
wanted AS (SELECT user_id, count(*) AS n FROM relevant GROUP BY user_id),
popular AS (SELECT item_id, count(DISTINCT user_id) AS n_users FROM s WHERE train GROUP BY item_id),
cand AS (
  SELECT 'model' AS model, w.user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM wanted w JOIN user_factors u ON u.id = w.user_id, item_factors i
  UNION ALL SELECT 'popular', w.user_id, p.item_id, p.n_users FROM wanted w, popular p
),
lists AS (
  SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id) AS rank
  FROM cand c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.train AND s.user_id = c.user_id AND s.item_id = c.item_id)
),
hits AS (
  SELECT model, user_id, count(*) AS hits, sum(1 / log2(rank + 1)) AS gain
  FROM lists JOIN relevant USING (user_id, item_id) WHERE rank <= 10 GROUP BY model, user_id
)
SELECT m.model, count(*) AS n_users, avg(coalesce(hits, 0) / 10) AS precision, avg(coalesce(hits, 0) / n) AS recall,
       avg(coalesce(gain, 0) / list_sum(list_transform(range(1, least(10, n) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg
FROM wanted w CROSS JOIN (VALUES ('model'), ('popular')) m(model) LEFT JOIN hits h ON h.model = m.model AND h.user_id = w.user_id
GROUP BY m.model
"""
