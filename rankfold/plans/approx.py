"""Approximate reports: distinct users, monthly actives, activity quantiles, heavy items, ANN top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators import approx
from rankfold.plans.scoring import SAVED_RANK, saved_model
from rankfold.session import tune
from rankfold.sources.tables import read_factors, read_ratings


def distinct_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx.approx_distinct_users(read_ratings(spark, data_dir))


def monthly_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx.approx_monthly_users(read_ratings(spark, data_dir))


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx.approx_activity_quantiles(read_ratings(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx.heavy_items(read_ratings(spark, data_dir), 0.01)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx.approx_similar_items(read_factors(spark, data_dir, "item"), SAVED_RANK, 10)


def approximate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return approx.approx_recommend_top_k(read_ratings(spark, data_dir), saved_model(spark, data_dir), 10)


# Reference SQL (DuckDB): the heavy-item counts are exact, so a batch query states them.

HEAVY_ITEMS_SQL = """
SELECT item_id, count(*) AS n_ratings_est FROM ratings GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)
"""
