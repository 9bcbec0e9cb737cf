"""Explicit schemas and readers for the ratings platform's tables.

Every reader names its schema instead of inferring one, so a file with a
drifted type fails at read time rather than deep inside a job. Tables live as
``<data_dir>/<name>.parquet``; any Hadoop-compatible path works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

RATING_LINES = T.StructType([T.StructField("value", T.StringType())])

RATING_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FACTORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "rating_lines": RATING_LINES,
    "rating_changes": RATING_CHANGES,
    "user_factors": FACTORS,
    "item_factors": FACTORS,
    "score_requests": SCORE_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_changes")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_factors(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """Saved factor table of ``side`` ('user' or 'item'): ``id, features``."""
    if side not in ("user", "item"):
        raise ValueError("side must be 'user' or 'item'")
    return read_table(spark, data_dir, f"{side}_factors")
