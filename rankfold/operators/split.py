"""Reproducible train/test splits.

The hashed split assigns a row by its pair alone: ``uniform('split', user,
item) < w`` is train. Copies of a pair therefore share a split, and a row's
split depends neither on partitioning nor on order, unlike ``randomSplit``,
which resamples per partition layout. No shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.functions.hashing import DEFAULT_SEED, uniform
from rankfold.session import spread

#: Default share of rows in the train split.
TRAIN_WEIGHT = 0.7
#: 2024-01-01 00:00:00 UTC, the default cutoff of the temporal split.
TEMPORAL_CUTOFF = 1704067200


def is_train(train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED) -> Column:
    return uniform("split", F.col("user_id"), F.col("item_id"), seed) < F.lit(train_weight)


def split_label(train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED) -> Column:
    return F.when(is_train(train_weight, seed), "train").otherwise("test")


def train_test_split(ratings: DataFrame, train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row with all its columns plus ``split`` ('train' or 'test')."""
    return spread(ratings).withColumn("split", split_label(train_weight, seed))


def split_frames(
    ratings: DataFrame, train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` as two filters of the same input."""
    flag = is_train(train_weight, seed)
    ratings = spread(ratings)
    return ratings.where(flag), ratings.where(~flag)


def split_sizes(ratings: DataFrame, train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly two rows, 'train' and 'test', with ``n_rows`` (0 for an empty split)."""
    flag = is_train(train_weight, seed)
    counts = spread(ratings).agg(
        F.sum(F.when(flag, 1).otherwise(0)).alias("train"),
        F.sum(F.when(flag, 0).otherwise(1)).alias("test"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.coalesce("train", F.lit(0)).cast("bigint").alias("n_rows")),
                F.struct(F.lit("test").alias("split"), F.coalesce("test", F.lit(0)).cast("bigint").alias("n_rows")),
            )
        ).alias("s")
    ).select("s.split", "s.n_rows")


def temporal_split(ratings: DataFrame, cutoff: int = TEMPORAL_CUTOFF) -> DataFrame:
    """Rows with ``ts >= cutoff`` are 'test'; earlier rows and null ``ts`` are 'train'."""
    return ratings.withColumn(
        "split", F.when(F.col("ts") >= F.lit(cutoff), "test").otherwise("train")
    )


def mark_held_out(ratings: DataFrame, train_weight: float = TRAIN_WEIGHT, seed: int = DEFAULT_SEED) -> DataFrame:
    """``user_id, item_id, rating`` of every row, and ``held_out``, true for the rows of the test split."""
    return spread(ratings.select("user_id", "item_id", "rating")).withColumn("held_out", ~is_train(train_weight, seed))
