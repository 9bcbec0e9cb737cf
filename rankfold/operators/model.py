"""Factor models: two tables of ``id, features`` vectors, one per side.

Both trainers return a :class:`FactorModel`, so scoring and evaluation are
written once. A model can be stored and exchanged in long form, one table of
``side, id, features``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.hashing import DEFAULT_SEED, hashed_vector
from rankfold.functions.vectors import all_finite


@dataclass(frozen=True)
class FactorModel:
    """User and item vectors; a prediction is the dot product of the two."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int
    seed: int = DEFAULT_SEED

    def long_form(self) -> DataFrame:
        """``side, id, features`` with side 'user' or 'item'."""
        return factors_long(self.user_factors, self.item_factors)

    def write(self, path: str, mode: str = "overwrite") -> None:
        """Write the two factor tables as ``<path>/user_factors`` and ``<path>/item_factors``."""
        self.user_factors.write.mode(mode).parquet(f"{path}/user_factors")
        self.item_factors.write.mode(mode).parquet(f"{path}/item_factors")

    @staticmethod
    def read(spark, path: str, rank: int, seed: int = DEFAULT_SEED) -> "FactorModel":
        return FactorModel(
            spark.read.parquet(f"{path}/user_factors"), spark.read.parquet(f"{path}/item_factors"), rank, seed
        )


def factors_long(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    return user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        item_factors.select(F.lit("item").alias("side"), "id", "features")
    )


def hashed_factors(ids: DataFrame, side: str, rank: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``id, features`` with entry k equal to ``uniform(side, id, k)``; ``ids`` has column ``id``."""
    return ids.select("id", hashed_vector(side, F.col("id"), rank, seed).alias("features"))


def init_factors(ratings: DataFrame, rank: int, seed: int = DEFAULT_SEED) -> FactorModel:
    """Seeded pseudo-random start vectors, entries in [0, 1), for every id of ``ratings``.

    A vector depends only on its side, id, position and seed, never on which
    other ids exist, so the same id gets the same start in any split.
    """
    users = ratings.select(F.col("user_id").alias("id")).distinct()
    items = ratings.select(F.col("item_id").alias("id")).distinct()
    return FactorModel(
        hashed_factors(users, "user", rank, seed), hashed_factors(items, "item", rank, seed), rank, seed
    )


def model_check(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int = 10) -> DataFrame:
    """Per side: vector count, repeated ids, bad lengths, non-finite vectors, coverage of rated ids.

    A model passes when ``n_repeated_ids``, ``n_bad_length`` and
    ``n_non_finite`` are all 0 on both sides.
    """

    def side_report(side: str, factors: DataFrame, id_col: str) -> DataFrame:
        per_id = factors.groupBy("id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("features").isNull() | (F.size("features") != rank), 1).otherwise(0)).alias("bad_len"),
            F.sum(F.when(F.col("features").isNull() | ~all_finite("features"), 1).otherwise(0)).alias("non_finite"),
        )
        rated = ratings.select(F.col(id_col).alias("id")).distinct().withColumn("rated", F.lit(1))
        both = per_id.join(rated, "id", "full_outer")
        return both.agg(
            F.lit(side).alias("side"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_vectors"),
            F.coalesce(F.sum("n") - F.count("n"), F.lit(0)).cast("bigint").alias("n_repeated_ids"),
            F.coalesce(F.sum("bad_len"), F.lit(0)).cast("bigint").alias("n_bad_length"),
            F.coalesce(F.sum("non_finite"), F.lit(0)).cast("bigint").alias("n_non_finite"),
            F.count("rated").cast("bigint").alias("n_rated_ids"),
            F.count(F.when(F.col("rated").isNotNull() & F.col("n").isNotNull(), 1)).cast("bigint").alias("n_covered"),
        )

    return side_report("user", user_factors, "user_id").unionByName(side_report("item", item_factors, "item_id"))


class ModelCheckError(ValueError):
    """A saved model failed validation and must not be used for scoring."""


def assert_model_ok(report: DataFrame) -> None:
    """Raise :class:`ModelCheckError` when any side of a :func:`model_check` report has errors."""
    bad = report.where((F.col("n_repeated_ids") > 0) | (F.col("n_bad_length") > 0) | (F.col("n_non_finite") > 0))
    rows = bad.collect()
    if rows:
        raise ModelCheckError(f"factor model failed its checks: {[r.asDict() for r in rows]}")
