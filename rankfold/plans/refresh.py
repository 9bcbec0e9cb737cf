"""Periodic retraining: current ratings in, the better of two models out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators.als import fit_als
from rankfold.operators.model import FactorModel
from rankfold.operators.scoring import predict
from rankfold.operators.split import is_train, split_frames
from rankfold.plans.changes import merged_ratings
from rankfold.plans.scoring import saved_model
from rankfold.plans.training import ALS_ITERATIONS, ALS_RANK, ALS_REG
from rankfold.session import new_work_dir, tune


def refresh_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change log, train anew, and publish the model that does better on held-out ratings.

    Both models are compared on the test rows that both can score; a tie, or no
    such row, keeps the saved one. Writes under ``out_dir`` the current
    ``ratings``, the ``retrained`` factor tables, and ``serving``, the published
    vectors partitioned by side, so that one commit replaces both sides.
    Returns one row: ``n_ratings, n_train, n_test, n_compared, saved_mse,
    retrained_mse, published``.
    """
    tune(spark)
    out = out_dir or new_work_dir(spark, "model-refresh")
    ratings = merged_ratings(spark, data_dir, f"{out}/ratings")
    train, test = split_frames(ratings)
    fit_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG).write(f"{out}/retrained")
    retrained = FactorModel.read(spark, f"{out}/retrained", ALS_RANK)
    saved = saved_model(spark, data_dir)

    by_saved = predict(test.select("user_id", "item_id", "rating"), saved, "drop").withColumnRenamed("prediction", "by_saved")
    scored = predict(by_saved, retrained, "drop")
    errors = scored.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.avg((F.col("rating") - F.col("by_saved")) ** 2).alias("saved_mse"),
        F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("retrained_mse"),
    ).first()
    sizes = ratings.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(is_train(), 1)).alias("n_train")).first()
    better = errors["n_compared"] > 0 and errors["retrained_mse"] < errors["saved_mse"]
    (retrained if better else saved).long_form().write.mode("overwrite").partitionBy("side").parquet(f"{out}/serving")
    return spark.createDataFrame(
        [(sizes["n"], sizes["n_train"], sizes["n"] - sizes["n_train"], *errors, "retrained" if better else "saved")],
        "n_ratings bigint, n_train bigint, n_test bigint, n_compared bigint, saved_mse double, retrained_mse double, "
        "published string",
    )
