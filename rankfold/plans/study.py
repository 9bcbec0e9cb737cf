"""One application over a file of rating lines: profile, both trainers, and their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators import evaluate, profile
from rankfold.operators.als import fit_als
from rankfold.plans.gradient import SGD_EPOCHS, SGD_RANK, SGD_REG, SGD_STEP, evaluate_training
from rankfold.plans.training import ALS_ITERATIONS, ALS_RANK, ALS_REG
from rankfold.session import new_work_dir, tune
from rankfold.sources.lines import ingest_ratings, read_ingested_ratings


def study_rating_file(
    spark: SparkSession,
    lines_path: str,
    out_dir: str | None = None,
    rank: int = SGD_RANK,
    epochs: int = SGD_EPOCHS,
    step: float = SGD_STEP,
    reg: float = SGD_REG,
) -> DataFrame:
    """Profile the ratings of a text file, fit ALS and SGD, and report their errors in one row.

    ``rank``, ``epochs``, ``step`` and ``reg`` are those of the SGD training.
    Writes under ``out_dir`` the typed ratings, the quarantined lines and the
    counts (``lines``), and the SGD factors, loss history and held-out
    predictions (``sgd``).
    """
    tune(spark)
    out = out_dir or new_work_dir(spark, "study")
    counts = ingest_ratings(spark, lines_path, f"{out}/lines", "quarantine")
    ratings = read_ingested_ratings(spark, f"{out}/lines")
    shape = profile.profile(ratings).first()
    als = fit_als(ratings, ALS_RANK, ALS_ITERATIONS, ALS_REG)
    row = {
        "n_lines": counts["lines_read"],
        **{name: shape[name] for name in ("n_ratings", "n_users", "n_items", "density_pct")},
        "als_mse": evaluate.mse(ratings, als, "drop").first()["mse"],
        **evaluate_training(ratings, f"{out}/sgd", rank, epochs, step, reg),
    }
    return spark.createDataFrame(
        [row],
        "n_lines bigint, n_ratings bigint, n_users bigint, n_items bigint, density_pct double, als_mse double, "
        "n_train bigint, n_test bigint, baseline_mse double, train_mse double, test_mse double",
    )
