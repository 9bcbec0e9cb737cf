"""Errors of alternating least squares after each iteration of one training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.hashing import DEFAULT_SEED
from rankfold.operators.als import AlsTraining, lay_out
from rankfold.session import new_work_dir, write_table


def als_history(
    train: DataFrame, test: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.02, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``iteration, train_loss, train_mse, n_scored, test_mse`` of one training, written as a table.

    ``train_loss`` is the objective ``sum over rows (r - p_u . q_i)^2 + reg
    (|p_u|^2 + |q_i|^2)``, which no half-step can raise. Test rows of ids that
    are absent from ``train`` are left out. The tasks that hold the ratings
    measure the errors.
    """
    spark = train.sparkSession
    both = [rows.select("user_id", "item_id", "rating", F.lit(fold).alias("fold")) for fold, rows in enumerate((train, test))]
    training = AlsTraining(spark, lay_out(both[0].unionByName(both[1])), rank, reg, seed, held_out=1)
    rows = []
    for n in range(1, iterations + 1):
        training.iterate()
        found = training.errors()
        test_mse = found["test_sse"] / found["n_scored"] if found["n_scored"] else None
        rows.append((n, found["loss"], found["sse"] / found["n_train"], found["n_scored"], test_mse))
    history = spark.createDataFrame(
        rows, "iteration int, train_loss double, train_mse double, n_scored bigint, test_mse double"
    )
    return write_table(history, f"{new_work_dir(spark, 'als-history')}/history")
