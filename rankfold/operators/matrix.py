"""The rating matrix in coordinate form, and the pairs a model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One cell per ``(user_id, item_id)``: ratings of repeated rows summed, zero sums dropped.

    This is the sparse matrix the gradient trainer walks. Ids keep their own
    values; nothing is re-indexed. A partial aggregate per partition runs
    before the shuffle on the pair.
    """
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(F.sum("rating").alias("rating"))
        .where(F.col("rating") != 0)
    )


def candidate_pairs(ratings: DataFrame) -> DataFrame:
    """The ``(user_id, item_id)`` of every row, repeats kept."""
    return ratings.select("user_id", "item_id")
