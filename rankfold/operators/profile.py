"""Profiles of a ratings table: counts, shape, density, distributions, quality.

Each report is one declarative aggregate, so Spark computes it with partial
(map-side) aggregation and, for one-row reports, a single pass over the
ratings. Exact distinct counts use ``count(DISTINCT ...)``, which Spark plans
as a two-level aggregate that pre-aggregates on the distinct key before
shuffling, so a hot item or a very active user never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.session import deal

#: The platform's rating scale: 0.5 to 5.0 stars in steps of 0.5.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def density_pct(n_ratings: Column, max_user: Column, max_item: Column) -> Column:
    """``100 * n / (M * N)`` in doubles; null when the shape is unknown or 0."""
    return F.try_divide(F.lit(100.0) * n_ratings, max_user.cast("double") * max_item.cast("double"))


def profile(ratings: DataFrame) -> DataFrame:
    """One row: ``n_ratings, n_users, n_items, max_user_id, max_item_id, density_pct``.

    The shape is the largest ids (ids are 1-based positions), and density
    divides the row count, repeats included, by that shape. One pass.
    """
    agg = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
    )
    return agg.select(
        "*", density_pct(F.col("n_ratings"), F.col("max_user_id"), F.col("max_item_id")).alias("density_pct")
    )


def rating_count(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"))


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count_distinct("user_id").alias("n_users"))


def distinct_items(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count_distinct("item_id").alias("n_items"))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.max("user_id").alias("m_rows"), F.max("item_id").alias("n_cols"))


def matrix_density(ratings: DataFrame) -> DataFrame:
    agg = ratings.agg(F.count(F.lit(1)).alias("n"), F.max("user_id").alias("m"), F.max("item_id").alias("k"))
    return agg.select(density_pct(F.col("n"), F.col("m"), F.col("k")).alias("density_pct"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows and share per distinct rating value: ``rating, n_rows, share``."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("rating", "n_rows", (F.col("n_rows") / total.cast("double")).alias("share"))


def quality_report(ratings: DataFrame) -> DataFrame:
    """One row of data-quality counts.

    ``n_exact_repeats`` is rows minus distinct whole rows (nulls equal),
    ``n_pair_repeats`` rows minus distinct pairs; both come from one
    aggregation by pair, so the table is shuffled once.
    """
    on_scale = F.col("rating").isin(*RATING_SCALE)
    # Partitioning by the pair serves both aggregations below, so the rows are shuffled once.
    by_row = deal(ratings, ratings.count(), "user_id", "item_id").groupBy("user_id", "item_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("rating") == 0, 1).otherwise(0)).alias("n_zero"),
        F.sum(F.when((F.col("rating") != 0) & ~on_scale, 1).otherwise(0)).alias("n_off_scale"),
        F.sum(F.when(F.col("ts").isNull(), 1).otherwise(0)).alias("n_null_ts"),
        F.sum(F.when((F.col("user_id") < 1) | (F.col("item_id") < 1), 1).otherwise(0)).alias("n_bad_id"),
    )
    by_pair = by_row.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_rows_distinct"),
        *(F.sum(c).alias(c) for c in ("n_zero", "n_off_scale", "n_null_ts", "n_bad_id")),
    )
    return by_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("n") - F.sum("n_rows_distinct"), F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("n_pair_repeats"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_zero", "n_off_scale", "n_null_ts", "n_bad_id")),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ``n_ratings, n_items, mean_rating, first_ts, last_ts``."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Per item: ``n_ratings, n_users, mean_rating``.

    Distinct raters are counted after a pre-aggregation on ``(item_id,
    user_id)``, so the hot item is spread over many tasks before its final
    merge of small partial counts.
    """
    per_pair = ratings.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return per_pair.groupBy("item_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def popular_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most distinct raters, ties to the smaller id.

    The fallback list for users the model does not know. A global top-k over
    the per-item table, which has one row per item.
    """
    pop = item_popularity(ratings)
    w = Window.orderBy(F.desc("n_users"), F.asc("item_id"))
    return (
        pop.orderBy(F.desc("n_users"), F.asc("item_id"))
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "n_users", "mean_rating")
    )


def month_of_epoch(ts: Column) -> Column:
    """UTC calendar month ``YYYY-MM`` of epoch seconds, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(ts / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC month of ``ts`` (null month for null ts): volume, active users, mean."""
    return (
        ratings.select(month_of_epoch(F.col("ts")).alias("month"), "user_id", "rating")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )
