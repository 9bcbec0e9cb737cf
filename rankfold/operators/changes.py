"""The rating change log: deduplication, merging into ratings, time travel, lateness.

Winners are picked with ``max`` over an ordered struct per key, which Spark
aggregates partially on every task before the shuffle, so a key with a huge
number of rows (a hot pair, a repeated delivery) never sits whole in one task.
The merge is then a full outer join of two tables with one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A change is late when it arrives more than this many seconds after it was made.
LATE_AFTER_SECONDS = 3600


def dedupe_latest(ratings: DataFrame) -> DataFrame:
    """One row per ``(user_id, item_id)``: the latest (largest ``ts``, null oldest; ties to the larger rating)."""
    best = F.max(F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts"), F.col("rating")))
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(best.alias("b"))
        .select("user_id", "item_id", F.col("b.rating").alias("rating"), F.col("b.ts").alias("ts"))
    )


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; repeated deliveries are identical copies."""
    return changes.dropDuplicates(["change_id"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per pair, the change with the latest ``changed_at`` (ties to the larger ``change_id``).

    ``user_id, item_id, changed_at, change_id, op, rating``. The pick is a
    maximum, so winners of separate batches of the log can be merged by
    picking again. Upserts without a rating are ignored. Arrival order plays no part, so a late
    change still applies and a late older change never overrides a newer one.
    """
    usable = changes.where((F.col("op") == "delete") | ((F.col("op") == "upsert") & F.col("rating").isNotNull()))
    best = F.max(F.struct("changed_at", "change_id", "op", "rating"))
    return (
        usable.groupBy("user_id", "item_id")
        .agg(best.alias("w"))
        .select(
            "user_id",
            "item_id",
            F.col("w.changed_at").alias("changed_at"),
            F.col("w.change_id").alias("change_id"),
            F.col("w.op").alias("op"),
            F.col("w.rating").alias("rating"),
        )
    )


def apply_changes(base_latest: DataFrame, winners: DataFrame) -> DataFrame:
    """Changes win over base rows; 'delete' removes the pair, 'upsert' sets rating and ts."""
    b = base_latest.select("user_id", "item_id", F.col("rating").alias("b_rating"), F.col("ts").alias("b_ts"))
    w = winners.select(
        "user_id", "item_id", F.col("op").alias("w_op"), F.col("rating").alias("w_rating"),
        F.unix_seconds("changed_at").alias("w_ts"),
    )
    merged = b.join(w, ["user_id", "item_id"], "full_outer")
    changed = F.col("w_op").isNotNull()
    return merged.where(~changed | (F.col("w_op") == "upsert")).select(
        "user_id",
        "item_id",
        F.when(changed, F.col("w_rating")).otherwise(F.col("b_rating")).alias("rating"),
        F.when(changed, F.col("w_ts")).otherwise(F.col("b_ts")).alias("ts"),
    )


def merge_changes(ratings: DataFrame, changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Current rating per pair: the latest base row with the change log applied.

    With ``as_of`` (a timestamp column or literal), only changes made up to
    that moment count, whenever they arrived. Applying the same log to the
    result again changes nothing.
    """
    # Repeated deliveries are identical rows, so they cannot change a maximum: no dedupe is needed.
    log = changes
    if as_of is not None:
        log = log.where(F.col("changed_at") <= as_of)
    return apply_changes(dedupe_latest(ratings), winning_changes(log))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_change_report(changes: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of ``changed_at``: ``n_changes``, ``n_late`` and ``max_delay_s`` (whole seconds, rounded down)."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (
        dedupe_changes(changes)
        .select(utc_day(F.col("changed_at")).alias("day"), delay_us.alias("delay_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count(F.when(F.col("delay_us") > F.lit(late_after_s * 1_000_000), 1)).alias("n_late"),
            F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        )
    )
