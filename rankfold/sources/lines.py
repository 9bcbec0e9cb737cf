"""Parse raw ``UserID::ItemID::Rating::Timestamp`` text lines into typed ratings.

The whole parser is a column expression, so it runs inside the scan's
whole-stage-generated code and never ships a line to Python.

Rules, applied after trimming ASCII white space (space, tab, CR, LF) from
each ``::``-separated field:

* at least 3 fields;
* fields 1 and 2 are digits only (the user and item ids);
* field 3 is a finite decimal number (the rating);
* field 4, when it is an integer, is the time in epoch seconds, else null;
* fields after the 4th are ignored.

A line breaking a rule gets the first reason that applies, in the order
``empty``, ``too_few_fields``, ``bad_user_id``, ``bad_item_id``,
``bad_rating``. No range check is made: off-scale ratings parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankfold.session import spread
from rankfold.sources.tables import RATING_LINES, RATINGS

#: ASCII white space trimmed from each field.
WHITESPACE = " \t\r\n"

#: Reasons a line is malformed, in the order they are tested.
REJECT_REASONS = ("empty", "too_few_fields", "bad_user_id", "bad_item_id", "bad_rating")

_DIGITS = r"^[0-9]+$"
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

ON_BAD = ("fail", "quarantine", "drop")


class MalformedLineError(ValueError):
    """Raised under ``on_bad='fail'`` with the offending line quoted."""


def _field(fields: Column, n: int) -> Column:
    return F.trim(F.get(fields, n), F.lit(WHITESPACE))


def parsed_columns(value: Column) -> dict[str, Column]:
    """Typed columns and the reject reason of one raw line, as expressions."""
    fields = F.split(value, "::", -1)
    user_s, item_s, rating_s, ts_s = (_field(fields, n) for n in range(4))
    user_id = F.when(user_s.rlike(_DIGITS), user_s.try_cast("bigint"))
    item_id = F.when(item_s.rlike(_DIGITS), item_s.try_cast("bigint"))
    rating = F.when(rating_s.rlike(_DECIMAL), rating_s.try_cast("double"))
    ts = F.when(ts_s.rlike(_INTEGER), ts_s.try_cast("bigint"))
    reason = (
        F.when(F.trim(value, F.lit(WHITESPACE)) == "", "empty")
        .when(F.size(fields) < 3, "too_few_fields")
        .when(user_id.isNull(), "bad_user_id")
        .when(item_id.isNull(), "bad_item_id")
        .when(rating.isNull() | F.isnan(rating) | (F.abs(rating) == float("inf")), "bad_rating")
    )
    return {"user_id": user_id, "item_id": item_id, "rating": rating, "ts": ts, "reason": reason}


def classify_lines(lines: DataFrame) -> DataFrame:
    """``value, user_id, item_id, rating, ts, reason``; reason null for valid lines."""
    cols = parsed_columns(F.col("value"))
    return spread(lines).select("value", *(c.alias(name) for name, c in cols.items()))


def parse_ratings(lines: DataFrame, on_bad: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(ratings, rejected)``.

    ``ratings`` is ``user_id, item_id, rating, ts``, one row per valid line,
    repeats kept. ``rejected`` holds each malformed line unchanged with its
    reason. With ``on_bad='fail'`` (the default) a malformed line stops the job
    when ``ratings`` is computed, quoting the line; 'quarantine' and 'drop'
    keep going (the caller writes or ignores ``rejected``).
    """
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}")
    classified = classify_lines(lines)
    rejected = classified.where(F.col("reason").isNotNull()).select("value", "reason")
    if on_bad == "fail":
        checked = classified.select(
            "*",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("malformed rating line ("), F.col("reason"), F.lit("): "), F.col("value"))),
            ).alias("_check"),
        )
        good = checked.where(F.col("_check").isNull() & F.col("reason").isNull())
    else:
        good = classified.where(F.col("reason").isNull())
    ratings = good.select("user_id", "item_id", "rating", "ts")
    return ratings, rejected


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from Parquet (a ``value`` column) or, for any other path, from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(RATING_LINES).parquet(path)
    return spark.read.schema(RATING_LINES).text(path, lineSep="\n")


def reject_report(lines: DataFrame) -> DataFrame:
    """Malformed lines counted by the first rule they break: ``reason, lines``."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def ingest_ratings(spark: SparkSession, lines_path: str, out_dir: str, on_bad: str = "fail") -> dict[str, int]:
    """Read, parse and write rating lines; return counts read, kept and quarantined.

    Writes ``<out_dir>/ratings`` (typed rows, one per valid line), under
    'quarantine' also ``<out_dir>/quarantine`` (each malformed line unchanged,
    with its reason), and last ``<out_dir>/counts``, one row of the returned
    counts. The lines are counted while the ratings are written. Under 'fail'
    the write stops at the first malformed line and commits nothing.
    """
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}")
    classified = classify_lines(read_rating_lines(spark, lines_path))
    seen = Observation()
    bad = F.col("reason").isNotNull()
    counted = classified.observe(seen, F.count(F.lit(1)).alias("read"), F.count("reason").alias("bad"))
    if on_bad == "fail":
        message = F.concat(F.lit("malformed rating line ("), F.col("reason"), F.lit("): "), F.col("value"))
        counted = counted.where(F.when(bad, F.raise_error(message)).isNull())
    counted.where(~bad).select(*RATINGS.names).write.mode("overwrite").parquet(ratings_table_path(out_dir))
    n_bad = seen.get["bad"]
    if on_bad == "quarantine":
        classified.where(bad).select("value", "reason").write.mode("overwrite").parquet(quarantine_table_path(out_dir))
    counts = {
        "lines_read": seen.get["read"],
        "lines_kept": seen.get["read"] - n_bad,
        "lines_quarantined": n_bad if on_bad == "quarantine" else 0,
    }
    spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()]).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/counts")
    return counts


def ratings_table_path(out_dir: str) -> str:
    return f"{out_dir}/ratings"


def quarantine_table_path(out_dir: str) -> str:
    return f"{out_dir}/quarantine"


def read_ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table written by :func:`ingest_ratings`."""
    return spark.read.schema(RATINGS).parquet(ratings_table_path(out_dir))
