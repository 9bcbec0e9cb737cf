"""Streaming jobs run to completion over what has landed, then read back.

The landing folder of each stream is the table's Parquet file in the data
folder (matched by a glob, so further files named alike would be picked up).
Progress and outputs live in the folder ``work``: a later run with the same folder
goes on with what has landed since. By default each run takes a fresh shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.session import new_work_dir, tune
from rankfold.sources.tables import read_factors, read_ratings
from rankfold.streaming import jobs


def _landing(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def ingest_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    tune(spark)
    work = work or new_work_dir(spark, "ingest-stream")
    jobs.start_ingest(spark, _landing(data_dir, "rating_lines"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return jobs.read_ingested(spark, f"{work}/out")


def profile_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    tune(spark)
    work = work or new_work_dir(spark, "profile-stream")
    jobs.start_ingest(spark, _landing(data_dir, "rating_lines"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return jobs.read_profile(spark, f"{work}/out")


def merge_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    tune(spark)
    work = work or new_work_dir(spark, "merge-stream")
    base = read_ratings(spark, data_dir)
    jobs.start_merge(spark, _landing(data_dir, "rating_changes"), base, f"{work}/ratings", f"{work}/checkpoint").awaitTermination()
    return jobs.read_merged(spark, f"{work}/ratings")


def change_counts_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    tune(spark)
    work = work or new_work_dir(spark, "change-counts")
    jobs.start_change_counts(spark, _landing(data_dir, "rating_changes"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return jobs.read_change_counts(spark, f"{work}/out", f"{work}/checkpoint")


def trending_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    tune(spark)
    work = work or new_work_dir(spark, "trending")
    jobs.start_trending(spark, _landing(data_dir, "rating_changes"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return jobs.read_trending(spark, f"{work}/out")


def scoring_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    tune(spark)
    work = work or new_work_dir(spark, "scoring-stream")
    jobs.start_scoring(
        spark,
        _landing(data_dir, "score_requests"),
        read_factors(spark, data_dir, "user"),
        read_factors(spark, data_dir, "item"),
        f"{work}/out",
        f"{work}/checkpoint",
    ).awaitTermination()
    return jobs.read_scores(spark, f"{work}/out")


# Reference SQL (DuckDB): after the whole input, each stream's table equals a batch query.

CHANGE_COUNTS_BY_HOUR_SQL = """
WITH log AS (
  SELECT * FROM rating_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
)
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start, op, count(*) AS n_changes
FROM log GROUP BY 1, 2
"""

TRENDING_ITEMS_BY_DAY_SQL = """
WITH log AS (
  SELECT * FROM rating_changes WHERE op = 'upsert'
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), c AS (
  SELECT epoch_ms((floor(epoch(changed_at) / 86400) * 86400000)::BIGINT)::DATE AS day, item_id, count(*) AS n_upserts
  FROM log GROUP BY 1, 2
)
SELECT day, rank, item_id, n_upserts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_upserts DESC, item_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
"""

STREAMED_PROFILE_SQL = r"""
WITH parts AS (
  SELECT string_split(value, '::') AS f FROM rating_lines
), fields AS (
  SELECT len(f) AS n,
         trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS i,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS r
  FROM parts
), good AS (
  SELECT TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id FROM fields
  WHERE n >= 3 AND regexp_full_match(u, '[0-9]+') AND regexp_full_match(i, '[0-9]+')
    AND regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(i AS BIGINT) IS NOT NULL
)
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       max(user_id) AS max_user_id, max(item_id) AS max_item_id,
       100.0 * count(*) / (max(user_id)::DOUBLE * max(item_id)::DOUBLE) AS density_pct
FROM good
"""
