"""Jobs over the ratings table and raw rating lines: ingest, profiles, splits.

Each job takes the session and the folder holding the tables and returns a
DataFrame. Jobs that publish a table write it to a fresh folder under the
session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators import matrix, overlap, profile, split
from rankfold.operators.changes import dedupe_latest
from rankfold.session import new_work_dir, tune, write_table
from rankfold.sources import lines as line_parser
from rankfold.sources.tables import read_ratings, table_path


def ingest_rating_lines(
    spark: SparkSession, data_dir: str, on_bad: str = "quarantine", out_dir: str | None = None
) -> DataFrame:
    """Parse ``rating_lines`` into the typed ratings table.

    Writes the typed table, the counts of lines read, kept and quarantined and,
    under 'quarantine', the malformed lines unchanged; returns the typed rows.
    """
    tune(spark)
    out = out_dir or new_work_dir(spark, "ingest")
    line_parser.ingest_ratings(spark, table_path(data_dir, "rating_lines"), out, on_bad)
    return line_parser.read_ingested_ratings(spark, out)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed raw lines counted by the first parsing rule they break."""
    tune(spark)
    return line_parser.reject_report(line_parser.read_rating_lines(spark, table_path(data_dir, "rating_lines")))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.profile(read_ratings(spark, data_dir))


def count_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_count(read_ratings(spark, data_dir))


def count_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_users(read_ratings(spark, data_dir))


def count_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_items(read_ratings(spark, data_dir))


def rating_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.matrix_shape(read_ratings(spark, data_dir))


def rating_matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.matrix_density(read_ratings(spark, data_dir))


def pairs_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.candidate_pairs(read_ratings(spark, data_dir))


def sparse_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return matrix.rating_matrix(read_ratings(spark, data_dir))


def hashed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.train_test_split(read_ratings(spark, data_dir))


def hashed_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_sizes(read_ratings(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.temporal_split(read_ratings(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.rating_histogram(read_ratings(spark, data_dir))


def ratings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.quality_report(read_ratings(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.user_activity(read_ratings(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.item_popularity(read_ratings(spark, data_dir))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.popular_items(read_ratings(spark, data_dir), 10)


def items_rated_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related titles without a model: for each item, the 10 others whose raters overlap most with its own."""
    tune(spark)
    return overlap.items_rated_together(read_ratings(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return profile.ratings_by_month(read_ratings(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each pair's latest rating and write the deduplicated table."""
    tune(spark)
    out = new_work_dir(spark, "ratings-latest")
    return write_table(dedupe_latest(read_ratings(spark, data_dir)), out)


# Reference SQL (DuckDB) over tables registered as views under their names.
# They state what the jobs above return and serve as test oracles.

PARSED_RATING_LINES_SQL = r"""
WITH parts AS (
  SELECT string_split(value, '::') AS f FROM rating_lines
), fields AS (
  SELECT len(f) AS n,
         trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS i,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS r,
         trim(f[4], ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM parts
)
SELECT TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id, TRY_CAST(r AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts
FROM fields
WHERE n >= 3 AND regexp_full_match(u, '[0-9]+') AND regexp_full_match(i, '[0-9]+')
  AND regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(i AS BIGINT) IS NOT NULL
"""

REJECTED_LINES_BY_REASON_SQL = r"""
WITH parts AS (
  SELECT value, string_split(value, '::') AS f FROM rating_lines
), fields AS (
  SELECT value, len(f) AS n,
         trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS u,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS i,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS r
  FROM parts
), reasons AS (
  SELECT CASE
    WHEN trim(value, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty'
    WHEN n < 3 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(u, '[0-9]+') OR TRY_CAST(u AS BIGINT) IS NULL THEN 'bad_user_id'
    WHEN NOT regexp_full_match(i, '[0-9]+') OR TRY_CAST(i AS BIGINT) IS NULL THEN 'bad_item_id'
    WHEN NOT regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_rating'
  END AS reason
  FROM fields
)
SELECT reason, count(*) AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""

RATINGS_PROFILE_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       max(user_id) AS max_user_id, max(item_id) AS max_item_id,
       100.0 * count(*) / (max(user_id)::DOUBLE * max(item_id)::DOUBLE) AS density_pct
FROM ratings
"""

RATING_COUNT_SQL = "SELECT count(*) AS n_ratings FROM ratings"

DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM ratings"

DISTINCT_ITEMS_SQL = "SELECT count(DISTINCT item_id) AS n_items FROM ratings"

MATRIX_SHAPE_SQL = "SELECT max(user_id) AS m_rows, max(item_id) AS n_cols FROM ratings"

MATRIX_DENSITY_SQL = """
SELECT 100.0 * count(*) / (max(user_id)::DOUBLE * max(item_id)::DOUBLE) AS density_pct FROM ratings
"""

CANDIDATE_PAIRS_SQL = "SELECT user_id, item_id FROM ratings"

RATING_MATRIX_SQL = """
SELECT user_id, item_id, sum(rating) AS rating FROM ratings GROUP BY user_id, item_id HAVING sum(rating) <> 0
"""

HASHED_SPLIT_SQL = """
SELECT user_id, item_id, rating, ts,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', 42, 'split', user_id, item_id)), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM ratings
"""

HASHED_SPLIT_SIZES_SQL = """
WITH s AS (
  SELECT CASE WHEN ('0x' || substr(md5(concat_ws(':', 42, 'split', user_id, item_id)), 1, 8))::BIGINT / 4294967296.0 < 0.7
              THEN 'train' ELSE 'test' END AS split
  FROM ratings
)
SELECT k.split, count(s.split) AS n_rows
FROM (VALUES ('train'), ('test')) AS k(split) LEFT JOIN s ON s.split = k.split
GROUP BY k.split
"""

TIME_SPLIT_SQL = """
SELECT user_id, item_id, rating, ts, CASE WHEN ts >= 1704067200 THEN 'test' ELSE 'train' END AS split FROM ratings
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM ratings GROUP BY rating
"""

RATINGS_QUALITY_SQL = """
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)) AS n_exact_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS n_pair_repeats,
       count(*) FILTER (WHERE rating = 0) AS n_zero,
       count(*) FILTER (WHERE rating <> 0 AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_off_scale,
       count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE user_id < 1 OR item_id < 1) AS n_bad_id
FROM ratings
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

ITEM_POPULARITY_SQL = """
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY item_id
"""

POPULAR_ITEMS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, item_id) AS INTEGER) AS rank,
         item_id, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
  FROM ratings GROUP BY item_id
) WHERE rank <= 10
"""

MONTHLY_VOLUME_SQL = """
SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""

ITEMS_RATED_TOGETHER_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, item_id FROM ratings),
sizes AS (SELECT item_id, count(*) AS n FROM pairs GROUP BY item_id),
common AS (
  SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
scored AS (
  SELECT c.*, n_common / (a.n + b.n - n_common) AS similarity
  FROM common c JOIN sizes a ON a.item_id = c.item_id JOIN sizes b ON b.item_id = c.neighbor_id
)
SELECT item_id, rank, neighbor_id, n_common, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank FROM scored
) WHERE rank <= 10
"""
