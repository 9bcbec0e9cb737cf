"""Jobs over the rating change log: deduplication, merge, time travel, lateness."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators import changes
from rankfold.session import new_work_dir, tune, write_table
from rankfold.sources.tables import read_rating_changes, read_ratings

#: Default moment of :func:`ratings_as_of`: 2024-07-01 00:00:00 UTC.
AS_OF_DEFAULT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def deduplicated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return changes.dedupe_changes(read_rating_changes(spark, data_dir))


def merged_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change log to the ratings and write the result as a new table version.

    The base table is only read; the merged table goes to a new folder, so the
    base stays readable until the caller switches to the new version, and a
    rerun with the same log writes the same table.
    """
    tune(spark)
    merged = changes.merge_changes(read_ratings(spark, data_dir), read_rating_changes(spark, data_dir))
    return write_table(merged, out_dir or new_work_dir(spark, "ratings-merged"))


def ratings_as_of(spark: SparkSession, data_dir: str, moment: datetime = AS_OF_DEFAULT) -> DataFrame:
    """Ratings as they stood at ``moment``: only changes made up to then are applied."""
    tune(spark)
    return changes.merge_changes(
        read_ratings(spark, data_dir), read_rating_changes(spark, data_dir), as_of=F.lit(moment).cast("timestamp")
    )


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return changes.late_change_report(read_rating_changes(spark, data_dir))


# Reference SQL (DuckDB) over tables registered as views under their names.

DEDUPLICATED_CHANGES_SQL = """
SELECT change_id, user_id, item_id, op, rating, changed_at, received_at FROM rating_changes
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
"""

MERGED_RATINGS_SQL = """
WITH base AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
), log AS (
  SELECT * FROM rating_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), win AS (
  SELECT * FROM log WHERE op = 'delete' OR (op = 'upsert' AND rating IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT b.user_id, b.item_id, b.rating, b.ts FROM base b
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.user_id = b.user_id AND w.item_id = b.item_id)
UNION ALL
SELECT user_id, item_id, rating, epoch(changed_at)::BIGINT AS ts FROM win WHERE op = 'upsert'
"""

RATINGS_AS_OF_SQL = """
WITH base AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
), log AS (
  SELECT * FROM rating_changes WHERE epoch(changed_at) <= 1719792000
  QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), win AS (
  SELECT * FROM log WHERE op = 'delete' OR (op = 'upsert' AND rating IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT b.user_id, b.item_id, b.rating, b.ts FROM base b
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.user_id = b.user_id AND w.item_id = b.item_id)
UNION ALL
SELECT user_id, item_id, rating, epoch(changed_at)::BIGINT AS ts FROM win WHERE op = 'upsert'
"""

LATE_CHANGES_BY_DAY_SQL = """
WITH log AS (
  SELECT * FROM rating_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), d AS (
  SELECT epoch_ms((floor(epoch(changed_at) / 86400) * 86400000)::BIGINT)::DATE AS day,
         epoch_us(received_at) - epoch_us(changed_at) AS delay_us
  FROM log
)
SELECT day, count(*) AS n_changes, count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       floor(max(delay_us) / 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY day
"""
