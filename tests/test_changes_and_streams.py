"""Change-log merge rules, and streams that stop and restart without losing or repeating rows."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from rankfold.operators.changes import dedupe_latest, merge_changes
from rankfold.plans import streams
from rankfold.sources.lines import parse_ratings
from rankfold.sources.tables import RATING_CHANGES, read_ratings, read_table
from rankfold.streaming import jobs


def ts(h: int, d: int = 1) -> datetime:
    return datetime(2024, 1, d, h, tzinfo=timezone.utc)


BASE = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 5.0, 20), (2, 2, 1.0, None), (3, 3, 2.0, 5), (4, 4, 4.5, 7)]

# Made-up change log: a late older upsert, a delete that must stay deleted, a repeated delivery,
# an upsert without rating, and two changes in one second resolved by change id.
CHANGES = [
    (1, 1, 1, "upsert", 2.0, ts(5), ts(6)),
    (2, 2, 2, "delete", None, ts(3), ts(3)),
    (3, 2, 2, "upsert", 4.0, ts(1), ts(9)),
    (3, 2, 2, "upsert", 4.0, ts(1), ts(9)),
    (4, 3, 3, "upsert", None, ts(7), ts(7)),
    (5, 5, 5, "upsert", 3.0, ts(2), ts(2)),
    (6, 5, 5, "upsert", 1.0, ts(2), ts(2)),
    (7, 4, 4, "upsert", 2.5, ts(1, 20), ts(1, 20)),
]


def test_merge_rules(spark):
    base = spark.createDataFrame(BASE, "user_id bigint, item_id bigint, rating double, ts bigint")
    log = spark.createDataFrame(CHANGES, RATING_CHANGES)
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"]) for r in merge_changes(base, log).collect()}
    assert got == {
        (1, 1): (2.0, int(ts(5).timestamp())),
        (3, 3): (2.0, 5),
        (4, 4): (2.5, int(ts(1, 20).timestamp())),
        (5, 5): (1.0, int(ts(2).timestamp())),
    }
    as_of = merge_changes(base, log, as_of=F.lit(ts(4)).cast("timestamp"))
    got_then = {(r["user_id"], r["item_id"]): r["rating"] for r in as_of.collect()}
    assert got_then == {(1, 1): 5.0, (3, 3): 2.0, (4, 4): 4.5, (5, 5): 1.0}


def test_merge_is_idempotent(spark, sf_small):
    ratings = read_ratings(spark, sf_small)
    log = read_table(spark, sf_small, "rating_changes")
    once = merge_changes(ratings, log)
    twice = merge_changes(once, log)
    assert_same_rows(twice.toPandas(), once.toPandas())


def test_latest_row_per_pair(spark):
    base = spark.createDataFrame(BASE, "user_id bigint, item_id bigint, rating double, ts bigint")
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"]) for r in dedupe_latest(base).collect()}
    assert got[(1, 1)] == (5.0, 20) and got[(2, 2)] == (1.0, None)


def _land(spark, df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files in ``order``, one per arrival, as a landing folder."""
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for n in range(1, parts + 1):
        chunk = tagged.where(F.col("_part") == n).drop("_part")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={n:03d}")


def _run_in_two_goes(start, **kw):
    start(max_files=2, available_now=True, **kw).awaitTermination()
    start(max_files=3, available_now=True, **kw).awaitTermination()


def test_ingest_stream_restarts_without_loss_or_repeats(spark, odd_dir, scratch_dir):
    lines = read_table(spark, odd_dir, "rating_lines").withColumn("n", F.monotonically_increasing_id())
    landing = f"{scratch_dir}/landing"
    _land(spark, lines, landing, 6, "n")
    src = f"{landing}/part=*"

    def start(**kw):
        return jobs.start_ingest(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", **kw)

    start(max_files=2, available_now=True).awaitTermination()
    _run_in_two_goes(start)
    expected, _ = parse_ratings(read_table(spark, odd_dir, "rating_lines"), "quarantine")
    assert_same_rows(jobs.read_ingested(spark, f"{scratch_dir}/out").toPandas(), expected.toPandas())
    prof = jobs.read_profile(spark, f"{scratch_dir}/out").first()
    assert prof["n_ratings"] == expected.count()
    assert prof["n_users"] == expected.select("user_id").distinct().count()


def test_merge_stream_equals_batch_merge(spark, odd_dir, scratch_dir):
    changes = read_table(spark, odd_dir, "rating_changes")
    landing = f"{scratch_dir}/landing"
    _land(spark, changes, landing, 5, "received_at")
    base = read_ratings(spark, odd_dir)

    def start(**kw):
        return jobs.start_merge(spark, f"{landing}/part=*", base, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", **kw)

    _run_in_two_goes(start)
    got = jobs.read_merged(spark, f"{scratch_dir}/out")
    assert_same_rows(got.toPandas(), merge_changes(base, changes).toPandas())


def test_merge_stream_updates_the_table_with_each_batch(spark, odd_dir, scratch_dir):
    changes = read_table(spark, odd_dir, "rating_changes")
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, changes, landing, 4, "received_at")
    base = read_ratings(spark, odd_dir)
    for n in range(1, 5):
        # Each go sees one more file, and the table then holds the changes landed so far.
        files = f"{landing}/part=00[1-{n}]"
        jobs.start_merge(spark, files, base, out, f"{scratch_dir}/ckpt").awaitTermination()
        landed = spark.read.schema(RATING_CHANGES).parquet(files)
        assert_same_rows(jobs.read_merged(spark, out).toPandas(), merge_changes(base, landed).toPandas())


def test_merge_stream_deletes_old_versions(spark, odd_dir, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, read_table(spark, odd_dir, "rating_changes"), landing, 4, "received_at")
    base = read_ratings(spark, odd_dir)
    jobs.start_merge(spark, f"{landing}/part=*", base, out, f"{scratch_dir}/ckpt", max_files=1).awaitTermination()
    assert sorted(p.name for p in Path(out).glob("version=*")) == ["version=3", "version=4"]


def test_merge_stream_rewrites_only_parts_with_changes(spark, scratch_dir):
    base = spark.createDataFrame([(u, i, 3.0, 1) for u in range(40) for i in range(5)], "user_id long, item_id long, rating double, ts long")
    # Made-up changes: one pair in each of the first batches, nothing usable in the fourth, many pairs in the last.
    pairs = [[(1, 1)], [(1, 1)], [(2, 3)], [], [(u, 7) for u in range(60)]]
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    touched = []
    for n, batch in enumerate(pairs):
        rows = [(100 * n + i, user, item, "upsert", float(n), ts(n + 1), ts(n + 1)) for i, (user, item) in enumerate(batch)]
        rows = rows or [(100 * n, 1, 1, "upsert", None, ts(9), ts(9))]
        spark.createDataFrame(rows, RATING_CHANGES).coalesce(1).write.parquet(f"{landing}/part={n}")
        jobs.start_merge(spark, f"{landing}/part=*", base, out, f"{scratch_dir}/ckpt", part_rows=20).awaitTermination()
        touched.append(len(list(Path(out).glob(f"version={n + 1}/part=*"))))
        landed = spark.read.schema(RATING_CHANGES).parquet(f"{landing}/part=*")
        assert_same_rows(jobs.read_merged(spark, out).toPandas(), merge_changes(base, landed).toPandas())
    assert touched == [1, 1, 1, 0, 10]


def test_change_counts_stream_equals_batch_counts(spark, odd_dir, scratch_dir):
    changes = read_table(spark, odd_dir, "rating_changes")
    middle = changes.select(F.percentile_approx(F.unix_timestamp("received_at"), 0.5)).first()[0]
    early = F.coalesce(F.unix_timestamp("received_at") <= middle, F.lit(True))
    closed = []
    for name, part in (("a", changes.where(early)), ("b", changes.where(~early))):
        _land(spark, part, f"{scratch_dir}/landing/{name}", 3, "received_at")
        jobs.start_change_counts(
            spark, f"{scratch_dir}/landing/*/part=*", f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files=2
        ).awaitTermination()
        closed.append([tuple(r) for r in jobs.read_closed_counts(spark, f"{scratch_dir}/out").collect()])
    assert closed[0] and set(closed[0]) < set(closed[1])
    assert len({(start, op) for start, op, _ in closed[1]}) == len(closed[1])
    got = jobs.read_change_counts(spark, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    want = (
        changes.dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "op")
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )
    assert_same_rows(got.toPandas(), want.toPandas())


def test_scoring_stream_scores_each_request_once(spark, sf_small, scratch_dir):
    requests = read_table(spark, sf_small, "score_requests")
    landing = f"{scratch_dir}/landing"
    _land(spark, requests, landing, 5, "requested_at")
    users = read_table(spark, sf_small, "user_factors")
    items = read_table(spark, sf_small, "item_factors")

    def start(**kw):
        return jobs.start_scoring(spark, f"{landing}/part=*", users, items, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", **kw)

    _run_in_two_goes(start)
    got = jobs.read_scores(spark, f"{scratch_dir}/out").toPandas()
    assert len(got) == requests.count() and got["request_id"].is_unique


@pytest.mark.parametrize("op_filter", ["upsert"])
def test_trending_stream_ranks_by_distinct_upserts(spark, odd_dir, scratch_dir, op_filter):
    changes = read_table(spark, odd_dir, "rating_changes")
    landing = f"{scratch_dir}/landing"
    _land(spark, changes, landing, 3, "received_at")
    jobs.start_trending(spark, f"{landing}/part=*", f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    got = jobs.read_trending(spark, f"{scratch_dir}/out").toPandas()
    assert got.groupby("day")["rank"].max().max() <= 10
    total = changes.where(F.col("op") == op_filter).select("change_id").distinct().count()
    counted = jobs._read_latest_counts(spark, f"{scratch_dir}/out", "item_id bigint", ["item_id"]).agg(F.sum("n")).first()[0]
    assert counted == total


def test_stream_jobs_go_on_in_a_named_folder(spark, odd_dir, scratch_dir):
    first = streams.merge_stream(spark, odd_dir, f"{scratch_dir}/merge").toPandas()
    assert_same_rows(streams.merge_stream(spark, odd_dir, f"{scratch_dir}/merge").toPandas(), first)
    lines = streams.ingest_stream(spark, odd_dir, f"{scratch_dir}/ingest").count()
    assert lines == streams.ingest_stream(spark, odd_dir, f"{scratch_dir}/ingest").count() > 0
