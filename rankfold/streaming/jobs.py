"""Streaming jobs over landing folders of rating lines, rating changes and score requests.

Each ``start_*`` function returns a started :class:`StreamingQuery`; with
``available_now=True`` it processes what has landed and stops, which is how
scheduled incremental runs use it. The matching ``read_*`` function reads the
job's output table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankfold.functions.vectors import dot
from rankfold.operators.changes import dedupe_latest, utc_day, winning_changes
from rankfold.operators.profile import density_pct
from rankfold.session import maybe_broadcast
from rankfold.sources.lines import classify_lines
from rankfold.sources.tables import FACTORS, RATING_CHANGES, RATING_LINES, SCORE_REQUESTS

#: Event-time lateness accepted by the change-log streams: longer than any delivery delay.
ALLOWED_LATENESS = "11 days"

_RATINGS_OUT = "user_id bigint, item_id bigint, rating double, ts bigint, batch_id bigint"


def _reader(spark: SparkSession, schema, fmt: str, max_files: int | None):
    r = spark.readStream.schema(schema).format(fmt)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


# --- rating lines -----------------------------------------------------------------


def start_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse rating lines as files land; append typed rows and quarantined lines.

    Per micro-batch: valid rows to ``<out_dir>/ratings``, malformed lines
    unchanged to ``<out_dir>/quarantine``, and a running-profile summary
    (row count, largest ids, the batch's distinct ids) to
    ``<out_dir>/profile``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        good = classified.where(F.col("reason").isNull())
        good.select("user_id", "item_id", "rating", "ts").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/ratings", batch_id)
        )
        classified.where(F.col("reason").isNotNull()).select("value").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/quarantine", batch_id)
        )
        ids = good.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).unionByName(
            good.select(F.lit("item").alias("side"), F.col("item_id").alias("id"))
        )
        ids.distinct().write.mode("overwrite").parquet(_batch_path(f"{out_dir}/profile/ids", batch_id))
        good.agg(
            F.count(F.lit(1)).alias("n"), F.max("user_id").alias("max_user_id"), F.max("item_id").alias("max_item_id")
        ).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/profile/counts", batch_id))
        classified.unpersist()

    stream = _reader(spark, RATING_LINES, fmt, max_files).load(source)
    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_RATINGS_OUT).parquet(f"{out_dir}/ratings").drop("batch_id")


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running profile from the per-batch summaries: one row, as for a batch profile."""
    counts = spark.read.schema("n bigint, max_user_id bigint, max_item_id bigint, batch_id bigint").parquet(
        f"{out_dir}/profile/counts"
    )
    ids = spark.read.schema("side string, id bigint, batch_id bigint").parquet(f"{out_dir}/profile/ids")
    totals = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.max("max_user_id").alias("max_user_id"),
        F.max("max_item_id").alias("max_item_id"),
    )
    distinct = ids.agg(
        F.count_distinct(F.when(F.col("side") == "user", F.col("id"))).alias("n_users"),
        F.count_distinct(F.when(F.col("side") == "item", F.col("id"))).alias("n_items"),
    )
    t = totals.first()
    d = distinct.first()
    return spark.createDataFrame(
        [(t["n_ratings"], d["n_users"], d["n_items"], t["max_user_id"], t["max_item_id"])],
        "n_ratings bigint, n_users bigint, n_items bigint, max_user_id bigint, max_item_id bigint",
    ).select("*", density_pct(F.col("n_ratings"), F.col("max_user_id"), F.col("max_item_id")).alias("density_pct"))


# --- rating changes ---------------------------------------------------------------


_MERGED = "user_id bigint, item_id bigint, changed_at timestamp, change_id bigint, op string, rating double, ts bigint"
#: Ratings of a merged table's part, by which the number of parts is chosen when the table is made.
PART_ROWS = 1_000_000


def _matching(spark: SparkSession, pattern: str) -> list[tuple[str, ...]]:
    """Last two names of each path that matches ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [tuple(f.getPath().toString().split("/")[-2:]) for f in found or []]


def _part_versions(spark: SparkSession, out_dir: str, last: int | None = None) -> dict[int, list[int]]:
    """Complete versions of each part of a merged table, in ascending order, up to version ``last``."""
    complete = {folder for folder, _ in _matching(spark, f"{out_dir}/version=*/_SUCCESS")}
    versions = {}
    for folder, name in _matching(spark, f"{out_dir}/version=*/part=*"):
        version = int(folder.split("=")[1])
        if folder in complete and (last is None or version <= last):
            versions.setdefault(int(name.split("=")[1]), []).append(version)
    return {part: sorted(found) for part, found in versions.items()}


def _read_parts(spark: SparkSession, out_dir: str, versions: dict[int, int]) -> DataFrame:
    paths = [f"{out_dir}/version={version}/part={part}" for part, version in versions.items()]
    return spark.read.schema(_MERGED).parquet(*paths) if paths else spark.createDataFrame([], _MERGED)


def start_merge(
    spark: SparkSession,
    source: str,
    base: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    part_rows: int = PART_ROWS,
) -> StreamingQuery:
    """Merge the change stream into the ratings table in ``out_dir``, which starts as ``base``.

    The table is split into parts by a hash of the pair, of about ``part_rows``
    ratings at first, and a micro-batch rewrites only the parts that its pairs fall
    in. Micro-batch ``n`` starts from the parts as of version ``n`` and writes
    version ``n + 1`` of those it changes, so a batch that runs again after a failure
    starts from the same rows. The table keeps the winning change of each pair
    (latest ``changed_at``, ties to the larger ``change_id``), deletions included: a
    late older change never overrides a newer one, and repeated deliveries change
    nothing. The last two versions of a part are kept; older ones are deleted if
    this call wrote them, and otherwise left for the table's owner.
    """
    written = set()
    layout = f"{out_dir}/layout"

    def write(rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/version={version}")
        written.add(version)

    def with_part(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("user_id", "item_id"), F.lit(n_parts)).cast("int"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changes = with_part(winning_changes(batch).withColumn("ts", F.unix_seconds("changed_at"))).persist()
        touched = {r["part"] for r in changes.select("part").distinct().collect()}
        before = _part_versions(session, out_dir, batch_id)
        table = with_part(_read_parts(session, out_dir, {part: found[-1] for part, found in before.items() if part in touched}))
        # Base rows have no change time, and null is the smallest value.
        last = F.max(F.struct("changed_at", "change_id", "op", "rating", "ts")).alias("last")
        rows = table.unionByName(changes).repartition("part").groupBy("part", "user_id", "item_id").agg(last)
        write(rows.select("part", "user_id", "item_id", "last.*"), batch_id + 1)
        changes.unpersist()
        delete_outdated(session, before)

    def delete_outdated(session: SparkSession, before: dict[int, list[int]]) -> None:
        in_use = {found[-1] for found in before.values()}
        unused = [version for version in written if version < max(written) and version not in in_use]
        paths = [f"{out_dir}/version={version}" for version in unused]
        written.difference_update(unused)
        for part, found in before.items():
            paths += [f"{out_dir}/version={version}/part={part}" for version in found[:-1] if version in written]
        for path in paths:
            old = session._jvm.org.apache.hadoop.fs.Path(path)
            old.getFileSystem(session._jsc.hadoopConfiguration()).delete(old, True)

    if _matching(spark, f"{layout}/_SUCCESS"):
        n_parts = spark.read.parquet(layout).first()["n_parts"]
    else:
        n_parts = -(-base.count() // part_rows) or 1
        first = dedupe_latest(base).select(
            "user_id", "item_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
            F.lit("upsert").alias("op"), "rating", "ts",
        )
        write(with_part(first).repartition("part"), 0)
        spark.range(1).select(F.lit(n_parts).alias("n_parts")).write.mode("overwrite").parquet(layout)
    stream = _reader(spark, RATING_CHANGES, "parquet", max_files).load(source)
    return _start(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ratings, ``user_id, item_id, rating, ts``: the last complete version of each part without deleted pairs."""
    table = _read_parts(spark, out_dir, {part: found[-1] for part, found in _part_versions(spark, out_dir).items()})
    return table.where(F.col("op") == "upsert").select("user_id", "item_id", "rating", "ts")


def _windowed_counts(stream: DataFrame, duration: str, keys: list[str]) -> DataFrame:
    return (
        stream.withWatermark("changed_at", ALLOWED_LATENESS)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("changed_at", duration).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), *keys, "n")
    )


def _start_latest_counts(updates: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/updates", batch_id))

    return _start(updates.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)


def _read_latest_counts(spark: SparkSession, out_dir: str, key_schema: str, keys: list[str]) -> DataFrame:
    updates = spark.read.schema(f"window_start timestamp, {key_schema}, n bigint, batch_id bigint").parquet(
        f"{out_dir}/updates"
    )
    latest = F.max(F.struct("batch_id", "n"))
    return updates.groupBy("window_start", *keys).agg(latest.alias("l")).select("window_start", *keys, F.col("l.n").alias("n"))


def start_change_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly event-time counts of distinct changes by operation.

    Repeated deliveries are dropped within the allowed lateness. A window's
    counts are appended to ``<out_dir>/closed`` once, when the stream has gone
    past its end by the allowed lateness; until then they are in the query's state.
    """
    stream = _reader(spark, RATING_CHANGES, "parquet", max_files).load(source)
    counts = _windowed_counts(stream, "1 hour", ["op"])
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/closed")
    return _start(writer, checkpoint, available_now)


def read_closed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts, ``window_start, op, n_changes``, of the windows that can no longer change."""
    closed = spark.read.schema("window_start timestamp, op string, n bigint").parquet(f"{out_dir}/closed")
    return closed.withColumnRenamed("n", "n_changes")


def read_change_counts(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """Counts of all windows: the closed ones, and the open ones as the stopped query's state holds them."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where(F.col("operatorName") == "stateStoreSave").first()
    state = spark.read.format("statestore").option("operatorId", counting["operatorId"]).load(checkpoint)
    still_open = state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.op").alias("op"), F.col("value.count").alias("n_changes")
    )
    return read_closed_counts(spark, out_dir).unionByName(still_open)


def start_trending(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily counts of distinct upserts per item, for the trending list."""
    stream = _reader(spark, RATING_CHANGES, "parquet", max_files).load(source).where(F.col("op") == "upsert")
    return _start_latest_counts(_windowed_counts(stream, "1 day", ["item_id"]), out_dir, checkpoint, available_now)


def read_trending(spark: SparkSession, out_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` items per UTC day by distinct upserts, ties to the smaller item id."""
    counts = _read_latest_counts(spark, out_dir, "item_id bigint", ["item_id"])
    w = Window.partitionBy("day").orderBy(F.desc("n_upserts"), F.asc("item_id"))
    return (
        counts.select(utc_day(F.col("window_start")).alias("day"), "item_id", F.col("n").alias("n_upserts"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "item_id", "n_upserts")
    )


# --- score requests ---------------------------------------------------------------


def start_scoring(
    spark: SparkSession,
    source: str,
    user_factors: DataFrame,
    item_factors: DataFrame,
    out_dir: str,
    checkpoint: str,
    rank: int = 10,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Score requests as they land against fixed factor tables; append to a Parquet table.

    The file sink commits each micro-batch exactly once, so a restart neither
    drops nor repeats requests. Missing vectors or a null user give a null
    prediction.
    """
    users = maybe_broadcast(user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("p")), 8 * rank + 48)
    items = maybe_broadcast(item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("q")), 8 * rank + 48)
    stream = _reader(spark, SCORE_REQUESTS, "parquet", max_files).load(source)
    scored = (
        stream.join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .select("request_id", "user_id", "item_id", dot("p", "q", rank).alias("prediction"))
    )
    return _start(scored.writeStream.format("parquet").option("path", f"{out_dir}/scores"), checkpoint, available_now)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("request_id bigint, user_id bigint, item_id bigint, prediction double").parquet(
        f"{out_dir}/scores"
    )


def read_factor_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTORS).parquet(path)
