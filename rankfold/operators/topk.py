"""Top-k by model score: recommendations per user and nearest items per item.

Exact top-k compares every query vector with every item vector. A job writes the
items to shared storage in chunks of bounded size, and each task reads one chunk
at a time and scores its queries against it with one matrix product. Items that a
query must not get, such as those a user rated, are masked there, so only ``k``
items per query (and ties) leave the task, and no pair table is materialised.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.files import exists, qualified, read_rows
from rankfold.functions.vectors import dot, squared_norm
from rankfold.operators.model import FactorModel
from rankfold.session import new_work_dir, write_table

#: Bytes of item vectors that a task holds at a time.
CHUNK_BYTES = 64 * 1024 * 1024
#: Entries of a block of scores.
BLOCK_SCORES = 4_000_000
#: Relative rounding error that matrix products may have against scores summed in position order.
_ROUNDING = 1e-9


def _vectors(column: pa.Array | pa.ChunkedArray, unit: bool) -> np.ndarray:
    """Rows of a list column as a matrix, scaled to length 1 if ``unit``."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True) if unit else matrix


@functools.lru_cache(maxsize=1)
def _read_chunk(name: str, unit: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ascending ids and vectors of a chunk. A Python worker keeps the last one from task to task."""
    rows = read_rows(name, ["id", "features"]).sort_by("id")
    return rows["id"].to_numpy(), _vectors(rows["features"], unit)


def _with_tolerance(lowest: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(lowest), lowest - _ROUNDING * (1 + np.abs(lowest)), -np.inf)


def _best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` best finite scores, and of all that tie with them but for rounding."""
    n = scores.shape[1]
    lowest = np.partition(scores, n - k, axis=1)[:, n - k] if k < n else np.full(len(scores), -np.inf)
    return np.nonzero((scores >= _with_tolerance(lowest)[:, None]) & np.isfinite(scores))


def _best_of_chunks(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best ``scores`` of each of ``rows``, and of all that tie with them but for rounding."""
    order = np.lexsort((-scores, rows))
    rows, scores = rows[order], scores[order]
    last = np.minimum(np.searchsorted(rows, rows) + k, np.searchsorted(rows, rows, side="right")) - 1
    return order[scores >= _with_tolerance(scores[last])]


def best_items(queries: DataFrame, items: DataFrame, rank: int, k: int, unit: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``id, item_id``: for each of ``queries`` (``id, features, excluded``), the ``k`` of ``items`` (``id, features``) with the largest dot products.

    Ids in the array ``excluded`` are left out. Items that tie with the last one but for rounding are returned
    too, so exact scores can settle the order. With ``unit``, vectors are scaled to length 1 first.
    """
    spark = items.sparkSession
    n_chunks = max(1, -(-items.count() * (8 * rank + 16) // chunk_bytes))
    folder = new_work_dir(spark, "items")
    chunk = F.pmod(F.xxhash64("id"), F.lit(n_chunks)).alias("chunk")
    items.select("id", "features", chunk).repartition("chunk").write.partitionBy("chunk").parquet(folder)
    names = [name for name in (f"{qualified(spark, folder)}/chunk={c}" for c in range(n_chunks)) if exists(name)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not names:
                continue
            vectors, excluded = _vectors(batch.column("features"), unit), batch.column("excluded")
            masked = excluded.flatten().to_numpy()
            bounds = np.concatenate(([0], np.cumsum(excluded.value_lengths().to_numpy())))
            owners = np.repeat(np.arange(len(vectors)), np.diff(bounds))
            found = []
            for name in names:
                ids, matrix = _read_chunk(name, unit)
                step = max(1, BLOCK_SCORES // len(ids))
                for start in range(0, len(vectors), step):
                    scores = vectors[start : start + step] @ matrix.T
                    own = slice(bounds[start], bounds[start + len(scores)])
                    place = np.minimum(np.searchsorted(ids, masked[own]), len(ids) - 1)
                    here = ids[place] == masked[own]
                    scores[owners[own][here] - start, place[here]] = -np.inf
                    rows, columns = _best_columns(scores, k)
                    found.append((rows + start, ids[columns], scores[rows, columns]))
            rows, item_ids, scores = map(np.concatenate, zip(*found))
            best = _best_of_chunks(rows, scores, k)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows[best])), pa.array(item_ids[best])], names=["id", "item_id"])

    return queries.select("id", "features", "excluded").mapInArrow(search, "id bigint, item_id bigint")


def recommend_top_k(ratings: DataFrame, model: FactorModel, k: int = 10, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For every user of the model, its ``k`` best-scoring items it has no rating row for.

    ``user_id, rank, item_id, score``; ties go to the smaller item id, and a
    user without ratings is still served.
    """
    rated = ratings.where("item_id IS NOT NULL").groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("rated"))
    users = model.user_factors.select("id", "features").join(rated, "id", "left")
    users = users.withColumn("excluded", F.coalesce("rated", F.array().cast("array<bigint>")))
    found = best_items(users, model.item_factors, model.rank, k, chunk_bytes=chunk_bytes)
    exact = exact_scores(found.withColumnRenamed("id", "user_id"), model)
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    ranked = exact.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "item_id", "score")


def popularity_places(items: DataFrame) -> DataFrame:
    """``item_id, place``: ``items`` (``item_id, n_users``) numbered from 1 by falling ``n_users``, ties by item id.

    Items are numbered in parts by range; only the sizes of the parts are summed in one task. The parts are
    written first, so that every later step sees the same ones.
    """
    ranges = items.repartitionByRange(F.desc("n_users"), F.asc("item_id")).withColumn("part", F.spark_partition_id())
    parts = write_table(ranges, new_work_dir(items.sparkSession, "popularity"))
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n_users"), F.asc("item_id")))
    return parts.withColumn("place", place).join(before, "part").select("item_id", (F.col("before") + F.col("place")).alias("place"))


def popular_unseen(users: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``users`` (``user_id``), the ``k`` items with most distinct raters that it has no rating row for.

    ``user_id, rank, item_id``; ties go to the smaller item id. A user who rated
    ``n`` items finds its list among the first ``k + n``, so only these are looked at.
    """
    seen = ratings.select("user_id", "item_id").distinct()
    places = popularity_places(seen.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users")))
    n_seen = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    reach = users.select("user_id").distinct().join(n_seen, "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), (k + F.coalesce("n_seen", F.lit(0))).cast("int"))).alias("place")
    )
    unseen = reach.join(places, "place").join(seen, ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("place")
    return unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select("user_id", "rank", "item_id")


def list_quality(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Means over the users of ``relevant`` (``user_id, item_id``) of precision, recall and NDCG of ``lists`` (``user_id, rank, item_id``).

    One row: ``n_users, precision, recall, ndcg``. A user without a list counts with zeros.
    """
    gain = 1 / F.log2(F.col("rank") + 1.0)
    hits = lists.join(relevant, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"), F.sum(gain).alias("gain"))
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n")).cast("int")), F.lit(0.0), lambda total, i: total + 1 / F.log2(i + 1.0))
    scored = wanted.join(hits, "user_id", "left").na.fill(0)
    return scored.agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n")).alias("recall"), F.avg(F.col("gain") / best).alias("ndcg"),
    )


def exact_scores(ranked: DataFrame, model: FactorModel) -> DataFrame:
    """Replace ``score`` by the dot product of the two vectors, summed in position order."""
    u = model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("p"))
    i = model.item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("q"))
    return ranked.drop("score").join(u, "user_id").join(i, "item_id").withColumn("score", dot("p", "q", model.rank))


def similar_items(item_factors: DataFrame, rank: int, k: int = 10, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For each item with a non-zero vector, the ``k`` other items of highest cosine similarity.

    ``item_id, rank, neighbor_id, similarity``; ties go to the smaller
    neighbour id and no item is its own neighbour.
    """
    nonzero = item_factors.where(squared_norm("features", rank) > 0)
    queries = nonzero.withColumn("excluded", F.array("id"))
    near = best_items(queries, nonzero, rank, k, unit=True, chunk_bytes=chunk_bytes).select(F.col("item_id").alias("neighbor_id"), F.col("id").alias("item_id"))
    a = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("p"))
    b = item_factors.select(F.col("id").alias("neighbor_id"), F.col("features").alias("q"))
    exact = near.join(a, "item_id").join(b, "neighbor_id").withColumn(
        "similarity",
        dot("p", "q", rank) / (F.sqrt(squared_norm("p", rank)) * F.sqrt(squared_norm("q", rank))),
    )
    w = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    ranked = exact.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "neighbor_id", "similarity")
