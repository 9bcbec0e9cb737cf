"""Approximate answers with stated error bounds and bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): fixed-size
  sketches merged across tasks, deterministic for the same data, relative
  standard error ``rsd``.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across tasks): the answer is a value of the data whose rank is within
  ``n / accuracy`` of the requested one.
* Heavy hitters pre-aggregate counts per task before one shuffle on the item,
  so the hot item costs one small partial count per task.
* Nearest items and recommendations use an inverted-file index: a table of the
  items in blocks by k-means cluster. Queries are joined to the blocks of their
  ``n_probe`` best clusters only. A large cluster has many blocks, so neither
  its items nor its queries meet in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.functions.vectors import dot, squared_norm
from rankfold.operators.model import FactorModel
from rankfold.operators.profile import month_of_epoch
from rankfold.operators.topk import exact_scores
from rankfold.session import new_work_dir, write_table

#: Relative standard error of the distinct-count sketches (the bound promised is 5x this).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Vectors that cluster centres are fitted on at most; every item is then put into a cluster.
SAMPLE_ROWS = 20_000
#: Items of a cluster on average, and the most clusters there are.
CLUSTER_ROWS, MAX_CLUSTERS = 250, 512
#: Bytes of blocks that one task holds at a time.
BLOCK_BYTES = 8 * 1024 * 1024


def approx_distinct_users(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return ratings.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))


def approx_monthly_users(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per UTC month of ``ts``; rows without ``ts`` are left out."""
    return (
        ratings.where(F.col("ts").isNotNull())
        .select(month_of_epoch(F.col("ts")).alias("month"), "user_id")
        .groupBy("month")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))
    )


def approx_activity_quantiles(
    ratings: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of rows per user: ``q, activity``; each answer is some user's activity."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    qs = per_user.agg(F.percentile_approx("activity", list(probs), accuracy).alias("v"))
    return qs.select(
        F.posexplode("v").alias("pos", "activity")
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("pos") + 1).alias("q"), F.col("activity").cast("bigint"))


def heavy_items(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their row counts.

    The counts come from one partially aggregated shuffle, so they are exact,
    well within any additive error bound.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings_est"))
    total = ratings.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.where(F.col("n_ratings_est") >= F.lit(share * total))


# --- inverted-file nearest neighbours ------------------------------------------------


class ItemIndex:
    """Item vectors stored by cluster.

    Every vector gets one more entry, which makes all equally long. A larger dot
    product with ``[query, 0]`` then means a smaller angle, so clusters near a
    query hold its best items. Scores use the vectors as they are. Centres are
    fitted on the ``SAMPLE_ROWS`` items with the smallest id hashes.
    """

    def __init__(self, items: DataFrame, n_clusters: int | None, seed: int) -> None:
        square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
        n, self.top = items.agg(F.count(F.lit(1)), F.max(square)).first()
        n_clusters = n_clusters or min(MAX_CLUSTERS, -(-n // CLUSTER_ROWS))
        sample = items.select("id", "features").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
        self.centres = self._fit(self._lengthen(np.vstack(sample["features"])), n_clusters, seed)
        self.items = write_table(self._assign(items), new_work_dir(items.sparkSession, "item-index"))
        self.sizes = np.zeros(len(self.centres), dtype=np.int64)
        for cluster, size in self.items.groupBy("cluster").count().collect():
            self.sizes[cluster] = size

    def _lengthen(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack((vectors, np.sqrt(np.maximum(self.top - (vectors**2).sum(axis=1), 0))))

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)

    def _fit(self, vectors: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
        """k-means."""
        start = np.random.default_rng(seed).choice(len(vectors), min(n_clusters, len(vectors)), replace=False)
        centres = vectors[start]
        for _ in range(15):
            member = self._nearest(vectors, centres)[:, None] == np.arange(len(centres))
            sizes = member.sum(axis=0)[:, None]
            centres = np.where(sizes > 0, member.T.astype(float) @ vectors / np.maximum(sizes, 1), centres)
        return centres

    def _assign(self, items: DataFrame) -> DataFrame:
        lengthen, nearest, centres = self._lengthen, self._nearest, self.centres

        def assign(batches):
            for pdf in batches:
                yield pdf.assign(cluster=nearest(lengthen(np.vstack(pdf["features"])), centres))

        placed = items.select("id", "features").mapInPandas(assign, "id bigint, features array<double>, cluster int")
        return placed.repartitionByRange("cluster", "id").sortWithinPartitions("cluster", "id")

    def blocks(self) -> DataFrame:
        """``cluster, item_ids, items``: ids in ascending order and vectors of neighbouring items, as bytes."""

        def pack(batches):
            for pdf in batches:
                for cluster, part in pdf.groupby("cluster"):
                    part = part.sort_values("id")
                    yield pd.DataFrame(
                        {"cluster": [cluster], "item_ids": [part["id"].to_numpy().tobytes()], "items": [np.vstack(part["features"]).tobytes()]}
                    )

        return self.items.mapInPandas(pack, "cluster int, item_ids binary, items binary")

    def best(self, queries: DataFrame, k: int, n_probe: int) -> DataFrame:
        """``id, item_id, score``: the ``k`` best items of each query in the clusters it probes.

        ``queries`` has ``id, features`` and the items to leave out,
        ``seen_items``, with their clusters, ``seen_clusters``. A query probes
        ``n_probe`` clusters, and more until they hold ``k`` items besides those.
        """
        centres, sizes, rank = self.centres[:, :-1], self.sizes, self.centres.shape[1] - 1
        queries.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES))

        def probe(batches):
            for pdf in batches:
                ids, vectors = pdf["id"].to_numpy(), np.vstack(pdf["features"])
                n_seen = pdf["seen_items"].map(len).to_numpy()
                seen_row = np.repeat(np.arange(len(ids)), n_seen)
                seen_item, seen_cluster = (np.concatenate(pdf[c].tolist()).astype(np.int64) for c in ("seen_items", "seen_clusters"))
                order = np.argsort(-(vectors @ centres.T), axis=1, kind="stable")
                enough = (np.cumsum(sizes[order], axis=1) < (k + n_seen)[:, None]).sum(axis=1) + 1
                probed = np.zeros(order.shape, dtype=bool)
                np.put_along_axis(probed, order, np.arange(len(centres)) < np.maximum(n_probe, enough)[:, None], axis=1)
                for cluster in np.flatnonzero(probed.any(axis=0)):
                    rows = np.flatnonzero(probed[:, cluster])
                    seen = (seen_cluster == cluster) & probed[seen_row, cluster]
                    left_out = np.column_stack((np.searchsorted(rows, seen_row[seen]), seen_item[seen]))
                    yield pd.DataFrame(
                        {"cluster": [cluster], "ids": [ids[rows].tobytes()], "queries": [vectors[rows].tobytes()], "left_out": [left_out.tobytes()]}
                    )

        def score(batches):
            for pdf in batches:
                for row in pdf.itertuples():
                    ids, item_ids = np.frombuffer(row.ids, dtype=np.int64), np.frombuffer(row.item_ids, dtype=np.int64)
                    vectors, items = np.frombuffer(row.queries).reshape(-1, rank), np.frombuffer(row.items).reshape(-1, rank)
                    query, item = np.frombuffer(row.left_out, dtype=np.int64).reshape(-1, 2).T
                    place = np.minimum(np.searchsorted(item_ids, item), len(item_ids) - 1)
                    query, place = query[item_ids[place] == item], place[item_ids[place] == item]
                    step = max(1, 4_000_000 // len(item_ids))
                    for start in range(0, len(ids), step):
                        scores = vectors[start : start + step] @ items.T
                        here = (query >= start) & (query < start + step)
                        scores[query[here] - start, place[here]] = -np.inf
                        n = min(k, len(item_ids))
                        top = np.argpartition(scores, len(item_ids) - n, axis=1)[:, -n:]
                        found = np.take_along_axis(scores, top, axis=1).ravel()
                        out = pd.DataFrame({"id": np.repeat(ids[start : start + step], n), "item_id": item_ids[top.ravel()], "score": found})
                        yield out[np.isfinite(found)]

        probes = queries.mapInPandas(probe, "cluster int, ids binary, queries binary, left_out binary")
        found = probes.join(self.blocks(), "cluster").select("ids", "queries", "left_out", "item_ids", "items")
        return found.mapInPandas(score, "id bigint, item_id bigint, score double")


def _cosine(p: str, q: str, rank: int):
    return dot(p, q, rank) / (F.sqrt(squared_norm(p, rank)) * F.sqrt(squared_norm(q, rank)))


def approx_similar_items(
    item_factors: DataFrame, rank: int, k: int = 10, n_clusters: int | None = None, n_probe: int | None = None, seed: int = 42
) -> DataFrame:
    """Approximate ``k`` most cosine-similar items per item, from a third of the clusters unless ``n_probe`` says otherwise.

    An item with a zero vector neither has neighbours nor is one.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = item_factors.where(norm > 0).select("id", F.transform("features", lambda x: x / norm).alias("features"))
    if unit.isEmpty():
        return item_factors.sparkSession.createDataFrame([], "item_id bigint, rank int, neighbor_id bigint, similarity double")
    index = ItemIndex(unit, n_clusters, seed)
    queries = index.items.select("id", "features", F.array("id").alias("seen_items"), F.array("cluster").alias("seen_clusters"))
    found = index.best(queries, k, n_probe or -(-len(index.centres) // 3))
    w = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    cands = found.select(F.col("id").alias("item_id"), F.col("item_id").alias("neighbor_id"), F.col("score").alias("similarity"))
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    a = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("p"))
    b = item_factors.select(F.col("id").alias("neighbor_id"), F.col("features").alias("q"))
    exact = ranked.drop("rank").join(a, "item_id").join(b, "neighbor_id").withColumn("similarity", _cosine("p", "q", rank))
    return exact.select("item_id", F.row_number().over(w).cast("int").alias("rank"), "neighbor_id", "similarity")


def approx_recommend_top_k(
    ratings: DataFrame, model: FactorModel, k: int = 10, n_clusters: int | None = None, n_probe: int | None = None, seed: int = 42
) -> DataFrame:
    """Approximate top ``k`` unseen items per user, from a third of the clusters unless ``n_probe`` says otherwise."""
    if model.item_factors.isEmpty():
        return ratings.sparkSession.createDataFrame([], "user_id bigint, rank int, item_id bigint, score double")
    index = ItemIndex(model.item_factors, n_clusters, seed)
    seen = (
        ratings.select("user_id", "item_id").distinct()
        .join(index.items.select(F.col("id").alias("item_id"), "cluster"), "item_id")
        .groupBy(F.col("user_id").alias("id")).agg(F.collect_list(F.struct("item_id", "cluster")).alias("seen"))
        .select("id", F.col("seen.item_id").alias("seen_items"), F.col("seen.cluster").alias("seen_clusters"))
    )
    queries = model.user_factors.select("id", "features").join(seen, "id", "left").select(
        "id", "features",
        F.coalesce("seen_items", F.array().cast("array<bigint>")).alias("seen_items"),
        F.coalesce("seen_clusters", F.array().cast("array<int>")).alias("seen_clusters"),
    )
    found = index.best(queries, k, n_probe or -(-len(index.centres) // 3)).withColumnRenamed("id", "user_id")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    best = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).drop("rank")
    return exact_scores(best, model).select("user_id", F.row_number().over(w).cast("int").alias("rank"), "item_id", "score")
