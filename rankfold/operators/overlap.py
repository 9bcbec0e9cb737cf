"""Items whose raters overlap most, counted exactly and without a row for every pair of items.

Items are numbered by falling popularity and cut into blocks. A user's items are one
short list per block, so even a user who rated everything is spread over many lists. Two
lists of one user add to the counts of the tile of their two blocks. A task adds up all
lists of a tile with NumPy and returns only each item's best neighbours in it; a tile
with very many lists is shared by several tasks, whose counts are added first.

Tiles of one block with itself come first. Their best neighbours bound what an item may
still find elsewhere: a set of ``n`` raters and one of ``m`` have a similarity of at most
``min(n, m) / max(n, m)``, so blocks of much more or much less popular items are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.files import qualified, read_rows
from rankfold.operators.topk import popularity_places
from rankfold.session import new_work_dir, write_table

#: Items of one block.
BLOCK_ITEMS = 2048
#: Lists that one task adds up for a tile, about.
LISTS_PER_TASK = 500_000
#: Pairs that are counted at a time.
_STEP = 1_000_000

_TILE_SCHEMA = "x int, y int, pairs array<int>, n array<bigint>"
_NEIGHBOUR_SCHEMA = "item_id bigint, neighbor_id bigint, n_common bigint, similarity double"


class _Counts:
    """Counts of pairs of places, a pair being ``place in x * block_items + place in y``."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, pairs: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((pairs, n))
        self.waiting += len(pairs)
        if self.waiting > 8 * _STEP:
            self.parts = [self.total()]
            self.waiting = 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        pairs, n = (np.concatenate([p[i] for p in self.parts]) for i in (0, 1))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[first], np.add.reduceat(n[order], first)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin, with the end of the last."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def _products(xs: pa.Array, ys: pa.Array, block_items: int) -> Iterator[np.ndarray]:
    """Every pair of a place in a row's list of ``xs`` with one in its list of ``ys``, about ``_STEP`` at a time."""
    (x, x_at), (y, y_at) = _lists(xs), _lists(ys)
    wide = np.diff(y_at)
    ends = np.cumsum(np.diff(x_at) * wide)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _STEP, "right")))
        sizes = np.diff(ends[start:stop], prepend=before)
        row = np.repeat(np.arange(start, stop), sizes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield x[x_at[row] + within // wide[row]].astype(np.int64) * block_items + y[y_at[row] + within % wide[row]]
        start = stop


def _first_of_each(groups: np.ndarray, similarity: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` rows of each group with the highest similarity, ties by smaller id."""
    order = np.lexsort((ids, -similarity, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


class _Tiles:
    """Work on the tiles of one item table, in tasks that get the rows of a tile one after another."""

    def __init__(self, items: str, k: int, block_items: int):
        self.items, self.k, self.block_items = items, k, block_items

    def _block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        table = read_rows(f"{self.items}/block={block}")
        order = np.argsort(table["place"].to_numpy())
        return table["item_id"].to_numpy()[order], table["n_users"].to_numpy()[order]

    def best(self, x: int, y: int, pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, pa.Table]:
        """Which pairs are among the best ``k`` of either item, and the neighbours as rows."""
        (x_ids, x_n), (y_ids, y_n) = self._block(x), self._block(y)
        a, b = np.divmod(pairs, self.block_items)
        similarity = n / (x_n[a] + y_n[b] - n)
        other = np.flatnonzero((a != b) | (x != y))
        mine = other[_first_of_each(a[other], similarity[other], y_ids[b[other]], self.k)]
        # A tile of one block with itself holds every pair both ways round.
        theirs = mine[:0] if x == y else _first_of_each(b, similarity, x_ids[a], self.k)
        both = np.concatenate([mine, theirs])
        rows = pa.table(
            {"item_id": np.concatenate([x_ids[a[mine]], y_ids[b[theirs]]]),
             "neighbor_id": np.concatenate([y_ids[b[mine]], x_ids[a[theirs]]]),
             "n_common": n[both].astype(np.int64), "similarity": similarity[both]}
        )
        return np.unique(both), rows

    def _fold(
        self, batches: Iterator[pa.RecordBatch], add: Callable[[_Counts, pa.RecordBatch], None],
        finish: Callable[[tuple[int, int, int, int], _Counts], Iterator[pa.RecordBatch]],
    ) -> Iterator[pa.RecordBatch]:
        current, counts = None, _Counts()
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("x", "y", "share", "shares")], axis=1)
            cuts = np.flatnonzero(np.any(np.diff(keys, axis=0), axis=1)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if start == stop:
                    continue
                key = tuple(keys[start].tolist())
                if key != current and current is not None:
                    yield from finish(current, counts)
                    counts = _Counts()
                current = key
                add(counts, batch.slice(start, stop - start))
        if current is not None:
            yield from finish(current, counts)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of each tile's share; a tile that is not shared keeps only its best pairs."""

        def add(counts: _Counts, rows: pa.RecordBatch) -> None:
            for pairs in _products(rows.column("xs"), rows.column("ys"), self.block_items):
                counts.add(*np.unique(pairs, return_counts=True))

        def finish(key: tuple[int, int, int, int], counts: _Counts) -> Iterator[pa.RecordBatch]:
            pairs, n = counts.total()
            if key[3] == 1:
                kept, _ = self.best(key[0], key[1], pairs, n)
                pairs, n = pairs[kept], n[kept]
            for start in range(0, len(pairs), _STEP):
                part = slice(start, start + _STEP)
                yield pa.RecordBatch.from_pydict(
                    {"x": pa.array([key[0]], pa.int32()), "y": pa.array([key[1]], pa.int32()),
                     "pairs": pa.array([pairs[part].astype(np.int32)]), "n": pa.array([n[part].astype(np.int64)])}
                )

        return self._fold(batches, add, finish)

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Best neighbours in each tile, from the counts of all its shares."""

        def add(counts: _Counts, rows: pa.RecordBatch) -> None:
            counts.add(_lists(rows.column("pairs"))[0].astype(np.int64), _lists(rows.column("n"))[0])

        def finish(key: tuple[int, int, int, int], counts: _Counts) -> Iterator[pa.RecordBatch]:
            yield from self.best(key[0], key[1], *counts.total())[1].to_batches()

        return self._fold(batches, add, finish)


def _neighbours(tiles: DataFrame, work: _Tiles) -> DataFrame:
    """Best neighbours in each tile; ``tiles`` has ``x, y, lists, user_id, xs, ys``, ``lists`` bounding the tile's rows."""
    shares = F.ceil(F.col("lists") / LISTS_PER_TASK).cast("int")
    dealt = tiles.withColumn("shares", shares).withColumn("share", F.pmod(F.hash("user_id"), "shares"))
    in_order = dealt.select("x", "y", "share", "shares", "xs", "ys").repartition("x", "y", "share")
    counted = in_order.sortWithinPartitions("x", "y", "share").mapInArrow(work.count, _TILE_SCHEMA)
    whole = counted.withColumn("share", F.lit(0)).withColumn("shares", F.lit(1)).repartition("x", "y")
    return whole.sortWithinPartitions("x", "y").mapInArrow(work.merge, _NEIGHBOUR_SCHEMA)


def items_rated_together(ratings: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item, the ``k`` others with the highest Jaccard similarity of their sets of raters.

    ``item_id, rank, neighbor_id, n_common, similarity``. Repeated rows of ``ratings``
    (``user_id, item_id``) count once; ties go to the smaller neighbour id; items
    without a common rater are no neighbours.
    """
    spark = ratings.sparkSession
    folder = new_work_dir(spark, "overlap")
    pairs = write_table(ratings.select("user_id", "item_id").distinct(), f"{folder}/pairs")
    sizes = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"))
    at = F.col("place") - 1
    placed = sizes.join(popularity_places(sizes), "item_id").select(
        "item_id", "n_users", F.floor(at / block_items).cast("int").alias("block"), (at % block_items).cast("int").alias("place")
    )
    placed.repartition("block").write.partitionBy("block").parquet(f"{folder}/items")
    items = spark.read.schema("item_id bigint, n_users bigint, place int, block int").parquet(f"{folder}/items")
    work = _Tiles(qualified(spark, f"{folder}/items"), k, block_items)

    in_block = Window.partitionBy("block")
    blocks = items.select(
        "*", F.min("n_users").over(in_block).alias("least"), F.max("n_users").over(in_block).alias("most"),
        F.sum("n_users").over(in_block).alias("lists"),
    )

    def lists_of(items: DataFrame, *more: Column) -> DataFrame:
        return pairs.join(items.drop("n_users"), "item_id").groupBy("user_id", "block").agg(
            F.collect_list("place").alias("places"), F.first("lists").alias("lists"), *more
        )

    own = lists_of(blocks).where(F.size("places") > 1)
    own = own.select(F.col("block").alias("x"), F.col("block").alias("y"), "lists", "user_id", F.col("places").alias("xs"), F.col("places").alias("ys"))
    found = write_table(_neighbours(own, work), f"{folder}/within")

    if items.agg(F.max("block")).first()[0]:
        # An item with k neighbours of its own block looks only for sets of a size that can match the worst of them.
        bound = found.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.min("similarity").alias("s"))
        s = F.when(F.col("n") >= k, F.col("s") * (1 - 1e-9)).otherwise(0.0)
        reach = blocks.join(bound, "item_id", "left").select(
            *blocks.columns, (s * F.col("n_users")).alias("low"), F.when(s > 0, F.col("n_users") / s).otherwise(float("inf")).alias("high")
        )
        both = write_table(
            lists_of(reach, F.min("low").alias("low"), F.max("high").alias("high"), F.first("least").alias("least"), F.first("most").alias("most")),
            f"{folder}/lists",
        )
        x, y = both.alias("a"), both.alias("b")

        def reaches(one: str, other: str) -> Column:
            return (F.col(f"{one}.low") <= F.col(f"{other}.most")) & (F.col(f"{one}.high") >= F.col(f"{other}.least"))

        met = x.join(y, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.block") < F.col("b.block")) & (reaches("a", "b") | reaches("b", "a")))
        across = met.select(
            F.col("a.block").alias("x"), F.col("b.block").alias("y"), F.least("a.lists", "b.lists").alias("lists"),
            F.col("a.user_id").alias("user_id"), F.col("a.places").alias("xs"), F.col("b.places").alias("ys"),
        )
        found = found.unionByName(_neighbours(across, work))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return found.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k).select(
        "item_id", "rank", "neighbor_id", "n_common", "similarity"
    )
