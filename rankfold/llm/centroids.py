"""Clusters vectors around centroids, comparing most of them by a few bits per dimension.

Vectors lie in block files, and beside them their approximations (a vector
approximation file): each dimension is cut into 16 cells with about equal numbers of
a block's vectors, and a vector is the list of its cells, four bits each. For a given
centroid, tables say how near and how far a vector in a cell can be in that
dimension. The sums of their entries bound the distance. Where the intervals of
several centroids overlap, the full vectors are fetched from the memory-mapped file
and compared exactly; elsewhere the cells settle it.

A round returns only how the sums and counts of the clusters change, which again
needs just the vectors that move. All arithmetic is in integers and exact.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.files import create, deal_out, qualified
from rankfold.llm.texts import bound_batches, read_corpus
from rankfold.session import new_work_dir, write_table

#: Vectors of one block file at most.
BLOCK = 250_000
CELLS = 16
#: Vectors whose distances are bounded at a time.
SLICE = 8192
#: Scaled components are smaller than this in size, so that squared distances fit 64 bits.
LIMIT = 1 << 27


def _cut_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of every component, two to a byte, and the least and greatest component in each cell of each dimension."""
    in_order = np.sort(vectors, axis=0)
    marks = in_order[np.arange(1, CELLS) * len(vectors) // CELLS].T
    cells = np.empty(vectors.shape, dtype=np.uint8)
    low, high = np.zeros((2, vectors.shape[1], CELLS), dtype=np.int64)
    for d, cuts in enumerate(marks):
        cells[:, d] = np.searchsorted(cuts, vectors[:, d], "right")
        bounds = np.searchsorted(in_order[:, d], cuts, "left")
        starts, ends = np.concatenate([[0], bounds]), np.concatenate([bounds, [len(vectors)]])
        used = starts < ends
        low[d, used], high[d, used] = in_order[starts[used], d], in_order[ends[used] - 1, d]
    if cells.shape[1] % 2:
        cells = np.concatenate([cells, np.zeros((len(cells), 1), dtype=np.uint8)], axis=1)
    return cells[:, ::2] << 4 | cells[:, 1::2], low, high


class _Block:
    """One block file, mapped into memory where it is local or mounted."""

    def __init__(self, name: str):
        system, path = fs.FileSystem.from_uri(name)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        table = pa.ipc.open_file(source).read_all()
        bounds = json.loads(table.schema.metadata[b"cells"])
        self.low, self.high = (np.array(bounds[k], dtype=np.int64) for k in ("low", "high"))
        self.ids = table["vec_id"].combine_chunks()
        self.vectors = self._matrix(table["vector"], np.int32)
        self.cells = self._matrix(table["cells"], np.uint8)

    @staticmethod
    def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
        values = column.chunk(0)
        return np.frombuffer(values.buffers()[1], kind).reshape(len(values), -1)

    @staticmethod
    def write(folder: str, ids: pa.Array, vectors: np.ndarray) -> str:
        cells, low, high = _cut_cells(vectors)
        columns = {"vec_id": ids}
        for name, matrix in (("vector", np.ascontiguousarray(vectors, dtype=np.int32)), ("cells", np.ascontiguousarray(cells))):
            width = matrix.shape[1] * matrix.itemsize
            columns[name] = pa.Array.from_buffers(pa.binary(width), len(matrix), [None, pa.py_buffer(matrix)])
        table = pa.table(columns).replace_schema_metadata({"cells": json.dumps({"low": low.tolist(), "high": high.tolist()})})
        name, out = create(folder, ".vectors")
        with out, pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)
        return name

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of the cells, its value, and each centroid: least and greatest squared distance in its two dimensions."""
        c = centroids.T[:, None, :]
        below, above = self.low[:, :, None] - c, c - self.high[:, :, None]
        near = np.maximum(0, np.maximum(below, above)) ** 2
        far = np.maximum(np.abs(below), np.abs(above)) ** 2
        if len(near) % 2:
            near, far = (np.concatenate([t, np.zeros((1, *t.shape[1:]), dtype=np.int64)]) for t in (near, far))
        return tuple((t[::2, :, None] + t[1::2, None, :]).reshape(len(t) // 2, CELLS * CELLS, -1) for t in (near, far))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, int]:
        """Number of the nearest centroid of every vector (the smaller one of equals), and how many vectors were fetched."""
        near, far = self.tables(centroids)
        out, fetched = np.empty(len(self.cells), dtype=np.int32), 0
        for start in range(0, len(out), SLICE):
            cells = self.cells[start : start + SLICE]
            least, most = np.zeros((2, len(cells), len(centroids)), dtype=np.int64)
            for byte in range(cells.shape[1]):
                least += near[byte][cells[:, byte]]
                most += far[byte][cells[:, byte]]
            possible = least <= most.min(axis=1)[:, None]
            chosen = possible.argmax(axis=1)
            open_ = np.flatnonzero(possible.sum(axis=1) > 1)
            chosen[open_] = squared_distances(self.vectors[start + open_], centroids).argmin(axis=1)
            out[start : start + SLICE], fetched = chosen, fetched + len(open_)
        return out, fetched


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each vector to each centroid."""
    out = np.empty((len(vectors), len(centroids)), dtype=np.int64)
    for k, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, k] = np.einsum("ij,ij->i", apart, apart)
    return out


def _write_blocks(folder: str, dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            if batch.num_rows:
                values = batch.column("vector").flatten().to_numpy().astype(np.int32).reshape(-1, dims)
                waiting.append((batch.column("vec_id"), values))
                n += batch.num_rows
            if n >= BLOCK:
                yield flush(waiting)
                waiting, n = [], 0
        if waiting:
            yield flush(waiting)

    def flush(waiting: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
        ids, vectors = pa.concat_arrays([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting])
        return pa.RecordBatch.from_pydict({"block": [_Block.write(folder, ids, vectors)], "clusters": pa.array([None], pa.binary())})

    return run


def _assign(centroids: np.ndarray):
    """New cluster of every vector of each block, and what joined or left each cluster, as sums of components and counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, last in zip(batch.column("block").to_pylist(), batch.column("clusters").to_pylist()):
                block = _Block(name)
                now, _ = block.nearest(centroids)
                before = np.full(len(now), -1, dtype=np.int32) if last is None else np.frombuffer(last, np.int32)
                change = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
                moved = np.flatnonzero(now != before)
                for start in range(0, len(moved), SLICE):
                    some = moved[start : start + SLICE]
                    vectors = np.concatenate([block.vectors[some], np.ones((len(some), 1), dtype=np.int32)], axis=1).astype(np.int64)
                    np.add.at(change, now[some], vectors)
                    had = before[some] >= 0
                    np.subtract.at(change, before[some][had], vectors[had])
                yield pa.RecordBatch.from_pydict({"block": [name], "clusters": [now.tobytes()], "change": [change.ravel()]})

    return run


def _measure(centroids: np.ndarray):
    """Cluster and squared distance of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("block").to_pylist():
                block = _Block(name)
                cluster, _ = block.nearest(centroids)
                for start in range(0, len(cluster), SLICE):
                    part = slice(start, start + SLICE)
                    apart = block.vectors[part] - centroids[cluster[part]]
                    yield pa.RecordBatch.from_pydict(
                        {"vec_id": block.ids[part], "cluster": cluster[part], "distance": np.einsum("ij,ij->i", apart, apart)}
                    )

    return run


def scaled_vectors(vectors: DataFrame, dims: int, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with the components ``floor(scale * x)``, of the usable vectors.

    Those have exactly ``dims`` components, all of them present, finite and, once
    scaled, smaller than 2**27 in size.
    """
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False))

    kept = vectors.select("vec_id", F.col(column).alias("vector")).where((F.size("vector") == dims) & F.forall("vector", usable))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def cluster_vectors(vectors: DataFrame, start: DataFrame, rounds: int = 10) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` of every row of ``vectors`` (``vec_id, vector`` of whole numbers), and the final centroids.

    ``start`` lists the first centroids (``vector``), in order. Each round assigns
    every vector to the nearest centroid, the first one of equals, and moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays.
    The vectors are assigned once more after the last round. Repeated rows count as
    often as they occur; without any vector there is no row.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    centroids = np.array([r["vector"] for r in start.collect()], dtype=np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    k, dims = centroids.shape
    folder = new_work_dir(spark, "centroids")
    files = qualified(spark, f"{folder}/vectors")
    state = write_table(vectors.mapInArrow(_write_blocks(files, dims), "block string, clusters binary"), f"{folder}/blocks")
    totals = np.zeros((k, dims + 1), dtype=object)
    for i in range(rounds):
        assigned = deal_out(state).mapInArrow(_assign(centroids), "block string, clusters binary, change array<long>")
        state = write_table(assigned, f"{folder}/round-{i}")
        changes = state.select(F.posexplode("change")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
        for place, change in changes.collect():
            totals[divmod(place, dims + 1)] += int(change)
        for c, row in enumerate(totals):
            if row[-1]:
                centroids[c] = [x // row[-1] for x in row[:-1]]
    return deal_out(state).mapInArrow(_measure(centroids), "vec_id long, cluster int, distance long"), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster of every usable embedding, its distance from the centroid, and the sums of distances.

    The first centroids are the ``k`` vectors whose ids have the smallest hashes.
    """
    vectors = scaled_vectors(read_corpus(spark, data_dir, "embeddings"), dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.where(F.col("vec_id").isNotNull()).withColumn("h", order).orderBy("h", "vector").limit(k)
    assigned, centroids = cluster_vectors(vectors, start, rounds)
    rows = write_table(assigned, new_work_dir(spark, "clusters"))
    # One row per cluster.
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "cluster int, components string")
    per_cluster = sums.join(F.broadcast(digests), "cluster").select(
        "cluster", "cluster_inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
    total = rows.agg(F.sum("distance")).first()[0]
    return rows.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
