"""Removes passages that repeat what a document with a smaller id already says.

A byte goes if it lies in a string of 50 bytes that also starts in an earlier
document. Comparing all strings of 50 bytes would mean a row for every byte, so
texts are scanned for anchors first: of all grams of 16 bytes in a string, the one
with the lowest hash. Equal strings have equal anchors, and only every seventeenth
gram or so is one.

1. Anchors are counted. Most occur in one document only, and nothing around them
   repeats. Where all documents with an anchor also agree on its context, the bytes
   that any string around it can reach, the first of them is the source of all others.
2. Contexts that differ are what remains: the edges of repeated passages, and common
   phrases. They are dealt out by anchor, and each task keeps a logarithmic family of
   suffix arrays. Contexts come in order of documents; each batch gets a suffix array
   of the strings in it, which is scanned against the existing levels for matches, and
   then becomes a level itself. Levels of about equal size merge, so a string is moved
   a logarithmic number of times. The strings around an anchor that very many contexts
   share are dealt over several tasks.
3. Texts are scanned once more, and each anchor looks up what was found out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.lookup import Lookup, write_lookup
from rankfold.llm.texts import bound_batches, flat_text, map_batches, mix, pieces, read_corpus, rows_of, with_text
from rankfold.session import new_work_dir, write_table

#: Bytes of the strings that are compared, and of the grams that anchor them.
LENGTH, GRAM = 50, 16
#: Grams of one string, and so the most strings that one anchor can lie in.
REACH = LENGTH - GRAM + 1
#: Contexts that one task keeps in its suffix arrays, about. Each may have 35 strings of 50 bytes.
CONTEXTS_PER_TASK = 64_000
#: Positions that are hashed at a time, and slices whose anchors are looked up together.
SLICE, SLICES = 1 << 16, 32
#: Marks anchors whose contexts differ among the ids of first documents; ids must be larger than half of it.
_DIFFERING = -(1 << 63)

_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_POWERS = np.cumprod(np.full(SLICE + 2 * LENGTH, 0xD6E8FEB86659FD93, dtype=np.uint64))
#: Brings the sum of a string's bytes, each times the power for its position, to the same power wherever it starts.
_FALLING = np.ascontiguousarray(_POWERS[::-1])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


class _Anchors:
    """Anchors whose gram starts in one slice of a flat text, with all positions relative to ``base``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, start: int):
        self.base = max(0, start - REACH + 1)
        self.data = data[self.base : start + SLICE + LENGTH]
        size = len(self.data)
        self.sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _POWERS[:size], out=self.sums[1:])
        grams = self.sums[GRAM:] - self.sums[:-GRAM]
        grams *= _FALLING[: len(grams)]
        weight = (grams >> np.uint64(32)).astype(np.uint32) * np.uint32(0x9E3779B1) | np.uint32(1)
        lightest = _slide(weight, REACH, np.minimum)
        near = bounds[np.searchsorted(bounds, self.base) : np.searchsorted(bounds, self.base + size, "right")] - self.base
        across = (near[:, None] - np.arange(1, LENGTH)).ravel()
        lightest[across[(across >= 0) & (across < len(lightest))]] = 0
        edge = np.zeros(REACH - 1, dtype=np.uint32)
        self.lightest = np.concatenate([lightest, edge])
        found = np.flatnonzero(_slide(np.concatenate([edge, self.lightest]), REACH, np.maximum) == weight)
        self.at = found[(found >= start - self.base) & (found < start - self.base + SLICE)]
        self.weight = weight[self.at]
        self.doc = np.searchsorted(bounds, self.at + self.base, "right") - 1
        #: Bounds of the context: all bytes of the text that a string around the anchor can reach.
        self.low = np.maximum(self.at - REACH + 1, bounds[self.doc] - self.base)
        self.high = np.minimum(self.at + LENGTH, bounds[self.doc + 1] - self.base)
        self.gram = self.hashes(self.at, self.at + GRAM)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """63-bit hash of the bytes between ``start`` and ``end``."""
        return (mix((self.sums[end] - self.sums[start]) * _FALLING[start]) >> np.uint64(1)).astype(np.int64)

    def contexts(self) -> np.ndarray:
        """63-bit hash of each anchor's context and of its place there."""
        return (self.hashes(self.low, self.high) + (self.at - self.low) * 0x2545F4914F6CDD1D) & ((1 << 63) - 1)

    def strings(self, some: np.ndarray) -> np.ndarray:
        """For some anchors, bit ``k`` of each is set if the string that starts ``k`` bytes before has this anchor."""
        bits = np.zeros(len(some), dtype=np.int64)
        for k in range(REACH):
            start = self.at[some] - k
            bits |= ((start >= self.low[some]) & (self.lightest[start] == self.weight[some])).astype(np.int64) << k
        return bits


def _scan(data: np.ndarray, bounds: np.ndarray) -> Iterator[_Anchors]:
    for start in range(0, len(data), SLICE):
        if len(data) - start + min(start, REACH - 1) >= LENGTH:
            yield _Anchors(data, bounds, start)


def _groups(found: Iterator[_Anchors]) -> Iterator[list[_Anchors]]:
    while group := list(itertools.islice(found, SLICES)):
        yield group


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").to_numpy()


def _count_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, bounds = flat_text(batch.column("text"))
    for found in _scan(data, bounds):
        context = (found.contexts() >> 31).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"gram": found.gram, "doc_id": _ids(batch)[found.doc], "context": context})


def _bytes_between(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    ends = np.cumsum(end - start)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    values = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _differing_contexts(grams: Lookup):
    """Contexts of anchors that have several: ``task, context, place, strings, bytes``, and the first and last ``doc_id``."""

    def shared_anchors(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[_Anchors, np.ndarray, np.ndarray]]:
        for group in _groups(_scan(data, bounds)):
            known, (value,) = grams.find(np.concatenate([found.gram for found in group]))
            differing = value < _DIFFERING // 2
            order = np.argsort(known[differing])
            known, shares = known[differing][order], value[differing][order] - _DIFFERING
            ends = np.cumsum([len(found.gram) for found in group])
            cuts = np.searchsorted(known, ends)
            for found, start, low, high in zip(group, [0, *ends], [0, *cuts], cuts):
                yield found, known[low:high] - start, shares[low:high]

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, bounds = flat_text(batch.column("text"))
        ids = _ids(batch)
        for found, some, shares in shared_anchors(data, bounds):
            context = found.contexts()[some]
            order = np.lexsort((ids[found.doc[some]], context))
            first = order[np.flatnonzero(np.diff(context[order], prepend=-1))]
            last = ids[found.doc[some[order[np.flatnonzero(np.diff(context[order], append=-1))]]]]
            some, context, shares = some[first], context[first], shares[first]
            strings, share = found.strings(some), np.zeros(len(some), dtype=np.int64)
            split = np.flatnonzero(shares > 1)
            if len(split):
                # Each string around a very common anchor goes to the task that its own hash names.
                own, k = np.nonzero(strings[split, None] >> np.arange(REACH) & 1)
                own = split[own]
                start = found.at[some[own]] - k
                goal = found.hashes(start, start + LENGTH) % shares[own]
                order = np.lexsort((goal, own))
                own, goal, k = own[order], goal[order], k[order]
                cut = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(goal, prepend=-1) != 0))
                rest = np.flatnonzero(shares == 1)
                bits = np.bitwise_or.reduceat(np.int64(1) << k, cut)
                strings, share = np.concatenate([strings[rest], bits]), np.concatenate([share[rest], goal[cut]])
                some, context, last = (np.concatenate([x[rest], x[own[cut]]]) for x in (some, context, last))
            if len(some):
                yield pa.RecordBatch.from_pydict(
                    {"task": found.gram[some] ^ share, "context": context, "place": (found.at - found.low)[some].astype(np.int32),
                     "strings": strings, "bytes": _bytes_between(found.data, found.low[some], found.high[some]),
                     "doc_id": ids[found.doc[some]], "last": last}
                )

    return convert


class _SuffixArrays:
    """Sorted distinct strings with the first document of each, in levels that shrink geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Take in a batch; returns the first document of each of its strings, this batch included."""
        order = np.argsort(strings)
        sorted_strings = strings[order]
        starts = np.flatnonzero(np.concatenate([[True], sorted_strings[1:] != sorted_strings[:-1]]))
        distinct, first = sorted_strings[starts], np.minimum.reduceat(docs[order], starts)
        for level, level_docs in self.levels:
            at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            first = np.where(level[at] == distinct, np.minimum(first, level_docs[at]), first)
        self.levels.append((distinct, first))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()
        out = np.empty(len(strings), dtype=np.int64)
        out[order] = np.repeat(first, np.diff(starts, append=len(strings)))
        return out

    def _merge(self) -> None:
        # The two levels are let go once they are joined, so their strings are in memory twice at most.
        strings, docs = map(np.concatenate, zip(self.levels.pop(), self.levels.pop()))
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        starts = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
        self.levels.append((strings[starts], np.minimum.reduceat(docs[order], starts)))


def _first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each context and its first document, which of its strings are in earlier documents."""
    family = _SuffixArrays()
    for batch in batches:
        if not batch.num_rows:
            continue
        context, k = np.nonzero(batch.column("strings").to_numpy()[:, None] >> np.arange(REACH) & 1)
        values = batch.column("bytes")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values)]
        start = offsets[context] + batch.column("place").to_numpy()[context] - k
        strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), LENGTH)[start].view(f"S{LENGTH}").ravel()
        docs = batch.column("doc_id").to_numpy()
        earlier = family.add(strings, docs[context]) < docs[context]
        # Each bit occurs once, so their sum is exact.
        bits = np.bincount(context[earlier], np.exp2(k[earlier]), len(docs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"context": batch.column("context"), "doc_id": docs, "strings": bits, "last": batch.column("last")})


def _cover(grams: Lookup, sources: Lookup):
    """Spans to remove from each text, and what is left of it."""

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, bounds = flat_text(batch.column("text"))
        ids = _ids(batch)
        change = np.zeros(len(data) + 1, dtype=np.int32)

        def mark(start: np.ndarray, end: np.ndarray) -> None:
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)

        def places(found: _Anchors) -> tuple[np.ndarray, ...]:
            return found.gram, found.contexts(), ids[found.doc], found.at + found.base, found.low + found.base, found.high + found.base

        for group in _groups(map(places, _scan(data, bounds))):
            gram, context, doc, at, low, high = map(np.concatenate, zip(*group))
            some, (source,) = grams.find(gram)
            differing = some[source < _DIFFERING // 2]
            known, (first, strings) = sources.find(context[differing])
            known = differing[known]
            # All strings of these contexts repeat, from the first byte to the last.
            whole = np.concatenate([some[(source >= _DIFFERING // 2) & (source < doc[some])], known[first < doc[known]]])
            mark(low[whole], high[whole])
            partly = np.flatnonzero(first == doc[known])
            own, k = np.nonzero(strings[partly, None] >> np.arange(REACH) & 1)
            start = at[known[partly[own]]] - k
            mark(start, start + LENGTH)
        covered = np.cumsum(change[:-1], dtype=np.int32) > 0
        starts, ends = pieces(covered.view(np.uint8), bounds, np.array([False, True]))
        row = rows_of(starts, bounds)
        spans = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(ids)))]).astype(np.int32)
        removed = np.bincount(row, ends - starts, len(ids)).astype(np.int64)
        left = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
        kept = pa.py_buffer(data[~covered])
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch.column("doc_id"), "n_bytes": np.diff(bounds),
             "starts": pa.ListArray.from_arrays(spans, starts - bounds[row]), "ends": pa.ListArray.from_arrays(spans, ends - bounds[row]),
             "kept": pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(left.astype(np.int32)), kept])}
        )

    return convert


def cut_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, starts, ends, kept`` of every row of ``docs``.

    ``starts`` and ``ends`` bound the spans of bytes that repeat documents with a
    smaller ``doc_id``, and ``kept`` is the rest of the text in UTF-8, which may begin
    or end within a character. A null or empty text has nothing to remove. Rows with
    the same ``doc_id`` are not earlier than each other, so none of them goes on account
    of the others. ``doc_id`` must not be null; other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = new_work_dir(spark, "repeats")
    texts = with_text(docs, text).withColumn("doc_id", F.col("doc_id").cast("long"))
    anchors = map_batches(texts, _count_anchors, "gram long, doc_id long, context int")
    counted = anchors.groupBy("gram").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("context").alias("low"),
        F.max("context").alias("high"), F.count(F.lit(1)).alias("n"),
    )
    shares = F.ceil(F.col("n") / CONTEXTS_PER_TASK)
    repeated = write_table(
        counted.where(F.col("first") < F.col("last")).select(
            F.col("gram").alias("key"), F.when(F.col("low") == F.col("high"), F.col("first")).otherwise(shares + F.lit(_DIFFERING)).alias("value"), "n"
        ),
        f"{folder}/repeated",
    )
    grams = write_lookup(repeated.select("key", "value"), f"{folder}/grams")
    n = repeated.where(F.col("value") < _DIFFERING // 2).agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // CONTEXTS_PER_TASK))

    keys = ["task", "context", "place", "strings", "bytes"]
    contexts = map_batches(texts, _differing_contexts(grams), "task long, context long, place int, strings long, bytes binary, doc_id long, last long")
    ends = F.min("doc_id").alias("doc_id"), F.max("last").alias("last")
    dealt = contexts.repartition(tasks, "task").groupBy(*keys).agg(*ends).sortWithinPartitions("doc_id")
    # A context of one document, none of whose strings are in earlier ones, leaves that document as it is.
    found = dealt.mapInArrow(_first_uses, "context long, doc_id long, strings long, last long").where("strings != 0 or doc_id < last")
    sources = found.groupBy("context").agg(F.min("doc_id").alias("doc_id"), F.bit_or("strings").alias("strings"))
    first_uses = write_lookup(write_table(sources, f"{folder}/sources"), f"{folder}/first_uses")
    return map_batches(
        texts, _cover(grams, first_uses), "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones: sizes, spans and a digest."""
    return cut_repeats(read_corpus(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
