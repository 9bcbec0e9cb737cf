"""Texts as flat byte arrays, and word, line and shingle hashes computed for a whole batch at once.

An Arrow text column already is one byte buffer with row bounds. The functions
here find words and lines in that buffer and hash them with NumPy, so that no
Python loop runs over rows or words. Two different words get the same 64-bit
hash with a probability of about 2**-56.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of input that one Arrow batch may hold; a longer row makes a batch of its own.
BATCH_BYTES = 8 * 1024 * 1024

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: True for the bytes of words, which white space (ASCII only) separates.
WORD_BYTES = ~_SPACES
#: True for the bytes of lines, which \n separates.
LINE_BYTES = np.arange(256) != 0x0A
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Table ``table`` of ``data_dir``; Arrow batches of the session are bounded by bytes from here on."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``convert`` to each Arrow batch of ``df``; it yields batches of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from convert(batch)

    return df.mapInArrow(run, schema)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the bounds of its rows in them (one more than rows); null is empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
    if not data or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(wide) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the maximal runs of bytes marked in ``inside``; no run crosses a row bound."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    marked = np.append(inside[data], False)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([False], marked[:-1]))
    starts = np.flatnonzero(marked & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~marked))
    return starts, ends


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Masks that leave the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each piece: its blocks of eight bytes are mixed with their positions and added up."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    counts = (lengths + 7) >> 3
    firsts = np.cumsum(counts) - counts
    within = np.arange(int(counts.sum())) - np.repeat(firsts, counts)
    left = np.minimum(np.repeat(lengths, counts) - 8 * within, 8)
    values = blocks[np.repeat(starts, counts) + 8 * within] & _FIRST_BYTES[left]
    values = mix(values + (within + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def rows_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the row that holds each of the ascending positions."""
    per_row = np.diff(np.searchsorted(positions, bounds))
    return np.repeat(np.arange(len(bounds) - 1), per_row)


def hash_windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one row, and the index of each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_multipliers(size)):
        total += hashes[i : i + n] * factor
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(total[first]), first


def with_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` only: other columns, whatever their names, stay out of the work."""
    return docs.select("doc_id", F.col(text).cast("string").alias("text"))
