"""Sorted 63-bit keys with values in compact, memory-mapped levels.

A level is a table cut into shards by ranges of keys. A key is a number, or a context
and a follower; a shard stores keys relative to its first context, so their product
may exceed 63 bits over a whole level. In each shard the keys are
Elias-Fano coded: the low bits of every key lie side by side, and the high bits
are a monotone sequence of pointers in unary, at about two bits a key. Lookups are
vectorised: the pointers give the few keys that share the high bits wanted, and a
successor search among their low bits finds the key.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from rankfold.llm.files import create, qualified
from rankfold.session import write_table

#: Keys of one shard at most.
SHARD = 4_000_000
#: Keys that are packed at a time.
BLOCK = 1 << 18
HEADER = "<6q"


def _pack_low(offsets: np.ndarray, low_bits: int) -> np.ndarray:
    """The low bits of all ``offsets`` side by side."""
    low = offsets & np.uint64((1 << low_bits) - 1)
    place = np.arange(len(low), dtype=np.uint64) * np.uint64(low_bits)
    word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
    words = np.zeros(-(-len(low) * low_bits // 64) + 1, dtype=np.uint64)
    np.bitwise_or.at(words, word, low << shift)
    spill = shift > np.uint64(64 - low_bits)
    np.bitwise_or.at(words, word[spill] + 1, low[spill] >> (np.uint64(64) - shift[spill]))
    return words[:-1]


def pack_shard(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Bytes of a shard: ascending distinct ``keys`` and their ``values`` (of any fixed-size type)."""
    offsets = (keys - keys[0]).astype(np.uint64)
    n, top = len(keys), int(offsets[-1])
    low_bits = max(1, (top // n).bit_length())
    # Blocks of a multiple of 64 keys end where a word ends.
    low_words = np.concatenate([_pack_low(offsets[i : i + BLOCK], low_bits) for i in range(0, n, BLOCK)] + [np.zeros(2, dtype=np.uint64)])
    ones = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros((n + (top >> low_bits) + 1) // 128 * 128 + 128, dtype=bool)
    high[ones] = True
    high_words = np.packbits(high, bitorder="little").view(np.uint64)
    counts = np.bitwise_count(high_words).astype(np.int64)
    zeros = (np.arange(len(counts)) * 64 - (np.cumsum(counts) - counts)).astype(np.int32)
    head = struct.pack(HEADER, n, int(keys[0]), top, low_bits, len(low_words), len(high_words))
    return head + b"".join(x.tobytes() for x in (low_words, high_words, zeros, values))


class Shard:
    """Reader of one shard from a buffer, which is normally a memory-mapped file."""

    def __init__(self, data: pa.Buffer | bytes, value_type: str) -> None:
        self.n, self.first, self.top, self.low_bits, low, high = struct.unpack_from(HEADER, data)
        at = struct.calcsize(HEADER)
        self.low = np.frombuffer(data, np.uint64, low, at)
        self.high = np.frombuffer(data, np.uint64, high, at + 8 * low)
        self.zeros = np.frombuffer(data, np.int32, high, at + 8 * (low + high))
        self.values = np.frombuffer(data, value_type, self.n, at + 8 * (low + high) + 4 * high)

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """Number of keys whose high bits are at most ``bucket``: the place of a zero among the pointers, less the zeros before."""
        word = np.searchsorted(self.zeros, bucket.astype(np.int32), "right") - 1
        left, bits, place = bucket - self.zeros[word], ~self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            found = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= found
            left -= found * beyond
            place += width * beyond
            bits >>= (beyond * width).astype(np.uint64)
        return place - bucket

    def _pointers(self, place: np.ndarray) -> np.ndarray:
        """Number of pointers in a row from each ``place`` on, 64 at most."""
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        after = self.high[np.minimum(word + 1, len(self.high) - 1)] << np.uint64(1) << (np.uint64(63) - shift)
        zeros = ~(self.high[word] >> shift | after)
        return np.bitwise_count((zeros & (~zeros + np.uint64(1))) - np.uint64(1)).astype(np.int64)

    def _low(self, index: np.ndarray) -> np.ndarray:
        place = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        after = self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return (self.low[word] >> shift | after) & np.uint64((1 << self.low_bits) - 1)

    def _successors(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of smaller keys for each of ``keys``, which lie within the shard's range, and whether the key itself is there."""
        offsets = (keys - self.first).astype(np.uint64)
        bucket = (offsets >> np.uint64(self.low_bits)).astype(np.int64)
        wanted = offsets & np.uint64((1 << self.low_bits) - 1)
        start = np.where(bucket > 0, self._before(np.maximum(bucket - 1, 0)), 0)
        end = start + self._pointers(start + bucket)
        full = np.flatnonzero(end - start == 64)
        end[full] = self._before(bucket[full])
        last = end.copy()
        while len(todo := np.flatnonzero(start < end)):
            middle = (start[todo] + end[todo]) >> 1
            smaller = self._low(middle) < wanted[todo]
            start[todo] = np.where(smaller, middle + 1, start[todo])
            end[todo] = np.where(smaller, end[todo], middle)
        hit = start < last
        hit[hit] = self._low(start[hit]) == wanted[hit]
        return start, hit

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        within = np.flatnonzero((keys >= self.first) & (keys <= self.first + self.top))
        start, hit = self._successors(keys[within])
        found[within[hit]] = start[hit]
        return found

    def smaller(self, keys: np.ndarray) -> np.ndarray:
        """Number of the shard's keys that are smaller than each of ``keys``."""
        count = np.where(keys > self.first, self.n, 0)
        within = np.flatnonzero((keys >= self.first) & (keys <= self.first + self.top))
        count[within] = self._successors(keys[within])[0]
        return count


@functools.lru_cache(maxsize=4096)
def open_shard(name: str, value_type: str) -> Shard:
    """Shard of a file, mapped into memory where the file is local or mounted, and read elsewhere."""
    system, path = fs.FileSystem.from_uri(name)
    local = isinstance(system, fs.LocalFileSystem)
    return Shard(pa.memory_map(path).read_buffer() if local else system.open_input_file(path).read_buffer(), value_type)


class Ranges:
    """Ranges of pairs of numbers, given by their ascending first pairs. Second numbers are below ``width``."""

    def __init__(self, firsts: np.ndarray, seconds: np.ndarray, width: int) -> None:
        self.starts = np.asarray(firsts, dtype=np.int64)
        self.firsts, place = np.unique(self.starts, return_inverse=True)
        self.width = width
        self.cuts = place * (width + 1) + np.asarray(seconds, dtype=np.int64)

    def find(self, firsts: np.ndarray, seconds: np.ndarray | int) -> np.ndarray:
        """Index of the range that each pair falls in, or -1 before the first range."""
        if not len(self.cuts):
            return np.full(len(firsts), -1, dtype=np.int64)
        place = np.searchsorted(self.firsts, firsts, "right") - 1
        seconds = np.where(self.firsts[place] == firsts, seconds, self.width)
        return np.searchsorted(self.cuts, place * (self.width + 1) + seconds, "right") - 1


def contexts_in_reach(width: int) -> int:
    """Largest distance between contexts that still gives keys of 63 bits with followers below ``width``."""
    return (2**63 - width) // width


class Level:
    """All shards of a level: their file names, contexts and followers of their first keys, and numbers of keys, in order of keys.

    Followers are below ``width``; plain keys are contexts with the follower 0.
    """

    def __init__(self, shards: list[tuple[str, int, int, int]], value_type: str, width: int = 1) -> None:
        self.names, self.value_type, self.width = [s[0] for s in shards], value_type, width
        self.contexts = np.array([s[1] for s in shards], dtype=np.int64)
        self.ranges = Ranges(self.contexts, [s[2] for s in shards], width)
        self.starts = np.cumsum([0, *(s[3] for s in shards)])

    def find(self, contexts: np.ndarray, followers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank in the whole level of each key, or -1, and its value, or 0."""
        ranks, values = np.full(len(contexts), -1, dtype=np.int64), np.zeros(len(contexts), dtype=self.value_type)
        for i, mine, keys in self._owners(contexts, followers):
            shard = open_shard(self.names[i], self.value_type)
            index = shard.find(keys)
            known = index >= 0
            ranks[mine[known]] = self.starts[i] + index[known]
            values[mine[known]] = shard.values[index[known]]
        return ranks, values

    def smaller(self, contexts: np.ndarray, followers: np.ndarray | None = None) -> np.ndarray:
        """Number of keys in the whole level that are smaller than each of those given."""
        count = np.zeros(len(contexts), dtype=np.int64)
        for i, mine, keys in self._owners(contexts, followers):
            count[mine] = self.starts[i] + open_shard(self.names[i], self.value_type).smaller(keys)
        return count

    def _owners(self, contexts: np.ndarray, followers: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each shard whose range has some of the keys, the places of these, and the keys as the shard stores them."""
        followers = np.zeros(len(contexts), dtype=np.int64) if followers is None else followers
        owner = self.ranges.find(contexts, followers)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(self.names) + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[i] : cuts[i + 1]]
            distance = np.minimum(contexts[mine] - self.contexts[i], contexts_in_reach(self.width))
            yield i, mine, distance * self.width + followers[mine]


def write_level(table: DataFrame, folder: str, value_type: str) -> Level:
    """Write ``table`` (``key, value``; distinct keys of 0 to 2**63-1) as a level. Only the list of its files is held by the driver."""
    target = qualified(table.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def flush() -> pa.RecordBatch:
            keys, values = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            name, file = create(target, ".level")
            with file:
                file.write(pack_shard(keys - keys[0], values.astype(value_type)))
            return pa.RecordBatch.from_pydict({"name": [name], "first": [int(keys[0])], "n": [len(keys)]})

        for batch in batches:
            if batch.num_rows:
                parts.append([batch.column(c).to_numpy() for c in ("key", "value")])
                held += batch.num_rows
            if held >= SHARD:
                yield flush()
                parts, held = [], 0
        if parts:
            yield flush()

    ordered = table.select("key", "value").repartitionByRange("key").sortWithinPartitions("key")
    files = write_table(ordered.mapInArrow(run, "name string, first long, n long"), f"{folder}/files")
    return Level([(r["name"], r["first"], 0, r["n"]) for r in files.orderBy("first").collect()], value_type)
