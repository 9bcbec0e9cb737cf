"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Texts are first cut into pieces: contractions, and runs of letters, digits or
other characters with the space before them, and white space. The cut is that of
the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but found without a regex, for millions of characters at once: every character
becomes a symbol, every symbol a function from the state before it to the state
after it, and because such functions can be composed in any grouping, a scan over
columns of a matrix yields the state at every character. Pieces are then merged by
rank; pieces seen before come from a cache.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import map_batches, read_corpus, with_text

LETTER, DIGIT, OTHER, SPACE = range(4)
#: First and last code points of the ranges of white space.
WHITE_SPACE = (
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029),
    (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
#: First and last code points of the letters and digits that Unicode 16 adds to version 15.1.
NEWER_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEWER_DIGITS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)

# What a character means for the cut, given what follows it.
SYMBOLS = (
    "letter", "digit", "other",
    "short",  # an apostrophe before s, t, m or d
    "long",  # an apostrophe before re, ve or ll
    "gap",  # white space before white space or the end of the text
    "blank",  # a space before something else, which joins it
    "break",  # other white space before something else
    "end",  # stands after every text
)
#: States: the kind of piece that is open. After "closed" anything starts a piece; "one" and "two" are
#: contractions that lack so many letters.
STATES = ("closed", "letter", "digit", "other", "gap", "blank", "one", "two")


def _follow(state: str, symbol: str) -> tuple[str, bool]:
    """State after ``symbol``, and whether a piece starts there."""
    if symbol == "end":
        return "closed", True
    if state == "two":
        return "one", False
    if state == "one":
        return "closed", False
    if symbol in ("short", "long"):
        if state in ("other", "blank"):
            return "other", False
        return ("one" if symbol == "short" else "two"), True
    if symbol == "break":
        return "closed", True
    if symbol == "blank":
        return "blank", True
    return symbol, state != symbol and (state != "blank" or symbol == "gap")


@functools.cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The functions on states that sequences of symbols amount to, as numbers.

    Returns the number of each symbol's function, the table that composes two
    functions, the state that each function leads to from "closed", and whether
    a piece starts at a symbol, by state before it.
    """
    single = [tuple(STATES.index(_follow(s, symbol)[0]) for s in STATES) for symbol in SYMBOLS]
    known = list(dict.fromkeys(single))
    for f in known:
        known += [h for h in dict.fromkeys(tuple(g[x] for x in f) for g in single) if h not in known]
    number = {f: i for i, f in enumerate(known)}
    table = np.array([[number[tuple(g[x] for x in f)] for g in known] for f in known], dtype=np.int32)
    starts = np.array([[_follow(s, symbol)[1] for symbol in SYMBOLS] for s in STATES])
    return np.array([number[f] for f in single], dtype=np.int32), table, np.array([f[0] for f in known]), starts


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((SPACE, WHITE_SPACE), (LETTER, NEWER_LETTERS), (DIGIT, NEWER_DIGITS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    return table


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the characters that start a piece.

    ``codes`` holds the code points of all texts, each text followed by one
    more entry of any value; ``bounds`` are the positions of these entries,
    which are marked too.
    """
    kinds = _classes()[codes]
    kinds[bounds] = OTHER
    after = np.append(kinds[1:], OTHER)
    last = np.zeros(len(codes) + 1, dtype=bool)
    last[bounds] = True
    before_end = last[1:]
    symbols = np.array([0, 1, 2, 5], dtype=np.uint8)[kinds]
    single = (kinds == SPACE) & (after != SPACE) & ~before_end
    symbols[single] = np.where(codes[single] == 0x20, SYMBOLS.index("blank"), SYMBOLS.index("break"))
    marks = np.flatnonzero(codes[:-1] == 0x27)
    marks = marks[~last[marks] & ~before_end[marks]]
    follow = codes[marks + 1]
    symbols[marks[np.isin(follow, [ord(c) for c in "stmd"])]] = SYMBOLS.index("short")
    pairs = marks[~last[np.minimum(marks + 2, len(codes) - 1)]]
    pairs = pairs[pairs + 2 < len(codes)]
    both = codes[pairs + 1].astype(np.int64) << 32 | codes[pairs + 2]
    symbols[pairs[np.isin(both, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = SYMBOLS.index("long")
    symbols[bounds] = SYMBOLS.index("end")

    functions, table, leads, starts = _functions()
    width = 64
    height = -(-len(codes) // width)
    grid = np.full(height * width, SYMBOLS.index("end"), dtype=np.uint8)
    grid[: len(codes)] = symbols
    grid = functions[grid.reshape(height, width)].T.copy()
    flat, size = table.ravel(), len(table)
    for i in range(1, width):
        grid[i] = flat[grid[i - 1] * size + grid[i]]
    # State before each row: compose whole rows, doubling the distance each time.
    rows, step = grid[-1].copy(), 1
    while step < height:
        rows[step:] = flat[rows[:-step] * size + rows[step:]]
        step *= 2
    entry = np.concatenate(([functions[SYMBOLS.index("end")]], rows[:-1]))
    states = leads[flat[entry * size + grid]].T.ravel()[: len(codes)]
    before = np.concatenate(([0], states[:-1]))
    return starts[before, symbols]


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: lines of a base-64 token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


#: Stands for "no such pair"; above every id.
NONE = np.uint32(0xFFFFFFFF)
#: Pieces of up to so many bytes are merged together in matrices.
SHORT = 32


class ByteBpe:
    """Encoder and decoder for one vocabulary, in which a token's id is its rank.

    The cache holds ``cache_size`` pieces at most and is then begun anew. Ids
    are kept as bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], cache_size: int = 500_000) -> None:
        self.ranks, self.cache_size = ranks, cache_size
        self.cache: dict[bytes, bytes] = {}
        tokens = sorted(ranks, key=ranks.__getitem__)
        ids = np.array([ranks[t] for t in tokens])
        sizes = np.array([len(t) for t in tokens])
        self.chars = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.size = np.zeros(ids.max() + 1, dtype=np.int64)
        self.place = np.zeros(ids.max() + 1, dtype=np.int64)
        self.size[ids], self.place[ids] = sizes, np.cumsum(sizes) - sizes
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.uint32)
        joined = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self.pairs = np.array(sorted(joined), dtype=np.uint64)
        self.joined = np.array([joined[p] for p in self.pairs.tolist()], dtype=np.uint32)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the tokens that pairs of tokens make, or ``NONE``."""
        keys = left.astype(np.uint64) << np.uint64(32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], NONE)

    def _merge_short(self, pieces: list[bytes]) -> None:
        """Merge pieces of similar length at once: in every round, each joins its pair of lowest rank."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(sizes.max())
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), dtype=np.uint8).reshape(-1, width)
        parts, columns = self.single[raw], np.arange(width)
        pairs = np.full((len(pieces), width), NONE, dtype=np.uint32)
        pairs[:, :-1] = self._join(parts[:, :-1], parts[:, 1:])
        pairs[columns >= sizes[:, None] - 1] = NONE
        rows = np.arange(len(pieces))
        while len(rows):
            at = pairs.argmin(axis=1)
            best = pairs[np.arange(len(rows)), at]
            done = best == NONE
            for row, ids, size in zip(rows[done].tolist(), parts[done], sizes[done].tolist()):
                self.cache[pieces[row]] = ids[:size].tobytes()
            rows, at, best, parts, pairs, sizes = (x[~done] for x in (rows, at, best, parts, pairs, sizes))
            every = np.arange(len(rows))
            later = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, later, axis=1)
            pairs = np.take_along_axis(pairs, np.minimum(columns + (columns >= at[:, None]), width - 1), axis=1)
            pairs[:, -1] = NONE
            parts[every, at] = best
            sizes = sizes - 1
            left = np.flatnonzero(at > 0)
            pairs[left, at[left] - 1] = self._join(parts[left, at[left] - 1], best[left])
            right = np.flatnonzero(at < sizes - 1)
            pairs[right, at[right]] = self._join(best[right], parts[right, at[right] + 1])
            ends = np.flatnonzero(at >= sizes - 1)
            pairs[ends, at[ends]] = NONE

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece: a heap of pairs and linked parts, so that time grows little faster than length."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # end of the part that starts here; 0 once it is joined to the one before
        before = list(range(-1, n - 1))
        heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if i and (rank := ranks.get(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        return b"".join([ranks[piece[i : end[i]]].to_bytes(4, "little") for i in range(n) if end[i]])

    def learn(self, pieces: set[bytes]) -> None:
        """Put the ids of ``pieces`` into the cache."""
        short: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece in self.ranks:
                self.cache[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > SHORT:
                self.cache[piece] = self._merge_long(piece)
            else:
                short.setdefault(-(-len(piece) // 4), []).append(piece)
        for group in short.values():
            for i in range(0, len(group), 4096):
                self._merge_short(group[i : i + 4096])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        joined = "\0".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = np.flatnonzero(piece_starts(codes, bounds))
        sizes = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)
        cut = (np.cumsum(sizes) - sizes)[starts].tolist()
        raw = joined.encode()
        pieces = [raw[a:b] for a, b in itertools.pairwise(cut)]
        new = set(pieces).difference(self.cache)
        if len(self.cache) + len(new) > self.cache_size:
            self.cache.clear()
            new = set(pieces)
        self.learn(new)
        ids = list(map(self.cache.__getitem__, pieces))
        lasts = np.searchsorted(starts, bounds).tolist()
        return [b"".join(ids[a:b]) for a, b in zip([0, *(x + 1 for x in lasts)], lasts)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Position in the decoded bytes at which each token starts."""
        sizes = self.size[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Bytes of consecutive tokens, given their offsets in a text; any slice of a text decodes by itself."""
        if not len(ids):
            return b""
        sizes = self.size[ids]
        first = int(offsets[0])
        shift = self.place[ids] - (offsets.astype(np.int64) - first)
        return self.chars[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))].tobytes()


@functools.lru_cache(maxsize=1)
def codec(data: bytes) -> ByteBpe:
    """Codec of a rank file's content. A Python worker keeps the last one, with its cache, from task to task."""
    return ByteBpe(parse_ranks(data))


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a rank file to the executors; by default ``byte_bpe_50k.tiktoken`` of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


#: Characters that are cut at once.
CHUNK = 1_000_000


def encode_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Tokens per text: ``doc_id, ids, offsets``, both as little-endian unsigned 32-bit integers in one binary value.

    ``offsets`` are the byte positions where tokens start, so that any part of a
    text can be decoded alone. Null and empty texts have no tokens.
    """

    def convert(batch: pa.RecordBatch):
        bpe = codec(vocabulary.value)
        texts = batch.column("text").fill_null("").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        ids, at = [], 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, "right")))
            ids += bpe.encode(texts[at:stop])
            at = stop
        offsets = [bpe.offsets(np.frombuffer(x, dtype="<u4")).astype("<u4").tobytes() for x in ids]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())], names=["doc_id", "ids", "offsets"])

    return map_batches(with_text(docs), convert, "doc_id long, ids binary, offsets binary")


def decode_texts(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the text's bytes, in place of ``offsets``."""

    def convert(batch: pa.RecordBatch):
        bpe = codec(vocabulary.value)
        read = [[np.frombuffer(x, dtype="<u4") for x in batch.column(c).to_pylist()] for c in ("ids", "offsets")]
        decoded = pa.array([bpe.decode(*x) for x in zip(*read)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), decoded], names=["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids", "offsets"), convert, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Round trip of every text: number of tokens, and digests of the ids and of the bytes decoded from them."""
    return decode_texts(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return token_digests(read_corpus(spark, data_dir), share_vocabulary(spark))
