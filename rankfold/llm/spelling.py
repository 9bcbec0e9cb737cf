"""Groups spelling variants: words that differ in one inserted, deleted or replaced letter.

One edit changes the counts of a word's letters by two at most, by one if it changes
the length. So the words near a given one lie close to it among the vectors of letter
counts. For each length, these are kept in k-d trees, and every word searches the trees
of its own length and the two next to it, skipping all boxes farther away than that.
What is left is compared letter by letter.

Large trees are cut at the top: their boxes are dealt over tasks, and a word goes to
every box within its reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import LOWER, flat_text, hash_pieces, map_batches, pieces, read_corpus, rows_of, with_text
from rankfold.session import new_work_dir, write_table

#: Letters of the shortest words that are compared, and how often a word must occur.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A near word must be this many times as frequent to be the form of another.
FORM_FACTOR = 10
#: One word in so many loses a letter, as a typing slip would have it.
SLIPS = 31
#: Words of one box that a task searches, about; the cuts between boxes are fitted on a sample of up to twice this many words.
BOX_WORDS, SAMPLE_WORDS = 50_000, 100_000
#: Counted letters: a to z, and six classes for all others.
CLASSES = 32
#: Words of a leaf.
LEAF = 32
#: Bytes of a word above which its checksum is computed alone.
_LONG = 64

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """CRC-32 of each piece, going on from the checksum of its prefix; one step takes the next byte of all pieces."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    state = ~prefixes[order]
    for k in np.flatnonzero(lengths > _LONG):
        state[k] = ~np.uint32(zlib.crc32(data[starts[k] : starts[k] + lengths[k]], int(~state[k])))
    first = int((lengths > _LONG).sum())
    for i in range(int(lengths[first]) if first < len(lengths) else 0):
        active = slice(first, first + int(np.searchsorted(-lengths[first:], -i)))
        state[active] = _CRC[(state[active] ^ data[starts[active] + i]) & 255] ^ state[active] >> 8
    out = np.empty(len(state), dtype=np.uint32)
    out[order] = ~state
    return out


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Words of a batch after slips, with their counts."""
    data, bounds = flat_text(batch.column("text"))
    data = LOWER[data]
    # In UTF-8 the letters from U+00C0 to U+00FF are the byte C3 and one more.
    wide = data == 0xC3
    inside = _LETTERS[data] | wide
    inside[1:] |= wide[:-1]
    starts, ends = pieces(inside.view(np.uint8), bounds, np.array([False, True]))
    before = np.concatenate([[0], np.cumsum(wide)])
    letters = ends - starts - (before[ends] - before[starts])
    long = letters >= MIN_LETTERS
    starts, ends, letters = starts[long], ends[long], letters[long]
    if not len(starts):
        return
    prefixes = np.array([zlib.crc32(f"{doc}:".encode()) for doc in batch.column("doc_id").to_pylist()], dtype=np.uint32)
    sums = _checksums(data, starts, ends, prefixes[rows_of(starts, bounds)]).astype(np.int64)
    place = np.where(sums % SLIPS == 0, sums % letters, -1)
    hashes = hash_pieces(data, starts, ends)
    order = np.lexsort((place, hashes))
    order = order[(letters - (place >= 0))[order] >= MIN_LETTERS]
    if not len(order):
        return
    hashes, slips = hashes[order], place[order]
    cut = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (slips[1:] != slips[:-1])]))
    words, counts = [], np.diff(cut, append=len(order))
    for k in order[cut]:
        word, slip = data[starts[k] : ends[k]].tobytes().decode(), place[k]
        words.append(word if slip < 0 else word[:slip] + word[slip + 1 :])
    yield pa.RecordBatch.from_pydict({"word": words, "n": counts})


def _codes(words: pd.Series) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.array(words.tolist(), dtype=str).view(np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    letter = codes.astype(np.int64) - ord("a")
    kind = np.where((letter >= 0) & (letter < 26), letter, 26 + codes % 6)
    row = np.arange(len(codes))[:, None] * CLASSES
    return np.bincount((row + kind).ravel(), minlength=len(codes) * CLASSES).reshape(-1, CLASSES).astype(np.int32)


def _outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """L1 distance of each point from a box."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1)


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """Dimension of the greatest spread and a cut near its median: counts up to it go left. None if all points are equal."""
    spread = points.var(axis=0)
    d = int(spread.argmax())
    if spread[d] == 0:
        return None
    values = np.sort(points[:, d])
    cut = int(values[(len(values) - 1) // 2])
    return d, cut if cut < values[-1] else int(values[np.searchsorted(values, cut) - 1])


def _candidates(points: np.ndarray, queries: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a point within its ``reach``, by walking down the k-d tree of ``points`` with all queries at once."""
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        mine, asking = todo.pop()
        box = points[mine]
        asking = asking[_outside(queries[asking], box.min(axis=0), box.max(axis=0)) <= reach[asking]]
        if not len(asking):
            continue
        split = _split(box) if len(mine) > LEAF else None
        if split:
            left = box[:, split[0]] <= split[1]
            todo += [(mine[left], asking), (mine[~left], asking)]
            continue
        # Beyond LEAF, all points are equal, so they are within reach of every query left.
        for start in range(0, len(asking), 4096):
            some = asking[start : start + 4096]
            apart = np.abs(queries[some][:, None] - box[None, :LEAF]).sum(axis=2) if len(mine) <= LEAF else np.zeros((len(some), len(mine)))
            q, p = np.nonzero(apart <= reach[some][:, None])
            yield some[q], mine[p]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by exactly one edit; ``a`` and ``b`` differ by one letter in length at most."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    front = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= a.shape[1]


def _search_box(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one, for every word that searches a box and finds some."""
    held, asking = rows[rows["held"]], rows[~rows["held"]]
    found = []
    if len(held):
        codes = _codes(held["word"])
        counts, names, n = _letter_counts(codes), held["word"].to_numpy(), held["n"].to_numpy()
        for letters, some in asking.groupby(asking["word"].str.len()):
            own = _codes(some["word"])
            reach = np.full(len(some), 2 if letters == codes.shape[1] else 1)
            for q, p in _candidates(counts, _letter_counts(own), reach):
                near = _one_edit(own[q], codes[p])
                q, p = q[near], p[near]
                found.append(pd.DataFrame({"word": some["word"].to_numpy()[q], "near": names[p], "near_n": n[p]}))
    if not found:
        return pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})
    pairs = pd.concat(found).sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    return pairs.groupby("word", as_index=False).agg(n_near=("near", "size"), near_n=("near_n", "first"), near=("near", "first"))


class _Boxes:
    """Cuts of the trees of all lengths into boxes of bounded size."""

    def __init__(self, sizes: dict[int, int], sample: pd.DataFrame):
        self.trees: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for letters, size in sizes.items():
            some = sample[sample["word"].str.len() == letters] if size > BOX_WORDS else sample[:0]
            points = _letter_counts(_codes(some["word"])) if len(some) else np.zeros((0, CLASSES), dtype=np.int32)
            top = (np.zeros(CLASSES, dtype=np.int32), np.full(CLASSES, letters, dtype=np.int32))
            self.trees[letters] = list(self._cut(points, *top, size / max(1, len(some))))

    def _cut(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, weight: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split = _split(points) if len(points) * weight > BOX_WORDS and len(points) > 1 else None
        if split is None:
            yield low, high
            return
        d, cut = split
        left, right = high.copy(), low.copy()
        left[d], right[d] = cut, cut + 1
        yield from self._cut(points[points[:, d] <= cut], low, left, weight)
        yield from self._cut(points[points[:, d] > cut], right, high, weight)

    def deal(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word once for the box that holds it, and once for every box that it searches."""
        for frame in frames:
            for letters, some in frame.groupby(frame["word"].str.len()):
                points = _letter_counts(_codes(some["word"]))
                for other in (letters - 1, letters, letters + 1):
                    for box, (low, high) in enumerate(self.trees.get(other, [])):
                        far = _outside(points, low, high) if len(self.trees[other]) > 1 else np.zeros(len(some))
                        for held, mine in ((True, far == 0), (False, far <= (2 if other == letters else 1))):
                            if (other == letters or not held) and mine.any():
                                yield some[mine].assign(letters=other, box=box, held=held)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` of the words of all texts that have at least 7 letters and occur twice or more.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, A to Z in lower case.
    One in 31, chosen by a checksum of document and word, loses a letter first, so
    that every corpus has slips to find. A null text has no words.
    """
    counted = map_batches(with_text(docs, text), _count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every row of ``words`` (distinct ``word``, and ``n``).

    ``n_near`` counts the words at one edit. The most frequent of these (the first in
    the order of code points among equals) is the word's ``form`` if it is at least ten
    times as frequent. ``root`` is where following forms ends: the word itself if it has
    none.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling")
    words = write_table(words.select("word", "n").where(F.length("word") > 0), f"{folder}/words")
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    one_in = max(1, sum(sizes.values()) // SAMPLE_WORDS)
    sample = words.where(F.lit(max(sizes.values(), default=0) > BOX_WORDS) & (F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0))
    boxes = _Boxes(sizes, sample.select("word").toPandas())
    dealt = words.mapInPandas(boxes.deal, "word string, n long, letters int, box int, held boolean")
    near = dealt.groupBy("letters", "box").applyInPandas(_search_box, "word string, n_near long, near_n long, near string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    frequent = -F.col("best.rarity") >= FORM_FACTOR * F.col("n")
    linked = write_table(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rarity")).alias("form_n"),
        ),
        f"{folder}/linked",
    )
    # Each step of a chain is ten times as frequent as the last, and each round doubles the steps taken.
    roots, i = write_table(linked.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots"), 0
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        i += 1
        roots = write_table(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{i}")
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_words(read_corpus(spark, data_dir)))
