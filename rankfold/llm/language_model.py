"""Scores texts with a language model of up to three words, counted over a whole corpus.

The model is a trie of three levels in compact memory-mapped files (see
``elias_fano``): words, the words that follow them, and the words that follow
these pairs, all with their counts. Followers are stored relative to their context,
which keeps each level sorted and the followers of a context side by side. One
sorted run over all triples writes both levels of followers. Tasks map the files
they need; the model never passes through the driver.

A word seen ``n`` times after a context has probability ``(n - D) / n(context)`` plus
its share of what the context has left, which is ``D / n(context)`` for each distinct
follower. That rest goes to all words by their probability after the context's last
word alone, and there by their own frequency.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.elias_fano import SHARD, Level, Ranges, contexts_in_reach, open_shard, pack_shard, write_level
from rankfold.llm.files import create, qualified
from rankfold.llm.texts import LOWER, WORD_BYTES, flat_text, hash_pieces, map_batches, pieces, read_corpus, rows_of, with_text
from rankfold.session import new_work_dir, write_table

#: Key of the end of a text, which is also the context of its first word.
END = 1
#: Added to every word's count, one unseen word included.
PRIOR = 0.1
DISCOUNT = 0.75
#: Counts up to ``EXACT`` are stored as they are, larger ones in so many steps per doubling, all in 16 bits.
EXACT, STEPS = 1 << 15, 1024
#: Bytes of text that are scored together, and tokens whose triples are counted together.
SLICE, WINDOW = 2 << 20, 1 << 20
#: Bits for the count of a triple in one window.
COUNT_BITS = 21
#: Tokens whose followers one task sorts, once the corpus is too large for ``spark.sql.shuffle.partitions`` tasks.
PER_TASK = 64_000_000


def pack_counts(counts: np.ndarray) -> np.ndarray:
    """Counts of pairs and triples in 16 bits, at most 0.04% off."""
    steps = np.rint(STEPS * np.log2(np.maximum(counts, EXACT) / EXACT)).astype(np.int64)
    return np.minimum(np.minimum(counts, EXACT) + steps, 0xFFFF)


def unpack_counts(packed: np.ndarray) -> np.ndarray:
    packed = packed.astype(np.float64)
    return np.minimum(packed, EXACT) * np.exp2(np.maximum(packed - EXACT, 0) / STEPS)


@dataclass
class LanguageModel:
    """``words``: hash -> count; ``pairs``: word and follower -> packed count and number of followers; ``triples``: pair and follower -> packed count."""

    words: Level
    n_tokens: int
    n_words: int
    pairs: Level | None = None
    triples: Level | None = None

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their own counts."""
        return (counts + PRIOR) / (self.n_tokens + PRIOR * (self.n_words + 1))


def smooth(counts: np.ndarray, totals: np.ndarray, followers: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of words seen ``counts`` times after contexts that were seen ``totals`` times with so many distinct followers.

    ``shorter`` is that after a shorter context, and all there is where ``totals`` is 0.
    """
    return np.where(totals > 0, (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * followers * shorter) / np.maximum(totals, 1), shorter)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a text column, each text closed by ``END``, and the position of these ends."""
    data, bounds = flat_text(column)
    starts, ends = pieces(data, bounds, WORD_BYTES)
    counts = np.bincount(rows_of(starts, bounds), minlength=len(column))
    last = np.cumsum(counts + 1) - 1
    tokens = np.full(int(last[-1]) + 1, END, dtype=np.int64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[last] = False
    tokens[inside] = (hash_pieces(LOWER[data], starts, ends) >> np.uint64(1)).astype(np.int64)
    return tokens, last


def slices(column: pa.Array) -> Iterator[slice]:
    """Rows of a text column in slices of about ``SLICE`` bytes; a longer text is a slice of its own or ends one."""
    _, bounds = flat_text(column)
    starts = np.flatnonzero(np.diff(bounds[:-1] // SLICE, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs: ``key, value``."""

    def convert(batch: pa.RecordBatch):
        for rows in slices(batch.column("text")):
            keys, counts = np.unique(tokens_of(batch.column("text")[rows])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "value"])

    return map_batches(with_text(docs), convert, "key long, value long").groupBy("key").agg(F.sum("value").alias("value"))


def share_out(spark: SparkSession, words: Level, n_tokens: int, n_words: int) -> Ranges:
    """Ranges of pairs of words with about equally many tokens. Only the first pair of each range is held by the driver.

    A frequent word has several ranges, cut by its followers.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_tokens // PER_TASK)
    size = -(-n_tokens // parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                counts = open_shard(name, words.value_type).values
                total = np.cumsum(counts)
                marks = np.arange(size, total[-1], size)
                at = np.searchsorted(total, marks, "right")
                share = 1 - (total[at] - marks) / counts[at]
                yield pa.RecordBatch.from_arrays([pa.array(start + at), pa.array((share * n_words).astype(np.int64))], names=["first", "second"])

    files = spark.createDataFrame(list(zip(words.names, words.starts.tolist())), "name string, start long")
    cuts = [(0, 0), *map(tuple, files.mapInArrow(cut, "first long, second long").orderBy("first", "second").collect())]
    return Ranges(*zip(*cuts), n_words)


def find_triples(docs: DataFrame, words: Level, ranges: Ranges) -> DataFrame:
    """Triples of neighbouring words, all being known, with their counts: ``part, pair, third``.

    ``part`` is one of ``ranges``, and ``pair`` holds the ranks of two words relative to it. ``third`` is one more
    than the rank of the next word, or 0 behind a text's last pair, and has the count in its last ``COUNT_BITS``.
    A text's first pair begins with an end.
    """

    def convert(batch: pa.RecordBatch):
        tokens = np.concatenate(([END], tokens_of(batch.column("text"))[0], [END]))
        for at in range(0, len(tokens) - 2, WINDOW):
            window = tokens[at : at + WINDOW + 2]
            distinct, place = np.unique(window, return_inverse=True)
            size = len(distinct)
            third = np.where(window[1:-1] == END, 0, place[2:] + 1)
            keys, counts = np.unique((place[:-2] * size + place[1:-1]) * (size + 1) + third, return_counts=True)
            pair, third = np.divmod(keys, size + 1)
            ranks, _ = words.find(distinct)
            first, second = (ranks[x] for x in np.divmod(pair, size))
            part = ranges.find(first, second)
            pair = (first - ranges.starts[part]) * ranges.width + second
            third = np.concatenate(([0], ranks + 1))[third] << COUNT_BITS | counts
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(pair), pa.array(third)], names=["part", "pair", "third"])

    return map_batches(with_text(docs), convert, "part int, pair long, third long")


class RunningSums:
    """Adds up rows with equal keys that follow each other, over any number of groups of rows. The last row stays open."""

    def __init__(self, n_keys: int) -> None:
        self.n_keys, self.open = n_keys, None

    def add(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Finished rows, once ``columns`` follow those before; the first ``n_keys`` columns are keys, the others are added up."""
        if self.open:
            columns = [np.concatenate(c) for c in zip(self.open, columns)]
        changed = np.any([c[1:] != c[:-1] for c in columns[: self.n_keys]], axis=0)
        first = np.concatenate(([0], np.flatnonzero(changed) + 1))
        columns = [c[first] if i < self.n_keys else np.add.reduceat(c, first) for i, c in enumerate(columns)]
        self.open = [c[-1:] for c in columns]
        return [c[:-1] for c in columns]


class LevelFiles:
    """Writes ascending keys of one level to files of ``SHARD`` keys; ``rows`` describes them."""

    def __init__(self, level: int, folder: str, value_type: str, width: int) -> None:
        self.level, self.folder, self.value_type, self.width = level, folder, value_type, width
        self.parts, self.held, self.rows = [], 0, []

    def add(self, contexts: np.ndarray, followers: np.ndarray, values: np.ndarray) -> None:
        self.parts.append((contexts, followers, values.astype(self.value_type)))
        self.held += len(contexts)
        if self.held >= SHARD:
            self.flush()

    def flush(self) -> None:
        if not self.held:
            return
        contexts, followers, values = (np.concatenate(x) for x in zip(*self.parts))
        self.parts, self.held = [], 0
        far = np.flatnonzero(np.diff((contexts - contexts[0]) // contexts_in_reach(self.width))) + 1
        for a, b in zip([0, *far], [*far, len(contexts)]):
            name, file = create(self.folder, ".level")
            with file:
                file.write(pack_shard((contexts[a:b] - contexts[a]) * self.width + followers[a:b], values[a:b]))
            self.rows.append((self.level, name, int(contexts[a]), int(followers[a]), int(b - a)))


FILES_SCHEMA = "task string, level long, name string, context long, follower long, n long"


def write_followers(triples: DataFrame, folder: str, ranges: Ranges) -> tuple[Level, Level]:
    """Levels of pairs and of triples from ``find_triples``. Only the list of their files is held by the driver."""
    target, n_words = qualified(triples.sparkSession, folder), ranges.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_triple, by_pair, start, n_pairs, last = RunningSums(2), RunningSums(1), 0, 0, -1
        pair_files, triple_files = LevelFiles(2, target, "<u4", n_words), LevelFiles(3, target, "<u2", n_words)

        def take(pair: np.ndarray, third: np.ndarray, n: np.ndarray) -> None:
            nonlocal n_pairs, last
            if len(pair):
                places = n_pairs - 1 + np.cumsum(np.diff(pair, prepend=last) != 0)
                n_pairs, last = int(places[-1]) + 1, pair[-1]
                inside = third > 0
                triple_files.add(places[inside], third[inside] - 1, pack_counts(n[inside]))
                close(by_pair.add([pair, n, inside.astype(np.int64)]))

        def close(pairs: list[np.ndarray]) -> None:
            pair, n, followers = pairs
            first, second = np.divmod(pair, n_words)
            pair_files.add(start + first, second, pack_counts(n) | pack_counts(followers) << 16)

        for part, pair, third in grouped(batches, WINDOW):
            start = ranges.starts[part[0]]
            take(*by_triple.add([pair, third >> COUNT_BITS, third & (1 << COUNT_BITS) - 1]))
        if by_triple.open:
            take(*by_triple.open)
            close(by_pair.open)
        pair_files.flush()
        triple_files.flush()
        task = uuid.uuid4().hex
        rows = [(task, *row) for row in pair_files.rows + triple_files.rows]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["task", "level", "name", "context", "follower", "n"])

    ordered = triples.repartitionById(len(ranges.cuts), F.col("part")).sortWithinPartitions("pair", "third")
    files = write_table(ordered.mapInArrow(run, FILES_SCHEMA), f"{folder}/files").orderBy("level", "context", "follower").collect()
    pairs = [r for r in files if r["level"] == 2]
    before, n_pairs = {}, 0
    for r in pairs:
        before.setdefault(r["task"], n_pairs)
        n_pairs += r["n"]
    # Each task numbered its pairs from 0.
    triples = sorted((before[r["task"]] + r["context"], r["follower"], r["name"], r["n"]) for r in files if r["level"] == 3)
    return (
        Level([(r["name"], r["context"], r["follower"], r["n"]) for r in pairs], "<u4", n_words),
        Level([(name, context, follower, n) for context, follower, name, n in triples], "<u2", n_words),
    )


def grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[np.ndarray]]:
    """Columns of ``batches`` in groups of at least ``size`` rows, but for the last."""
    parts, held = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append([c.to_numpy() for c in batch.columns])
            held += batch.num_rows
        if held >= size:
            yield [np.concatenate(c) for c in zip(*parts)]
            parts, held = [], 0
    if parts:
        yield [np.concatenate(c) for c in zip(*parts)]


def learn_language(docs: DataFrame) -> LanguageModel:
    """Model of all ``docs`` (``doc_id, text``). Null and empty texts are just an end; without texts, all words are unseen."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language")
    counted = write_table(count_words(docs), f"{folder}/words")
    total = counted.agg(F.coalesce(F.sum("value"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    model = LanguageModel(write_level(counted, f"{folder}/level1", "<i8"), total["n"], total["v"])
    if total["n"]:
        ranges = share_out(spark, model.words, model.n_tokens, model.n_words)
        triples = find_triples(docs, model.words, ranges)
        model.pairs, model.triples = write_followers(triples, f"{folder}/followers", ranges)
    return model


def token_chances(tokens: np.ndarray, last: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its count, and its probability by itself and after the words before it. ``last`` are the ends of texts."""
    distinct, place = np.unique(tokens, return_inverse=True)
    ranks, counts = model.words.find(distinct)
    single = model.single(counts)
    if model.pairs is None:
        return counts[place], single[place], single[place]
    followers = np.where(ranks >= 0, model.pairs.smaller(ranks + 1) - model.pairs.smaller(ranks), 0)

    pairs, pair_place = np.unique(np.concatenate((place[-1:], place[:-1])) * len(distinct) + place, return_inverse=True)
    first, second = np.divmod(pairs, len(distinct))
    pair_ranks, packed = np.full(len(pairs), -1, dtype=np.int64), np.zeros(len(pairs), dtype="<u4")
    known = np.flatnonzero((ranks[first] >= 0) & (ranks[second] >= 0))
    pair_ranks[known], packed[known] = model.pairs.find(ranks[first[known]], ranks[second[known]])
    pair_counts, pair_followers = unpack_counts(packed & 0xFFFF), unpack_counts(packed >> 16)
    chance = smooth(pair_counts, counts[first], followers[first], single[second])[pair_place]

    # The first token of a text has only an end before it, and keeps its probability after that.
    later = np.ones(len(tokens), dtype=bool)
    later[0] = later[last[:-1] + 1] = False
    later = np.flatnonzero(later)
    contexts = pair_ranks[pair_place[later - 1]]
    # In order of contexts, so that neighbouring lookups read neighbouring keys.
    later = later[np.argsort(contexts)[np.count_nonzero(contexts < 0) :]]
    context = pair_place[later - 1]
    word = ranks[place[later]]
    seen, triple_counts = np.flatnonzero(word >= 0), np.zeros(len(later))
    triple_counts[seen] = unpack_counts(model.triples.find(pair_ranks[context[seen]], word[seen])[1])
    chance[later] = smooth(triple_counts, pair_counts[context], pair_followers[context], chance[later])
    return counts[place], single[place], chance


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` per text.

    Tokens are the lower-case words and the text's end, known ones occur in the
    corpus learnt from. Scores are log10 probabilities: ``base_score`` by single
    words, ``score`` by the model. Null texts count as empty.
    """

    def convert(batch: pa.RecordBatch):
        for rows in slices(batch.column("text")):
            tokens, last = tokens_of(batch.column("text")[rows])
            counts, single, chance = token_chances(tokens, last, model)
            first = np.concatenate(([0], last[:-1] + 1))
            sums = [np.add.reduceat(x, first) for x in ((counts > 0).astype(np.int64), np.log10(single), np.log10(chance))]
            columns = [batch.column("doc_id")[rows], pa.array(last - first + 1), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return map_batches(with_text(docs), convert, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model of nine tenths of them."""
    docs = read_corpus(spark, data_dir)
    model = learn_language(docs.where(~_held_out()))
    return score_texts(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
