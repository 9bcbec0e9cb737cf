"""Removes passages of evaluation sets from texts, with a suffix automaton of the evaluation items.

The automaton accepts every run of words of every item. Reading a text word by
word, it knows at each position how many of the last words form such a run.
Runs of ten words or more (or a whole item, if that is shorter) are leaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import read_corpus, with_text

#: Words hold ASCII letters and digits and everything beyond ASCII; other ASCII characters separate them.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes(b if WORD.match(bytes([b])) else 0x20 for b in bytes(range(256)).lower())
WINDOW = 10
#: A text of which leaks make up more than this share of words is dropped, not cut.
MAX_COVERAGE = 0.5
#: Bytes of evaluation text that one automaton takes; a task builds one after another for more.
AUTOMATON_BYTES = 1024 * 1024


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ``text``; only A-Z change case."""
    return (text or "").encode().translate(TO_WORDS).split()


class SuffixAutomaton:
    """Generalised suffix automaton over the words of several items.

    States are numbers; ``step[s]`` maps a word to the next state, ``link[s]`` is
    the state of the longest suffix that occurs elsewhere too, and ``length[s]``
    that of the longest run of words in the state. ``own[s]`` is the size of the
    windows in the state (they all have one size, as a short item is the longest
    run of its state), or 0. ``leaks[s]`` has, for a text whose longest matching
    run is in state ``s``, the size of the longest window that ends it, and the
    items of all such windows.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, object, int]] = []
        for item, words in items:
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                if i + 1 >= window or i + 1 == len(words):
                    ends.append((last, item, min(window, len(words))))
        self.own = [0] * len(self.step)
        sources: dict[int, set] = {}
        for state, item, size in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.own[state] = size
            sources.setdefault(state, set()).add(item)
        self.leaks: list[tuple[int, frozenset]] = [(0, frozenset())] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            longest, found = self.leaks[self.link[state]]
            if state in sources:
                longest, found = self.own[state], found | sources[state]
            self.leaks[state] = (longest, found)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.step[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _add(self, step: dict[bytes, int], length: int, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the runs of ``known`` that extend those of ``last`` a state of their own."""
        short = self._add(dict(self.step[known]), self.length[last] + 1, self.link[known])
        self.link[known] = short
        while last != -1 and self.step[last].get(word) == known:
            self.step[last][word] = short
            last = self.link[last]
        return short

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Leaked spans of ``words`` (first word and the one after the last; merged) and the items they come from."""
        step, link, length, own, leaks = self.step, self.link, self.length, self.own, self.leaks
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = size = 0
        for i, word in enumerate(words, 1):
            following = step[state].get(word)
            if following is None:
                while state and following is None:
                    state = link[state]
                    following = step[state].get(word)
                size = length[state]
                if following is None:
                    continue
            state = following
            size += 1
            leak, items = leaks[state if size >= own[state] else link[state]]
            if leak:
                found |= items
                start = i - leak
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        return spans, found


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _share_items(items: DataFrame) -> list[Broadcast]:
    """The items (``item_id, text``) in parts of about ``AUTOMATON_BYTES``, sent to the executors part by part."""
    context, parts, part, size = items.sparkSession.sparkContext, [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row["text"])
        if words:
            part.append((row["item_id"], words))
            size += len(row["text"])
        if size >= AUTOMATON_BYTES:
            parts.append(context.broadcast(part))
            part, size = [], 0
    return [*parts, context.broadcast(part)] if part or not parts else parts


class LeakFinder:
    """Finds leaks of all parts in the texts of a batch. A single automaton is kept; of several, one exists at a time."""

    def __init__(self, parts: list[Broadcast]) -> None:
        self.parts = parts
        self.only = SuffixAutomaton(parts[0].value) if len(parts) == 1 else None

    def __call__(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Number of words, leaked spans and items of each text."""
        counts, spans, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
        for part in self.parts:
            automaton = self.only or SuffixAutomaton(part.value)
            for i, text in enumerate(texts):
                words = words_of(text)
                counts[i] = len(words)
                more, found = automaton.find(words)
                spans[i] = merge_spans(spans[i] + more)
                items[i] |= found
        return list(zip(counts, spans, items))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks per text of ``docs``: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any window of an item, and ``items`` lists
    the ids (as text, sorted, each once) of the items whose windows occur; items
    without id count for ``n_hit`` only. A window is ten consecutive words of an
    item, or a whole shorter item. Null and empty texts and items have no words.
    """
    parts = _share_items(items)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = LeakFinder(parts)
        for batch in batches:
            found = find(batch.column("text").to_pylist())
            columns = [
                batch.column("doc_id"),
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([sum(end - start for start, end in spans) for _, spans, _ in found], pa.int64()),
                pa.array([sorted(items - {None}) for _, _, items in found], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return with_text(docs).mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    raw = text.encode()
    places = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with leaked passages cut out of ``text``; texts that consist of them beyond ``max_coverage`` go.

    All other rows and all columns stay as they are, null and empty texts included.
    """
    parts = _share_items(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = LeakFinder(parts)
        for batch in batches:
            texts, keep = batch.column("text").to_pylist(), []
            for i, (n, spans, _) in enumerate(find(texts)):
                keep.append(sum(end - start for start, end in spans) <= max_coverage * n)
                if spans and keep[-1]:
                    texts[i] = cut_words(texts[i], spans)
            column = batch.schema.get_field_index("text")
            field = batch.schema.field(column)
            yield batch.set_column(column, field, pa.array(texts, field.type)).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in every document: words, leaked words, and number and digest of the items."""
    found = find_leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
