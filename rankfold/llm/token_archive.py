"""Token ids in compressed files, by adaptive context mixing and range coding.

Each token is predicted three times: the last follower of the two tokens before
it (order 2), the last follower of the one before it (order 1), and how often
each id occurred so far (order 0). How far each prediction is trusted is learnt
from how often it was right at the same level of confidence. The mixed
probabilities drive a range coder.

A block of about two million tokens is cut into lanes that are coded side by side,
one NumPy operation for all of them, with one model that learns from all. Blocks
know nothing of each other and carry a checksum, so each can be read alone.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfold.llm.files import create, deal_out, open_input, qualified
from rankfold.llm.texts import map_batches, read_corpus, with_text
from rankfold.session import new_work_dir, write_table

#: Tokens of one lane at most, and tokens after which a block ends with the current text.
LANE, BLOCK = 512, 2_000_000
#: Bits of the shares that the order-0 ids and the three predictions get.
ID_BITS, CHOICE_BITS = 18, 12
#: Bits of the table that remembers followers of two tokens.
PAIR_BITS = 18
#: Bits for how often in a row a remembered follower was right, up to the most they can hold.
TRUST_BITS = 3
MOST_TRUST = (1 << TRUST_BITS) - 1
#: Trust after a follower was right, by trust before; the last entry is for followers that were wrong.
NEXT_TRUST = np.array([*range(1, MOST_TRUST + 1), MOST_TRUST, 0], dtype=np.int32)
HEADER = "<4sIIIIII"
MARK = b"TOK2"
LOW_16, LOW_32, HIGH_16 = np.uint64(16), np.uint64((1 << 32) - 1), np.uint64(1 << 48)


class Coder:
    """Range coders of all lanes of a block: 64-bit states, 16-bit words of output or input."""

    def __init__(self, lanes: int, words: np.ndarray | None = None, firsts: np.ndarray | None = None) -> None:
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.range = np.full(lanes, (1 << 64) - 1, dtype=np.uint64)
        self.reading = words is not None
        if self.reading:
            self.words, self.at = words, firsts.copy()
            self.code = np.zeros(lanes, dtype=np.uint64)
            for _ in range(4):
                self.code = self.code << LOW_16 | self._next(np.arange(lanes))
        else:
            # Lanes advance at about the same pace, so words of the same position lie together.
            self.words, self.at = np.zeros((3 * LANE + 8, lanes), dtype=np.uint16), np.zeros(lanes, dtype=np.int64)

    def _next(self, lanes: np.ndarray) -> np.ndarray:
        words = self.words[self.at[lanes]].astype(np.uint64)
        self.at[lanes] += 1
        return words

    def target(self, lanes: slice | np.ndarray, bits: int) -> np.ndarray:
        """Where, in 0 to 2**bits, the coded value lies."""
        place = (self.code[lanes] - self.low[lanes]) // (self.range[lanes] >> np.uint64(bits))
        return np.minimum(place, np.uint64((1 << bits) - 1)).astype(np.int64)

    def narrow(self, lanes: slice | np.ndarray, first: np.ndarray, share: np.ndarray, bits: int) -> None:
        """Code the interval of ``share`` from ``first`` on, of 2**bits.

        Ranges exceed 2**32 after ``settle``, which leaves room for 31 bits before it must be called again.
        """
        unit = self.range[lanes] >> np.uint64(bits)
        self.low[lanes] += first * unit
        self.range[lanes] = share * unit

    def settle(self, active: int) -> None:
        """Write or read the words that the first ``active`` lanes have settled, until all their ranges exceed 2**32."""
        lanes, low, width = None, self.low[:active], self.range[:active]
        while True:
            settled = (low ^ (low + width)) < HIGH_16
            due = np.flatnonzero(settled | (width <= LOW_32))
            if not len(due):
                return
            lanes = due if lanes is None else lanes[due]
            low, width = low[due], np.where(settled[due], width[due], (~low[due] + np.uint64(1)) & LOW_32)
            if self.reading:
                self.code[lanes] = self.code[lanes] << LOW_16 | self._next(lanes)
            else:
                self.words[self.at[lanes], lanes] = low >> np.uint64(48)
                self.at[lanes] += 1
            low, width = low << LOW_16, width << LOW_16
            self.low[lanes], self.range[lanes] = low, width

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Words of all lanes, one lane after the other, and their number per lane."""
        # Whatever follows these 48 bits, the value stays inside a range of more than 2**32.
        last = self.low + np.uint64((1 << 16) - 1)
        lanes = np.arange(len(last))
        for shift in (48, 32, 16):
            self.words[self.at, lanes] = (last >> np.uint64(shift)).astype(np.uint16)
            self.at += 1
        return self.words.T[np.arange(len(self.words)) < self.at[:, None]], self.at


class Model:
    """What a block has taught so far. Ids lie under ``size``."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size, dtype=np.int64)
        # Followers, with their trust in the lowest bits. Small numbers keep the tables in the processor's cache.
        self.after_one = np.zeros(size, dtype=np.int32)
        self.after_two = np.zeros(1 << PAIR_BITS, dtype=np.int32)
        self.right = np.ones((1 << 2 * TRUST_BITS, 3))
        self.refresh(np.zeros(0, dtype=np.int64))

    def refresh(self, ids: np.ndarray) -> None:
        """Learn shares of ids from ``ids`` too, and shares of the predictions from how they fared."""
        self.counts += np.bincount(ids, minlength=self.size)
        total = 1 << ID_BITS
        self.share = 1 + self.counts * (total - self.size) // max(1, int(self.counts.sum()))
        self.share[self.share.argmax()] += total - self.share.sum()
        self.width = self.share.astype(np.uint64)
        self.first = np.cumsum(self.width) - self.width
        self.symbols = np.repeat(np.arange(self.size, dtype=np.int32), self.share)
        total = 1 << CHOICE_BITS
        mix = 1 + (self.right / self.right.sum(axis=1, keepdims=True) * (total - 3)).astype(np.int64)
        mix[:, 0] += total - mix.sum(axis=1)
        self.bounds = mix[:, 0].copy(), mix[:, 0] + mix[:, 1]
        self.mix = mix.astype(np.uint64).ravel()
        self.mix_first = (np.cumsum(mix, axis=1) - mix).astype(np.uint64).ravel()

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each pair in its table, and what is remembered after two tokens and after one."""
        pair = ((before * 0x9E3779B1 + last * 0x85EBCA6B) >> 7) & ((1 << PAIR_BITS) - 1)
        return pair, self.after_two.take(pair), self.after_one.take(last)

    def learn(self, last: np.ndarray, pair: np.ndarray, two: np.ndarray, one: np.ndarray, outcome: np.ndarray, ids: np.ndarray) -> None:
        self.right += np.bincount(outcome, minlength=self.right.size).reshape(self.right.shape)
        fresh = ids.astype(np.int32) << TRUST_BITS
        for table, place, held in ((self.after_two, pair, two), (self.after_one, last, one)):
            # Differences below zero are large as unsigned numbers.
            trust = np.minimum((held - fresh).view(np.uint32), MOST_TRUST + 1)
            table[place] = fresh + NEXT_TRUST.take(trust)


def _code(n: int, size: int, coder: Coder, grid: np.ndarray) -> None:
    """Code the ``n`` ids of ``grid``, one column per lane, or fill them in when the coder reads."""
    model = Model(size)
    lane, lanes = grid.shape
    before = last = np.zeros(lanes, dtype=np.int64)
    shown = 0
    for step in range(lane):
        active = lanes if (lanes - 1) * lane + step < n else lanes - 1
        if not active:
            return
        if step in (1, 2, 4, 8, 16, 32) or step and step % 64 == 0:
            model.refresh(grid[shown:step, :active].ravel())
            shown = step
        before, last = before[:active], last[:active]
        pair, after_two, after_one = model.predict(before, last)
        two, one = after_two >> TRUST_BITS, after_one >> TRUST_BITS
        trust = (after_two & MOST_TRUST) << TRUST_BITS | after_one & MOST_TRUST
        every = slice(0, active)
        if coder.reading:
            target = coder.target(every, CHOICE_BITS)
            choice = (target >= model.bounds[0].take(trust)).astype(np.int64) + (target >= model.bounds[1].take(trust))
            now = np.where(choice == 2, two, one).astype(np.int64)
        else:
            now = grid[step, :active]
            foreseen = now == two
            choice = foreseen * 2 + (~foreseen & (now == one))
        outcome = trust * 3 + choice
        coder.narrow(every, model.mix_first.take(outcome), model.mix.take(outcome), CHOICE_BITS)
        rest = np.flatnonzero(choice == 0)
        if coder.reading:
            now[rest] = model.symbols[coder.target(rest, ID_BITS)]
            grid[step, :active] = now
        unforeseen = now[rest]
        coder.narrow(rest, model.first.take(unforeseen), model.width.take(unforeseen), ID_BITS)
        coder.settle(active)
        model.learn(last, pair, after_two, after_one, outcome, now)
        before, last = last, now


def _lane(n: int) -> int:
    return int(np.clip(n // 1024, 16, LANE))


def pack_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, size: int) -> bytes:
    """One block: header, ids and lengths of its texts, words per lane, coded tokens. ``size`` is the vocabulary's."""
    n, lane = len(ids), _lane(len(ids))
    lanes = -(-n // lane)
    coder = Coder(lanes)
    padded = np.zeros(lanes * lane, dtype=np.int64)
    padded[:n] = ids
    _code(n, size, coder, np.ascontiguousarray(padded.reshape(lanes, lane).T))
    words, counts = coder.finish()
    index = zlib.compress(doc_ids.astype("<i8").tobytes() + lengths.astype("<u4").tobytes() + counts.astype("<u2").tobytes())
    body = index + words.astype("<u2").tobytes()
    return struct.pack(HEADER, MARK, len(doc_ids), n, size, len(index), len(body), zlib.crc32(body)) + body


def unpack_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text ids, their numbers of tokens, and all tokens of a block."""
    mark, docs, n, size, index_size, body_size, checksum = struct.unpack_from(HEADER, data)
    body = data[struct.calcsize(HEADER) :][:body_size]
    if mark != MARK or zlib.crc32(body) != checksum:
        raise ValueError("the block is damaged")
    index = zlib.decompress(body[:index_size])
    doc_ids = np.frombuffer(index, dtype="<i8", count=docs)
    lengths = np.frombuffer(index, dtype="<u4", count=docs, offset=8 * docs)
    counts = np.frombuffer(index, dtype="<u2", offset=12 * docs).astype(np.int64)
    words = np.zeros((body_size - index_size) // 2 + 8, dtype=np.uint16)
    words[:-8] = np.frombuffer(body, dtype="<u2", offset=index_size)
    lane = _lane(n)
    grid = np.zeros((lane, len(counts)), dtype=np.int64)
    _code(n, size, Coder(len(counts), words, np.cumsum(counts) - counts), grid)
    return doc_ids, lengths, grid.T.ravel()[:n]


class WordTokenizer(dict):
    """Tokenizer of the ``tokenizers`` library that encodes each word once: maps words to the bytes of their ids.

    It suits vocabularies that ignore case, drop white space, and join neither
    what white space separates nor a letter with the punctuation after it. The
    cache is begun anew after ``cache_size`` words.
    """

    #: Letters in a row, which the library's normaliser and word splitter leave as they are, and what may follow them.
    LETTERS = re.compile("[a-zß-öø-ÿ]+")
    PUNCTUATION = b".,;:!?#*$%&|<>"

    def __init__(self, definition: str, cache_size: int = 900_000) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.cache_size = cache_size
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the model spells letters outside ASCII.
        self.spelling = {code: split(chr(code))[0][0] for code in range(0xDF, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(self.PUNCTUATION)
        # For bytes, isalpha looks for ASCII letters.
        text = stem.decode()
        if not stem.isalpha():
            text = text.translate(self.spelling) if self.LETTERS.fullmatch(text) else None
        if text is None:
            found = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        elif len(stem) < len(word):
            found = self[stem] + self[word[len(stem) :]]
        else:
            found = array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
        self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text``, without special tokens."""
        if len(self) > self.cache_size:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode().lower().split())), dtype="<u4")


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """Tokenizer of a definition in JSON. A Python worker keeps the last one, with its cache, from task to task."""
    return WordTokenizer(definition)


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer's definition to the executors; by default ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def write_tokens(docs: DataFrame, tokenizer: Broadcast, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``), put ``end_id`` after each text, and write all ids in order of ``doc_id``.

    Returns the blocks: ``name, position, size, start``, where ``start`` is the
    number of tokens in all blocks before. Null and empty texts are just the end
    id. Repeated rows are written as often as they occur.
    """
    target = qualified(docs.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer.value)
        end = np.array([end_id], dtype="<u4")
        size = max(encoder.size, end_id + 1)
        name, file = create(target, ".tokens")
        blocks, ids, texts, held = [], [], [], 0

        def flush() -> None:
            data = pack_block(np.array(ids), np.array([len(t) for t in texts]), np.concatenate(texts), size)
            blocks.append({"name": name, "position": file.tell(), "size": len(data), "first": ids[0], "n_tokens": held})
            file.write(data)

        with file:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids.append(doc_id)
                    texts.append(np.concatenate((encoder.encode(text), end)))
                    held += len(texts[-1])
                    if held >= BLOCK:
                        flush()
                        ids, texts, held = [], [], 0
            if ids:
                flush()
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)

    ordered = with_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = write_table(ordered.mapInArrow(run, "name string, position long, size long, first long, n_tokens long"), f"{folder}/blocks")
    files = blocks.groupBy("name").agg(F.min("first").alias("first"), F.sum("n_tokens").alias("n_file"))
    before = F.sum("n_file").over(Window.orderBy("first")) - F.col("n_file")
    inside = F.sum("n_tokens").over(Window.partitionBy("name").orderBy("position")) - F.col("n_tokens")
    return blocks.join(files.select("name", before.alias("before")), "name").select(
        "name", "position", "size", (F.col("before") + inside).alias("start")
    )


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Texts of ``blocks``: ``doc_id, start, ids``, the ids as little-endian unsigned 32-bit integers in one binary value."""

    def convert(batch: pa.RecordBatch):
        for name, position, size, start in zip(*(batch.column(c).to_pylist() for c in ("name", "position", "size", "start"))):
            with open_input(name) as file:
                file.seek(position)
                doc_ids, lengths, ids = unpack_block(file.read(size))
            ends = np.cumsum(lengths, dtype=np.int64)
            starts = ends - lengths
            ids = ids.astype("<u4")
            texts = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + starts), texts], names=["doc_id", "start", "ids"])

    return map_batches(deal_out(blocks, "name", "position"), convert, "doc_id long, start long, ids binary")


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents, read them back, and return each document's place, size and checksum."""
    blocks = write_tokens(read_corpus(spark, data_dir), share_tokenizer(spark), 2, new_work_dir(spark, "tokens"))
    return read_tokens(blocks).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
