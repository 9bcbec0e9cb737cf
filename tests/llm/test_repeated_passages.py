"""Repeated passages against a brute-force search of every string of 50 bytes."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rankfold.llm import repeated_passages
from rankfold.llm.lookup import Lookup, write_lookup
from rankfold.llm.repeated_passages import cut_repeats, documents_without_repeats


def brute_force(docs):
    """``doc_id -> (n_bytes, removed spans, kept bytes)``; rows with one id are told apart by their text."""
    first: dict[bytes, int] = {}
    encoded = [(d, (t or "").encode()) for d, t in docs]
    for d, t in encoded:
        for p in range(len(t) - 49):
            s = t[p : p + 50]
            first[s] = min(d, first.get(s, d))
    out = []
    for d, t in encoded:
        gone = [False] * len(t)
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < d:
                gone[p : p + 50] = [True] * 50
        starts = [p for p in range(len(t)) if gone[p] and (p == 0 or not gone[p - 1])]
        ends = [p + 1 for p in range(len(t)) if gone[p] and (p + 1 == len(t) or not gone[p + 1])]
        out.append((d, len(t), starts, ends, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def made_up_docs():
    """Texts that share passages of all lengths around 50 bytes, whole texts, runs of one letter and zero bytes."""
    chance = random.Random(3)
    words = ["".join(chance.choice("abcdefghij") for _ in range(chance.randrange(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(chance.choice(words) for _ in range(n))

    passages = [prose(30)[:n] for n in (30, 48, 49, 50, 51, 52, 60, 83, 84, 85, 120)]
    docs = [(d, prose(chance.randrange(1, 60)) + chance.choice(passages) + prose(5) + chance.choice(passages)) for d in range(120)]
    docs += [(d + 500, t) for d, t in docs[:20]] + [(700 + i, p) for i, p in enumerate(passages)]
    docs += [(800, "a" * 200), (801, "b" + "a" * 70), (802, "\0" * 60 + "x"), (803, "\0" * 55), (804, "é" * 40), (805, "xé" + "é" * 30)]
    docs += [(900, None), (901, ""), (902, "short"), (903, passages[-1]), (903, passages[-1]), (-5, passages[-2])]
    return docs


@pytest.mark.parametrize("per_task,rows", [(250_000, 10_000), (250_000, 7), (5, 50)])
def test_equals_brute_force(spark, monkeypatch, per_task, rows):
    """Also with many small suffix arrays to merge, and with the strings of common anchors split over tasks."""
    monkeypatch.setattr(repeated_passages, "CONTEXTS_PER_TASK", per_task)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    try:
        docs = spark.createDataFrame([(d, t, "x") for d, t in made_up_docs()], "doc_id long, text string, kept string").repartition(3)
        got = [(r["doc_id"], r["n_bytes"], r["starts"], r["ends"], bytes(r["kept"])) for r in cut_repeats(docs).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(got, key=repr) == brute_force(made_up_docs())


def test_long_text_is_searched_to_its_end(spark):
    chance = random.Random(1)
    long = "".join(chance.choice("abcdefgh ") for _ in range(300_000))
    docs = spark.createDataFrame([(1, long), (2, "new " + long[-80:] + " end"), (3, long[131_000:131_200])], "doc_id long, text string")
    got = {r["doc_id"]: (r["starts"], r["ends"]) for r in cut_repeats(docs).collect()}
    assert got == {1: ([], []), 2: ([4], [84]), 3: ([0], [200])}


def test_anchors_of_many_slices_are_looked_up_together():
    """Each lookup goes through nearly all files of keys, which grow with the corpus, so there must be few."""
    calls = []

    class Counting(Lookup):
        def find(self, keys):
            calls.append(len(keys))
            return super().find(keys)

    chance = random.Random(2)
    text = "".join(chance.choices("abcdefgh ", k=20 * repeated_passages.SLICE))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    (row,) = repeated_passages._cover(Counting([], 1), Counting([], 2))(batch)
    assert row.column("kept")[0].as_py() == text.encode()
    assert len(calls) == 2 and calls[0] > 20_000


def test_lookup_finds_keys_in_all_files(spark, scratch_dir):
    keys = spark.range(0, 9000, 3, 4).selectExpr("id * 1000000007 as key", "-id as a", "id + 1 as b")
    table = write_lookup(keys, scratch_dir)
    wanted = np.array([8997, 1, 0, 0, 4500, 9000, -3]) * 1000000007
    places, values = table.find(wanted)
    assert sorted(zip(places.tolist(), *values.tolist())) == [(0, -8997, 8998), (2, 0, 1), (3, 0, 1), (4, -4500, 4501)]
    assert [len(x) for x in write_lookup(keys.limit(0), f"{scratch_dir}/none").find(wanted)] == [0, 2]


def test_no_documents(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registered_columns(spark, sf_small):
    rows = documents_without_repeats(spark, sf_small).collect()
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    wanted = {d: (n, n - len(kept), len(starts), hashlib.sha256(kept).hexdigest()) for d, n, starts, _, kept in brute_force(docs)}
    assert {r[0]: tuple(r)[1:] for r in rows} == wanted


def test_suffix_arrays_take_less_than_three_times_the_memory_of_their_strings():
    chance, family = np.random.default_rng(0), repeated_passages._SuffixArrays()
    tracemalloc.start()
    for doc in range(64):
        strings = chance.integers(1, 255, (2000, repeated_passages.LENGTH), dtype=np.uint8).view(f"S{repeated_passages.LENGTH}").ravel()
        family.add(strings, np.full(len(strings), doc))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * sum(strings.nbytes + docs.nbytes for strings, docs in family.levels)
