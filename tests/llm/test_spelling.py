"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from rankfold.llm import spelling
from rankfold.llm.spelling import count_words, group_variants, spelling_variants


def plain_counts(docs):
    counts: Counter[str] = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{doc}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def plain_variants(counts):
    alphabet = sorted({c for w in counts for c in w})
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, alphabet) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 10 * n else None
        rows[word] = (n, len(near))
    out = []
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, counts.get(forms[word])))
    return sorted(out)


def made_up_words():
    """Clusters of variants with counts that form chains, anagrams, accented letters and one very long word."""
    chance = random.Random(4)
    counts = {}
    for _ in range(60):
        word = "".join(chance.choice("abcdeéÿ") for _ in range(chance.randrange(7, 11)))
        n = 200_000
        for _ in range(12):
            counts.setdefault(word, n)
            word, n = chance.choice(sorted(edits(word, "abcdeéÿ"))), max(2, n // chance.choice([1, 3, 12]))
    counts |= {w: n for w, n in (("listens", 5), ("silents", 5), ("x" * 3000, 90), ("x" * 2999, 9), ("x" * 2998 + "y", 3))}
    return {w: n for w, n in counts.items() if len(w) >= 7}


@pytest.mark.parametrize("box_words", [50_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, box_words):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    counts = made_up_words()
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    key = [tuple(r) for r in got.collect()]
    assert sorted(key, key=repr) == sorted(plain_variants(counts), key=repr)
    assert any(r[1] is not None and r[1] != r[2] for r in key)


def test_words_are_counted_in_whole_texts(spark, sf_small):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    docs += [(-1, None), (-2, ""), (-3, "Straße STRASSEN straßen Überfluß überFLUSS"), (-4, "ÀÉÎÕÜÝþÿ×÷ " * 3), (-5, "q" * 70_000 + " " + "q" * 70_000)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int")
    assert {r["word"]: r["n"] for r in count_words(df).collect()} == plain_counts(docs)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_registered_columns(spark, sf_small):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = [tuple(r) for r in spelling_variants(spark, sf_small).collect()]
    assert sorted(got, key=repr) == sorted(plain_variants(plain_counts(docs)), key=repr)
