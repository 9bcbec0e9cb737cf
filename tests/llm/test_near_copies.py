"""Near-copy groups against a comparison of all pairs of small texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rankfold.llm import near_copies


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()


def plain_groups(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    ids, component = sorted(sets), {i: i for i in sets}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in ids):
            break
    return sorted((i, len(sets[i]), component[i], component[i] == i) for i in ids)


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        text = list(rng.choice(words, rng.integers(5, 120)))
        for _ in range(10):
            copy = list(text)
            for _ in range(rng.integers(0, 6)):
                copy[rng.integers(0, len(copy))] = str(rng.choice(words)).upper()
            rows.append((len(rows) * 3 + base, " ".join(copy)))
    passage = " ".join(rng.choice(words, 40))  # stands in many otherwise different texts
    rows += [(1000 + i, passage + " " + " ".join(rng.choice(words, int(rng.integers(1, 30))))) for i in range(40)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "a b"), (2004, "A\tB"), (2005, "x" * 20000), (2006, "a b c")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = near_copies.group_near_copies(docs, size)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows, size)
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_texts_alike_in_four_words_only_are_both_kept(spark):
    words = [f"w{i}" for i in range(43)]
    changed = [*words[:20], "other", *words[21:]]  # 36 of 44 shingles of four words are shared, 34 of 44 of five
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_copies.drop_near_copies(docs).count() == 2
    assert near_copies.drop_near_copies(docs, shingle=4).count() == 1


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e")], "doc_id long, text string")
    assert {tuple(r) for r in near_copies.group_near_copies(docs, 4).collect()} == {(1, 2, 1, True), (2, 2, 1, False)}
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 99)], "a long, b long")
    got = {r["doc_id"]: r["component"] for r in near_copies.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 99, 101: 99}
