"""Items rated together against a brute-force count, with lists, tiles and tasks of every size."""

from __future__ import annotations

import random

import pytest

from rankfold.operators import overlap


def brute_force(rows, k):
    raters: dict[int, set[int]] = {}
    for user, item in rows:
        raters.setdefault(item, set()).add(user)
    out = []
    for a, of_a in raters.items():
        common = [(b, len(of_a & of_b), len(of_a | of_b)) for b, of_b in raters.items() if a != b and of_a & of_b]
        best = sorted(common, key=lambda c: (-c[1] / c[2], c[0]))[:k]
        out += [(a, rank, b, n, n / union) for rank, (b, n, union) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_items,lists_per_task", [(2048, 500_000), (7, 500_000), (7, 3), (1, 500_000)])
def test_equals_brute_force(spark, monkeypatch, block_items, lists_per_task):
    """One user rated everything, one item was rated by everyone, and two items share all raters (ties)."""
    monkeypatch.setattr(overlap, "LISTS_PER_TASK", lists_per_task)
    chance = random.Random(5)
    rows = [(u, 100 + chance.randrange(30) * chance.randrange(1, 3)) for u in range(60) for _ in range(4)]
    rows += [(0, 100 + i) for i in range(60)] + [(u, 7) for u in range(60)] + [(u, i) for u in (3, 4) for i in (8, 9)]
    rows += [(900, 1)] + rows[:20]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    got = sorted(tuple(r) for r in overlap.items_rated_together(ratings, 5, block_items).collect())
    assert got == brute_force(rows, 5)


def test_no_ratings_give_no_neighbours(spark):
    assert overlap.items_rated_together(spark.createDataFrame([], "user_id bigint, item_id bigint")).count() == 0
