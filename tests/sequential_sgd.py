"""A plain one-cell-at-a-time gradient loop, the brute-force reference for the distributed trainer."""

from __future__ import annotations

import hashlib

import numpy as np


def uniform(tag: str, a: int, b: int, seed: int = 42) -> float:
    return int(hashlib.md5(f"{seed}:{tag}:{a}:{b}".encode()).hexdigest()[:8], 16) / 2**32


def sequential_sgd(rows, rank, epochs, step, reg, start=None):
    """``rows`` is a list of ``(user, item, rating)``; returns ``(P, Q, history)`` as dicts and a list."""
    cells: dict[tuple[int, int], float] = {}
    for u, i, r in rows:
        cells[(u, i)] = cells.get((u, i), 0.0) + r
    order = sorted((k, v) for k, v in cells.items() if v != 0)
    users = {u for u, _, _ in rows}
    items = {i for _, i, _ in rows}
    start = start or {}
    P = {u: np.array(start.get(("user", u), [uniform("user", u, k) for k in range(rank)]), dtype=float) for u in users}
    Q = {i: np.array(start.get(("item", i), [uniform("item", i, k) for k in range(rank)]), dtype=float) for i in items}

    def mse():
        return float(np.mean([(r - P[u].dot(Q[i])) ** 2 for u, i, r in rows]))

    history = [mse()]
    for _ in range(epochs):
        for (u, i), r in order:
            e = r - np.dot(P[u], Q[i])
            P[u] = P[u] + 2 * step * (e * Q[i] - reg * P[u])
            Q[i] = Q[i] + 2 * step * (e * P[u] - reg * Q[i])
        history.append(mse())
    return P, Q, history
