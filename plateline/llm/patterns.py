"""Cutting stock by column generation: how many sequences of which length pattern hold all pieces."""

from __future__ import annotations

import numpy as np


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest total value that fits, by dynamic programming over the capacity."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = sizes <= room
        gains = np.where(fits, values + best[room - np.where(fits, sizes, 0)], -1.0)
        k = int(gains.argmax())
        if gains[k] > best[room] + 1e-12:
            best[room], choice[room] = gains[k], k
    pattern = np.zeros(len(sizes), np.int64)
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], pattern


def cutting_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, max_columns: int = 2_000
) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` pairs that together hold exactly ``demand`` pieces of each size.

    The linear program starts from one pattern per size; each round prices a
    new pattern by the dual values and exchanges it for the one that runs out
    first. Whole parts of the solution are used as they are, and what rounding
    leaves, at most a few sequences per size, is packed largest first.
    """
    left = demand.astype(np.int64).copy()
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    amounts = demand / np.diag(basis)
    for _ in range(max_columns):
        duals = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(duals, sizes, capacity)
        if value <= 1 + 1e-3:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step = max(ratios[out], 0.0)
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        basis[:, out] = pattern
    found = []
    for times, pattern in zip(np.floor(amounts + 1e-9).astype(np.int64), basis.T.round().astype(np.int64), strict=True):
        times = min([int(times), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if times > 0:
            found.append((times, pattern))
            left -= times * pattern
    order = np.argsort(-sizes)
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in order:
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        found.append((times, pattern))
        left -= times * pattern
    return found
