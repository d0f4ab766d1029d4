"""Learned partitions of a vector space: a balanced cut of a neighbour graph and a classifier that routes to it."""

from __future__ import annotations

import numpy as np

HIDDEN = 64
GRAPH_NEIGHBOURS = 10


def neighbour_graph(vectors: np.ndarray, neighbours: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The nearest other rows of each row."""
    squares = (vectors**2).sum(axis=1)
    found = []
    for at in range(0, len(vectors), 512):
        block = vectors[at : at + 512]
        far = squares - 2 * block @ vectors.T
        far[np.arange(len(block)), np.arange(at, at + len(block))] = np.inf
        found.append(np.argpartition(far, neighbours, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_cut(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each row, of nearly equal sizes, that keeps neighbours together.

    Starts from the nearest of ``parts`` spread-out rows that has room; then
    rows move to the part that holds most of their neighbours while it has room.
    """
    random = np.random.default_rng(7)
    room = int(np.ceil(1.1 * len(vectors) / parts))
    centres = [int(random.integers(len(vectors)))]
    far = np.full(len(vectors), np.inf)
    for _ in range(parts - 1):
        far = np.minimum(far, ((vectors - vectors[centres[-1]]) ** 2).sum(axis=1))
        centres.append(int(random.choice(len(vectors), p=far / far.sum()) if far.sum() > 0 else random.integers(len(vectors))))
    wishes = np.argsort(-(vectors @ vectors[centres].T), axis=1)
    own, sizes = np.zeros(len(vectors), np.int64), np.zeros(parts, np.int64)
    for row in random.permutation(len(vectors)):
        own[row] = next(p for p in wishes[row] if sizes[p] < room)
        sizes[own[row]] += 1
    both = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (ends, own[both]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), own]
        moved = 0
        for row in np.argsort(-gain):
            best = int(votes[row].argmax())
            if gain[row] <= 0:
                break
            if best != own[row] and sizes[best] < room:
                sizes[own[row]] -= 1
                sizes[best] += 1
                own[row] = best
                moved += 1
        if not moved:
            break
    return own


class Router:
    """A classifier with one hidden layer that ranks the parts for a vector."""

    def __init__(self, vectors: np.ndarray, parts: np.ndarray, count: int, steps: int = 400):
        random = np.random.default_rng(8)
        width = vectors.shape[1]
        self.centre, self.scale = vectors.mean(axis=0), vectors.std() or 1.0
        weights = [
            random.normal(0, width**-0.5, (width, HIDDEN)),
            np.zeros(HIDDEN),
            random.normal(0, HIDDEN**-0.5, (HIDDEN, count)),
            np.zeros(count),
        ]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        self.weights = weights
        for step in range(1, steps + 1):
            rows = random.integers(len(vectors), size=min(1024, len(vectors)))
            x, hidden, chances = self._run(vectors[rows])
            chances[np.arange(len(rows)), parts[rows]] -= 1
            chances /= len(rows)
            back = (chances @ weights[2].T) * (hidden > 0)
            slopes = [x.T @ back, back.sum(axis=0), hidden.T @ chances, chances.sum(axis=0)]
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def _run(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = (vectors - self.centre) / self.scale
        hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        logits = hidden @ self.weights[2] + self.weights[3]
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return x, hidden, chances / chances.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, best first."""
        return np.argsort(-self._run(vectors)[2], axis=1, kind="stable")[:, :count]
