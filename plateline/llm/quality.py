"""Quality scores by a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short vector; the products of all pairs of
vectors are summed in linear time, as half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plateline.llm.labelled import collected, training_rows
from plateline.llm.words import Words, text_pieces

WORD_BITS = 16
BINS = 16
FACTORS = 6
MAX_ROWS = 8_000
MAX_FEATURES = 10_000_000

_KINDS = {
    "capital": [*range(0x41, 0x5B)],
    "digit": [*range(0x30, 0x3A)],
    "sentence mark": [ord(c) for c in ".,?;:'"],
    "symbol": [ord(c) for c in "!|#$%&*+<=>@\\^_`{}~/[]()\""],
    "line end": [0x0A],
    "space": [0x20],
}


def _structure(column: pa.Array, words: Words) -> list[np.ndarray]:
    """Statistics of each text's make-up, each cut into ``BINS`` bins."""
    size = np.maximum(np.diff(words.rows), 1)
    count = np.maximum(np.diff(words.first), 1)
    shares = []
    for codes in _KINDS.values():
        seen = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), codes)[words.data])])[words.rows]
        shares.append(np.diff(seen) / size)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    distinct = np.unique(row.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24)) >> np.uint64(40)
    repeated = 1 - np.bincount(distinct.astype(np.int64), minlength=len(column)) / count
    # Shares matter most near zero, so their bins grow in proportion.
    bins = [np.clip(np.log2(np.maximum(s, 2.0**-10)) * 1.5 + 15, 0, BINS - 1) for s in [*shares, repeated]]
    return [*bins, np.clip(size / count, 0, BINS - 1), np.clip(np.log2(size), 0, BINS - 1)]


def _rows(batch: pa.RecordBatch, metadata: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and feature ids: a few structure and metadata bins, then the distinct words, of each row."""
    words = Words(batch["text"], fold_case=True, skip_marks=True)
    bins = _structure(batch["text"], words)
    for name in metadata:
        value = batch[name].cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False)
        bins.append(np.where(value < 0, 0, np.clip(np.log2(np.maximum(value, 1)) + 1, 1, BINS - 1)))
    base = 1 << WORD_BITS
    stats = np.stack([base + k * BINS + b.astype(np.int64) for k, b in enumerate(bins)], axis=1)
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.first)).astype(np.uint64)
    both = np.unique((row << np.uint64(32)) | (words.hashes >> np.uint64(64 - WORD_BITS)))
    rows = np.concatenate([np.repeat(np.arange(batch.num_rows), stats.shape[1]), (both >> np.uint64(32)).astype(np.int64)])
    ids = np.concatenate([stats.ravel(), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)])
    order = np.argsort(rows, kind="stable")
    return np.searchsorted(rows[order], np.arange(batch.num_rows + 1)), ids[order].astype(np.uint32)


class FactorisationMachine:
    """Logistic factorisation machine on sets of feature ids; a text's words share one unit of weight."""

    def __init__(self, size: int, rate: float = 0.05, decay: float = 1e-4):
        self.rate, self.decay = rate, decay
        self.constant = 0.0
        self.table = np.random.default_rng(5).normal(0, 0.02, (size, 1 + FACTORS))  # weight, then vector
        self.table[:, 0] = 0
        self.squares = np.full(self.table.shape, 1e-4)

    @staticmethod
    def _values(offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        words = ids < (1 << WORD_BITS)
        count = np.add.reduceat(words.astype(np.int64), offsets[:-1])
        return np.where(words, 1 / np.repeat(np.maximum(count, 1), np.diff(offsets)), 1.0)

    def _sums(self, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = self._values(offsets, ids)
        terms = self.table[ids] * values[:, None]
        sums = np.add.reduceat(terms, offsets[:-1])
        squares = np.add.reduceat(terms[:, 1:] ** 2, offsets[:-1])
        total = self.constant + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        return values, sums, 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    def scores(self, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self._sums(offsets, ids)[2]

    def learn(self, offsets: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """One AdaGrad step on a batch of rows."""
        values, sums, chances = self._sums(offsets, ids)
        slope = np.repeat((chances - labels) / len(labels), np.diff(offsets))
        change = np.repeat(sums, np.diff(offsets), axis=0) - self.table[ids] * values[:, None]
        change[:, 0] = 1
        change *= (slope * values)[:, None]
        touched, place = np.unique(ids, return_inverse=True)
        step = np.zeros((len(touched), 1 + FACTORS))
        np.add.at(step, place, change)
        step += self.decay * self.table[touched]
        self.squares[touched] += step**2
        self.table[touched] -= self.rate * step / np.sqrt(self.squares[touched])
        self.constant -= self.rate * float((chances - labels).mean())


def quality_scores(
    documents: DataFrame, labelled: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), passes: int = 12
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) over each whole ``text``.

    The model is learned from ``labelled(doc_id, text, ...)`` with
    ``labels(doc_id, quality)``, outside the held-out fifth, on at most
    ``MAX_ROWS`` labels and ``MAX_FEATURES`` features. ``metadata`` names numeric
    columns that count as features; their nulls are a value of their own. Null
    and empty texts are scored by their structure alone; without labels scores
    are near 0.5. A ``score`` column in the input is replaced, all others stay.
    """
    names = list(metadata)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            offsets, ids = _rows(batch, names)
            own = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["_label"], pa.array(own, pa.binary())], ["label", "features"])

    rows = training_rows(labelled.select("doc_id", "text", *names), labels, "quality", MAX_ROWS).drop("doc_id")
    found, marks = collected(rows.mapInArrow(features, "label int, features binary"), MAX_FEATURES)
    machine = FactorisationMachine((1 << WORD_BITS) + BINS * (len(_KINDS) + 3 + len(names)))
    random = np.random.default_rng(6)
    for _ in range(passes if found else 0):
        order = random.permutation(len(found))
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            own = [found[k] for k in chosen]
            machine.learn(np.cumsum([0, *map(len, own)]), np.concatenate(own), marks[chosen])
    machine.squares = np.zeros(0)
    machine.table = machine.table.astype(np.float32)
    documents = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            chances = machine.scores(*_rows(batch, names)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances)], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields]).add("score", "double"))
