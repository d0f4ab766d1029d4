"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams, learned with FTRL-proximal.

Every coordinate has its own learning rate, and the L1 term leaves most weights
at exactly zero, so the model that travels to the tasks is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plateline.llm.labelled import collected, training_rows
from plateline.llm.words import Words, mix, text_pieces

FEATURE_BITS = 20
MAX_ROWS = 8_000
MAX_FEATURES = 20_000_000


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed id of every word, word pair and pair with one word between."""
    words = Words(column, fold_case=True, skip_marks=True)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    rows, ids = [row], [words.hashes]
    for gap, salt in ((1, 0x1B873593), (2, 0xCC9E2D51)):
        same = np.flatnonzero(row[gap:] == row[:-gap])
        rows.append(row[same])
        ids.append(mix(words.hashes[same] * np.uint64(3) + words.hashes[same + gap] + np.uint64(salt)))
    return np.concatenate(rows), (np.concatenate(ids) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)


def _distinct(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((rows.astype(np.uint64) << np.uint64(32)) | ids)
    return (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        rows, ids = _distinct(*_grams(batch["text"]))
        cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        own = [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["_label"], pa.array(own, pa.binary())], ["label", "features"])


class FtrlProximal:
    """Binary logistic regression on sets of feature ids; id ``size`` is the constant term."""

    def __init__(
        self, size: int, rate: float = 1.0, smooth: float = 1.0, l1: float = 25.0, l2: float = 0.5, weight_of_one: float = 4.0
    ):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.weight_of_one = weight_of_one  # label 1 is the rare one
        self.sums, self.squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, ids: np.ndarray) -> np.ndarray:
        sums = self.sums[ids]
        l1 = np.where(ids == len(self.sums) - 1, 0.0, self.l1)  # the constant term is not held back
        step = (self.smooth + np.sqrt(self.squares[ids])) / self.rate + self.l2
        return np.where(np.abs(sums) <= l1, 0.0, -(sums - np.sign(sums) * l1) / step)

    def learn(self, ids: np.ndarray, label: int) -> None:
        ids = np.append(ids, len(self.sums) - 1)
        weights = self.weights(ids)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        slope *= self.weight_of_one if label else 1.0
        change = (np.sqrt(self.squares[ids] + slope * slope) - np.sqrt(self.squares[ids])) / self.rate
        self.sums[ids] += slope - change * weights
        self.squares[ids] += slope * slope

    def model(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Ids and values of the weights that are not zero, and the constant term."""
        weights = self.weights(np.arange(len(self.sums)))
        ids = np.flatnonzero(weights[:-1])
        return ids.astype(np.uint32), weights[ids], float(weights[-1])


def toxicity_scores(documents: DataFrame, labelled: DataFrame, labels: DataFrame, passes: int = 8) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is likelier toxic) over each whole ``text``.

    The model is learned from ``labelled(doc_id, text)`` with ``labels(doc_id,
    toxic)``, outside the held-out fifth, on at most ``MAX_ROWS`` labels and
    ``MAX_FEATURES`` features. Null and empty texts get the score of the
    constant term; without labels every score is 0.5. A ``score`` column in the
    input is replaced, all others stay.
    """
    rows = training_rows(labelled.select("doc_id", "text"), labels, "toxic", MAX_ROWS).select("_label", "text")
    features, marks = collected(rows.mapInArrow(_features, "label int, features binary"), MAX_FEATURES)
    learner = FtrlProximal(1 << FEATURE_BITS)
    for _ in range(passes):
        for row in np.random.default_rng(3).permutation(len(features)):
            learner.learn(features[row], int(marks[row]))
    ids, values, constant = learner.model()
    documents = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[ids] = values
        for batch in text_pieces(batches):
            rows, found = _grams(batch["text"])
            telling = weights[found] != 0
            rows, found = _distinct(rows[telling], found[telling])
            total = constant + np.bincount(rows, weights[found], minlength=batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields]).add("score", "double"))
