"""Bounded training samples: features of labelled documents, gathered on the driver to fit a small model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(doc_id, label, ...)``: labelled documents outside the held-out fifth, at most ``max_rows`` labels.

    The rows are taken in the order of a hash of their ids. Null labels and ids
    are left out, and an id that is labelled twice has the greater label.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.join(F.broadcast(chosen), "doc_id")


def collected(features: DataFrame, max_features: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature ids of each row and the rows' labels, in a fixed order, up to ``max_features`` ids in all."""
    table = (
        features.select("label", "features", F.xxhash64("features").alias("order")).orderBy("order", "label").toArrow()
    )
    rows = [np.frombuffer(f.as_buffer(), np.uint32) for f in table["features"].combine_chunks()] if table.num_rows else []
    fits = np.cumsum([len(r) for r in rows]) <= max_features
    return [r for r, ok in zip(rows, fits, strict=True) if ok], table["label"].to_numpy()[fits] if rows else np.zeros(0)
