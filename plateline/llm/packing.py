"""Packing of tokenised documents into training sequences of bounded length.

A document is cut only where it exceeds a sequence: into full pieces and one
rest. Pieces are counted by length class, a linear program over that histogram
finds the patterns that waste least (``patterns``), and pieces take their places
by rank within their class. Only the histogram, one number per class, reaches
the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateline.llm.patterns import cutting_patterns
from plateline.llm.tables import small, stored
from plateline.llm.tokens import tokenizer

ROWS_AT_ONCE = 500
_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int, part int, place long"
)


def packed_sequences(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    step: int = 16,
) -> DataFrame:
    """A row for each piece of each row of ``documents(doc_id, text)``, with its place in a sequence.

    Every document's ids end with ``end_id``; a null or empty text is that id
    alone. ``start`` and ``length`` say which of the document's ``doc_tokens``
    ids the piece holds and ``ids_crc32`` is their checksum; ``sequence_id`` and
    ``offset`` say where they go. Offsets leave no gap, and a sequence holds at
    most ``capacity`` ids. Lengths are planned in multiples of ``step``. Rows
    that repeat an id are packed each on its own.
    """
    pieces = stored(
        spark, documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer_file, capacity, end_id, step), _PIECES), "pieces"
    )
    # Pieces are ranked within their class by task, then by place in the task's output.
    by_part = pieces.groupBy("class", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = stored(
        spark, by_part.select("class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), "ranks"
    )
    histogram = {r["class"]: r["n"] for r in pieces.groupBy("class").agg(F.count("*").alias("n")).collect()}
    ranked = pieces.join(small(ranks), ["class", "part"]).withColumn("rank", F.col("place") + F.col("earlier"))
    placed = ranked.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "rank"
    ).mapInArrow(
        _seats(histogram, capacity // step),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, seat int",
    )
    earlier = Window.partitionBy("sequence_id").orderBy("seat").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("seat")


def _pieces(tokenizer_file: str, capacity: int, end_id: int, step: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places = TaskContext.get().partitionId(), {}
        with tokenizer(tokenizer_file) as known:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(at, ROWS_AT_ONCE)
                    texts = known.encode(rows["text"].to_pylist())
                    yield cut(zip(rows["doc_id"].to_pylist(), texts, strict=True), part, places)

    def cut(texts: Iterable[tuple[int | None, bytes]], part: int, places: dict[int, int]) -> pa.RecordBatch:
        out = []
        for doc_id, ids in texts:
            ids += end
            total = len(ids) // 4
            for start in range(0, total, capacity):
                length = min(capacity, total - start)
                kind = min(-(-length // step), capacity // step)  # a nearly full piece stays alone
                place = places[kind] = places.get(kind, -1) + 1
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                out.append((doc_id, start, length, crc, total, kind, part, place))
        kinds = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
            [c.split()[0] for c in _PIECES.split(", ")],
        )

    return run


def _seats(histogram: dict[int, int], capacity: int):
    """Give the piece of each rank in its class a sequence and a seat there."""
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    # Per class: the rank at which each pattern's pieces begin, how many a sequence takes, its first sequence and seat.
    table: dict[int, list[tuple[int, int, int, int]]] = {int(s): [] for s in sizes}
    dealt = np.zeros(len(sizes), np.int64)
    sequence = 0
    for times, pattern in cutting_patterns(sizes, demand, capacity):
        seat = 0
        for k in np.flatnonzero(pattern)[::-1]:
            table[int(sizes[k])].append((int(dealt[k]), int(pattern[k]), sequence, seat))
            dealt[k] += times * pattern[k]
            seat += int(pattern[k])
        sequence += times
    plans = {kind: np.array(rows, np.int64).T for kind, rows in table.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, ranks = batch["class"].to_numpy(), batch["rank"].to_numpy()
            sequences, seats = np.zeros(len(kinds), np.int64), np.zeros(len(kinds), np.int32)
            for kind in np.unique(kinds).tolist():
                own = np.flatnonzero(kinds == kind)
                first, each, base, seat = plans[kind]
                k = np.searchsorted(first, ranks[own], side="right") - 1
                sequences[own] = base[k] + (ranks[own] - first[k]) // each[k]
                seats[own] = seat[k] + (ranks[own] - first[k]) % each[k]
            keep = batch.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield pa.RecordBatch.from_arrays(
                [*keep.columns, pa.array(sequences), pa.array(seats)], [*keep.schema.names, "sequence_id", "seat"]
            )

    return run
