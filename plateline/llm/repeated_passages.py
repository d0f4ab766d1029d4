"""Removal of passages that already stand earlier in the corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Windows are
counted by hash over the whole corpus; all but the first occurrence (smallest
document id, then earliest start) are removed, and overlapping windows merge
into maximal intervals.

Windows travel in packed columns, a row for each piece of text and bucket of
hashes, not a row each. A piece of text sends every hash once: its later
occurrences are settled on the spot, so a passage that a third of all documents
share reaches its bucket once per piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateline.llm.tables import small, stored
from plateline.llm.words import Words, mix, release_memory, text_pieces, window_hashes

# Characters of text whose windows one bucket of hashes holds.
BUCKET_CHARS = 8_000_000
NO_ID = np.iinfo(np.int64).max

_PACKED = "bucket int, docs binary, marks binary, counts binary, starts binary, hashes binary"


def without_repeated_passages(spark: SparkSession, documents: DataFrame, size: int = 20) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text`` (the kept words, one space apart).

    ``documents`` has ``doc_id`` and ``text``; other columns stay as they are,
    except that the three new names replace columns of the same name. Words are
    runs of bytes other than space and 0x09-0x0D, compared exactly. Null and
    blank texts have no words and an empty kept text. Documents without id come
    after all others. Rows that repeat an id are told apart by their texts; rows
    alike in both are one occurrence, so neither removes the other.
    """
    documents = documents.drop("n_words", "n_removed", "kept_text")
    texts = documents.select("doc_id", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // BUCKET_CHARS))
    later = (
        texts.mapInArrow(_windows(size, buckets), _PACKED)
        .repartition(buckets, "bucket")
        .mapInArrow(_later_occurrences(buckets), _PACKED)
        .repartition(buckets, "bucket")
        .mapInArrow(_intervals(size), "_id long, _removed array<struct<mark: int, spans: binary>>")
    )
    removed = stored(spark, later, "removed")
    marked = documents.withColumn("_key", F.coalesce("doc_id", F.lit(int(NO_ID))))
    joined = marked.join(small(removed), F.col("_key") == F.col("_id"), "left").drop("_key", "_id")
    schema = T.StructType([*documents.schema.fields]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(_keep(documents.columns), schema)


def _marks(words: Words) -> np.ndarray:
    """16 bits that tell apart the texts of rows with one id."""
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes, out=total[1:])
    sums = mix(total[words.first[1:]] - total[words.first[:-1]])
    return (sums >> np.uint64(48)).astype(np.uint16).view(np.int16)


def _squeeze(values: np.ndarray) -> bytes:
    """Differences of neighbouring values, compressed."""
    return len(values).to_bytes(8, "little") + pa.compress(np.diff(values, prepend=values.dtype.type(0)), codec="zstd", asbytes=True)


def _unsqueeze(data: bytes, dtype: type) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], count * np.dtype(dtype).itemsize, codec="zstd")
    return np.cumsum(np.frombuffer(raw, dtype), dtype=dtype)


def _pack(bucket: int, doc: np.ndarray, mark: np.ndarray, start: np.ndarray, hashes: np.ndarray | None) -> dict:
    """One row for occurrences that are in document order."""
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])]))
    return {
        "bucket": bucket,
        "docs": _squeeze(doc[new]),
        "marks": mark[new].astype(np.int16).tobytes(),
        "counts": _squeeze(np.diff(np.append(new, len(doc))).astype(np.int32)),
        "starts": _squeeze(start.astype(np.int32)),
        "hashes": None if hashes is None else hashes.tobytes(),
    }


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = _unsqueeze(row["counts"], np.int32)
    return (
        np.repeat(_unsqueeze(row["docs"], np.int64), counts),
        np.repeat(np.frombuffer(row["marks"], np.int16), counts),
        _unsqueeze(row["starts"], np.int32),
    )


def _dealt(part: np.ndarray, doc, mark, start, hashes=None, kind: int = 0) -> Iterator[dict]:
    """Rows for occurrences in document order, one for each value of ``part``."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(part[order]) != 0, [True]])) if len(part) else []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        own = order[low:high]
        yield _pack(int(part[own[0]]), doc[own], mark[own], start[own], None if hashes is None else hashes[own])


def _home(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("bucket", pa.int32())] + [(n, pa.binary()) for n in ("docs", "marks", "counts", "starts", "hashes")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def _not_first(hashes: np.ndarray, doc: np.ndarray, mark: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences that repeat an earlier one, and those that need no further look (repeats and exact ties)."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    many = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    many = many[np.lexsort((start[many], mark[many], doc[many], hashes[many]))]
    h = hashes[many]
    begins = np.concatenate([[True], h[1:] != h[:-1]]) if len(h) else np.zeros(0, bool)
    first = many[np.maximum.accumulate(np.where(begins, np.arange(len(h)), 0))] if len(h) else many
    tie = (doc[many] == doc[first]) & (mark[many] == mark[first]) & (start[many] == start[first])
    return np.sort(many[~tie]), np.sort(many[~begins])


def _windows(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            words = Words(batch["text"])
            hashes = window_hashes(words.hashes, size)
            lengths = np.diff(words.first)
            row = np.repeat(np.arange(batch.num_rows), lengths)[: len(hashes)]
            start = np.arange(len(hashes)) - words.first[row]
            inside = start <= lengths[row] - size
            hashes, row, start = hashes[inside], row[inside], start[inside]
            ids = batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype(np.int64)
            marks = _marks(words)
            doc, mark = ids[row], marks[row]
            repeats, settled = _not_first(hashes, doc, mark, start)
            yield _batch(list(_dealt(_home(doc[repeats], buckets), doc[repeats], mark[repeats], start[repeats])))
            left = np.ones(len(hashes), bool)
            left[settled] = False
            hashes, doc, mark, start = hashes[left], doc[left], mark[left], start[left]
            part = (hashes % np.uint64(buckets)).astype(np.int32)
            yield _batch(list(_dealt(part, doc, mark, start, hashes)))

    return run


def _later_occurrences(buckets: int):
    """Of the occurrences that meet in a bucket, pass on those that are not the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            settled = batch.filter(batch["hashes"].is_null())
            if settled.num_rows:
                yield settled
            for row in batch.filter(batch["hashes"].is_valid()).to_pylist():
                parts.append((*_unpack(row), np.frombuffer(row["hashes"], np.uint64)))
        if parts:
            doc, mark, start, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            repeats, _ = _not_first(hashes, doc, mark, start)
            repeats = repeats[np.lexsort((start[repeats], mark[repeats], doc[repeats]))]
            doc, mark, start = doc[repeats], mark[repeats], start[repeats]
            yield _batch(list(_dealt(_home(doc, buckets), doc, mark, start)))
            del doc, mark, start, hashes, repeats
        release_memory()

    return run


def _intervals(size: int):
    """Merge the windows to remove into one row of maximal word intervals for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpack(row) for batch in batches for row in batch.to_pylist()]
        if not parts:
            return
        doc, mark, start = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((start, mark, doc))
        doc, mark, start = doc[order], mark[order], start[order]
        if not len(doc):
            return
        other = np.concatenate([[True], (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])])
        opens = other | np.concatenate([[True], start[1:] > start[:-1] + size])
        at = np.flatnonzero(opens)
        spans = np.stack([start[at], start[np.append(at[1:], len(start)) - 1] + size], axis=1).astype(np.int32)
        texts = np.flatnonzero(other[at])
        found: dict[int, list] = {}
        for low, high in zip(texts.tolist(), np.append(texts[1:], len(at)).tolist(), strict=True):
            own = {"mark": int(mark[at[low]]), "spans": spans[low:high].tobytes()}
            found.setdefault(int(doc[at[low]]), []).append(own)
        item = pa.struct([("mark", pa.int32()), ("spans", pa.binary())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(item))], ["_id", "_removed"]
        )

    return run


def _keep(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            removed = batch["_removed"]
            touched = pc.indices_nonzero(removed.is_valid())
            marks = dict(zip(touched.to_pylist(), _marks(Words(batch["text"].take(touched))).tolist(), strict=True))
            counts, gone, kept = [], [], []
            for k, (text, own) in enumerate(
                zip(batch["text"].cast(pa.large_binary()).to_pylist(), removed.to_pylist(), strict=True)
            ):
                words = text.split() if text else []  # bytes split at exactly space and 0x09-0x0D
                counts.append(len(words))
                spans = next((x["spans"] for x in own or () if x["mark"] == marks[k]), b"")
                for low, high in reversed(np.frombuffer(spans, np.int32).reshape(-1, 2).tolist()):
                    del words[low:high]
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            new = [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *new], [*columns, "n_words", "n_removed", "kept_text"]
            )

    return run
