"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D. Every word gets a 64-bit polynomial hash of its bytes, computed with
numpy over the column's own buffer, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
TEXT_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count-1, modulo 2**64."""
    steps = np.full(max(count, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)[:count]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of the ``size`` words that begin at each word.

    Entry i belongs to words i .. i+size-1; windows that would run past the end
    are left out. Callers skip those that cross from one text to the next.
    """
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:count]) * powers(_BASE_INVERSE, count))


def release_memory() -> None:
    """Give freed memory back to the system; Python workers outlive their tasks, and keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of about ``TEXT_BYTES`` of text, which bound a task's memory; a longer text is a slice of its own."""
    for batch in batches:
        release_memory()
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(sizes) // TEXT_BYTES
        cuts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]])) if len(piece) else []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(low, high - low)
    release_memory()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset where each row begins (one more for the end).

    A null row is an empty range.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


class Words:
    """Hashes of all words of a text column, in order.

    ``hashes[first[i]:first[i + 1]]`` are the words of row i; ``begins`` holds
    the byte offset of each word in ``data``.
    """

    def __init__(self, column: pa.Array, fold_case: bool = False, skip_marks: bool = False):
        """``fold_case`` reads A-Z as a-z; ``skip_marks`` leaves ASCII punctuation out of the hashes."""
        self.kept = ~_SEPARATORS & ~_MARKS if skip_marks else ~_SEPARATORS
        self.data, self.rows = text_buffer(column)
        values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        hashes, begins = [], []
        at, size = 0, len(self.data)
        while at < size:
            end = self._cut(at, min(at + PIECE_BYTES, size))
            h, b = self._piece(at, end, values)
            hashes.append(h)
            begins.append(b)
            at = end
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.begins = np.concatenate(begins) if begins else np.zeros(0, np.int64)
        self.first = np.searchsorted(self.begins, self.rows)

    def _cut(self, at: int, end: int) -> int:
        """A piece ends after a separator, or at a later one if a single word fills the piece."""
        size = len(self.data)
        if end == size:
            return end
        inside = np.flatnonzero(_SEPARATORS[self.data[at:end]])
        if len(inside):
            return at + int(inside[-1]) + 1
        while end < size:
            ahead = np.flatnonzero(_SEPARATORS[self.data[end : end + PIECE_BYTES]])
            if len(ahead):
                return end + int(ahead[0]) + 1
            end = min(end + PIECE_BYTES, size)
        return size

    def _piece(self, at: int, end: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = self.data[at:end]
        gap = _SEPARATORS[data]
        starts = ~gap
        starts[1:] &= gap[:-1]
        low, high = np.searchsorted(self.rows, [at, end])
        edges = self.rows[low:high] - at
        starts[edges] = ~gap[edges]
        begins = np.flatnonzero(starts)
        if not len(begins):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        data = data[begins[0] :]
        local = begins - begins[0]
        lengths = np.diff(np.append(local, len(data)))
        kept = self.kept[data]
        place = np.cumsum(kept) - kept
        place -= np.repeat(place[local], lengths)
        terms = values[data] * powers(_BASE, int(lengths.max()) + 1)[place]
        terms[~kept] = 0
        return mix(np.add.reduceat(terms, local)), begins + at
