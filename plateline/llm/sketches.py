"""HyperMinHash sketches of shingle sets: one 16-bit register per bucket.

A shingle's hash picks a bucket by its top bits. The register keeps the
smallest remaining hash of the bucket as a leading-zero count (6 bits) and the
10 bits after the leading one. A bucket that no shingle hits borrows from the
first filled bucket of its own fixed random order, so that short texts compare
as well as long ones.
"""

from __future__ import annotations

import numpy as np

from plateline.llm.words import Words, mix, powers, window_hashes

REGISTERS = 256
BUCKET_BITS = 8
MANTISSA_BITS = 10
ROWS = 6
BANDS = 36
# Chance that registers of unrelated minima agree: equal leading-zero counts (1/3), equal mantissas.
CHANCE = 2.0**-MANTISSA_BITS / 3

_BORROW = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1)
BAND_REGISTERS = np.random.default_rng(12).permutation(REGISTERS)[: ROWS * BANDS].reshape(BANDS, ROWS)
_BAND_WEIGHTS = powers(np.uint64(0xD6E8FEB86659FD93), ROWS)
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def shingle_sets(words: Words, size: int):
    """The sorted distinct shingle hashes of every row, one array after another.

    A row with fewer words than ``size`` has its whole word sequence as its one
    shingle; a row without words has none.
    """
    hashes = window_hashes(words.hashes, size)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        count = high - low
        if count >= size:
            yield np.unique(hashes[low : high - size + 1])
        elif count:
            total = (words.hashes[low:high] * powers(np.uint64(0xA24BAED4963EE407), count)).sum(dtype=np.uint64)
            yield mix(np.array([total + np.uint64(count)], np.uint64))
        else:
            yield hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of one non-empty sorted shingle set."""
    at = np.searchsorted(shingles, _EDGES)
    filled = at < np.append(at[1:], len(shingles))
    low = shingles[np.minimum(at, len(shingles) - 1)] & np.uint64((1 << (64 - BUCKET_BITS)) - 1)
    fraction, exponent = np.frexp(low.astype(np.float64))
    zeros = np.minimum(64 - BUCKET_BITS - exponent, 63)
    mantissa = ((fraction * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.int64)
    found = ((zeros << MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not filled.all():
        source = _BORROW[np.arange(REGISTERS), filled[_BORROW].argmax(axis=1)]
        found = np.where(filled, found, found[source])
    return found


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for each sketch; equal registers in a band give equal keys."""
    picked = sketches[:, BAND_REGISTERS].astype(np.uint64) + np.uint64(1)
    keys = (picked * _BAND_WEIGHTS).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def estimated_jaccard(agreeing: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of agreeing registers, less what chance collisions add."""
    return (agreeing / REGISTERS - CHANCE) / (1 - CHANCE)
