"""Documents that hold benchmark items, also with other numbers, names and units.

Texts become templates: numbers, units after a number and names (capitalised
words inside a sentence) turn into typed placeholders, other words lose case and
punctuation. Template windows of documents and items meet in a hash join.
Matches that follow each other in both texts are one occurrence of the item. It
counts if its placeholders are filled consistently: one value of the item always
stands for one value of the document. Items of a few words, and windows that are
mostly placeholders, meet by their own words instead, so that a copy is always found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.llm.tables import small, stored
from plateline.llm.words import Words, mix, text_pieces, window_hashes

UNITS = "mm cm m km mg g kg t ml l s min h ms w kw v a hz khz mhz ghz pa kpa j kj cal kcal mph kmh ft lb oz percent"
FILTER_BITS = 22
# Words of a document from one match to the next of the same occurrence, at most.
NEARBY = 50
_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (0x51ED27, 0x7A3B91, 0x2C9F05))


def contaminated(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 5,
    coverage: float = 0.8,
    enough_words: int = 13,
) -> DataFrame:
    """``(doc_id, items, covered)`` for each of ``documents(doc_id, text)`` that holds an item of ``benchmark(item_id, text)``.

    A document holds an item if consistent matches of one occurrence cover
    ``coverage`` of the item's words, or ``enough_words`` of them; what else the
    document holds makes no difference. ``items`` lists the items' ids as
    text, ``covered`` is the greatest covered share. Items under ``window + 3``
    words are too short to tell from ordinary text once values are replaced, so
    a document holds them only if it has all their words in a row, with the same
    marks standing between them; an item of one word is held wherever that word
    stands. Null and empty texts match nothing, rows without id are not
    reported, and repeated ids are one document.
    """
    of_items = stored(
        spark,
        benchmark.selectExpr("item_id as id", "xxhash64(text) as version", "text").mapInArrow(_item_windows(window), _WINDOWS),
        "items",
    )
    short = [r["words"] for r in of_items.where(F.col("words") < window + 3).select("words").distinct().collect()]
    # A filter of fixed size tells tasks which windows can match at all; the join decides.
    slots = of_items.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[slots["slot"].to_numpy()] = True
    of_documents = stored(
        spark,
        documents.where("doc_id is not null")
        .selectExpr("doc_id as id", "xxhash64(text) as version", "text")
        .mapInArrow(_document_windows(window, sorted(short), np.packbits(seen)), _WINDOWS),
        "windows",
    )
    items = of_items.select(
        "hash", F.col("id").alias("item_id"), F.col("version").alias("item_version"), "words", "place", F.col("fills").alias("item_fills")
    )
    matches = of_documents.select("hash", F.col("id").alias("doc_id"), "version", F.col("place").alias("at"), "fills").join(
        small(stored(spark, items, "items")), "hash"
    )
    # Texts that share an id are told apart, since places count from the start of a text.
    pairs = matches.groupBy("doc_id", "version", "item_id", "item_version", "words").agg(
        F.collect_set(F.struct("at", "place", "item_fills", "fills")).alias("matches")
    )
    size = F.when(F.col("words") < window + 3, F.col("words")).otherwise(window)
    anywhere = F.size(
        F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["place"], m["place"] + size - 1))))
    )
    least = F.least(F.lit(enough_words), coverage * F.col("words"))
    return (
        stored(spark, pairs.where(anywhere >= least), "matches")
        .select("doc_id", "item_id", "words", "matches")
        .mapInArrow(_occurrences(window, coverage), "doc_id long, item_id long, words int, covered int")
        .where(F.col("covered") >= least)
        .groupBy("doc_id")
        .agg(
            F.concat_ws(",", F.sort_array(F.collect_set("item_id")).cast("array<string>")).alias("items"),
            F.max(F.col("covered") / F.col("words")).alias("covered"),
        )
    )


def _occurrences(window: int, agreeing: float):
    """The greatest number of an item's words that one occurrence in a document covers, for each pair of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = [
                words
                if words < window + 3
                else _covered([(m["at"], m["place"], m["item_fills"], m["fills"]) for m in found.as_py()], window, agreeing)
                for words, found in zip(batch["words"].to_pylist(), batch["matches"], strict=True)
            ]
            columns = [batch["doc_id"], batch["item_id"], batch["words"], pa.array(covered, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "words", "covered"])

    return run


def _covered(matches: list[tuple[int, int, list[int], list[int]]], size: int, agreeing: float) -> int:
    """Words of an item in its best occurrence, from matches ``(place in document, place in item, values, values)``.

    Each match follows the one just before it in both texts, or else the nearby
    one whose occurrence is longest, less the words put in or left out between.
    """
    matches.sort()
    index = {m[:2]: k for k, m in enumerate(matches)}
    before: list[int | None] = []
    length: list[int] = []
    for k, (at, place, _, _) in enumerate(matches):
        last, best = index.get((at - 1, place - 1)), None
        for other in range(k - 1, -1, -1) if last is None else ():
            if at - matches[other][0] > NEARBY:
                break
            if matches[other][0] < at and matches[other][1] < place:
                worth = length[other] - abs(at - matches[other][0] - place + matches[other][1])
                if best is None or worth > best:
                    last, best = other, worth
        before.append(last)
        length.append(size if last is None else length[last] + min(place - matches[last][1], size))
    most = 0
    for end in sorted(set(range(len(matches))).difference(before), key=length.__getitem__, reverse=True):
        if length[end] <= most:
            break
        chain, k = [], end
        while k is not None:
            chain.append(k)
            k = before[k]
        most = max(most, _consistent([(length[k], *matches[k][2:]) for k in reversed(chain)], size, agreeing))
    return most


def _consistent(chain: list[tuple[int, list[int], list[int]]], size: int, agreeing: float) -> int:
    """Words that an occurrence covers: all if its values agree, else those of its longest part without contradiction."""
    seen: dict[int, dict[int, int]] = {}
    start = most = 0
    for k, (length, item_fills, fills) in enumerate(chain):
        for ours, theirs in zip(item_fills, fills, strict=True):
            if ours:
                values = seen.setdefault(ours, {})
                values[theirs] = k
                start = max([start, *(last + 1 for value, last in values.items() if value != theirs)])
        if start <= k:
            most = max(most, length - chain[start][0] + size)
    same = sum(len(values) == 1 for values in seen.values())
    return chain[-1][0] if same >= agreeing * len(seen) else most


_WINDOWS = "id long, version long, hash long, place int, words int, fills array<long>"


def _item_windows(size: int):
    """Template windows of items, and exact ones where a template says too little or depends on the words before the item."""
    units = _units()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = _Texts(batch, units)
            length = np.diff(texts.first)
            hashes, at = texts.templates(size)
            at = at[length[texts.rows(at)] >= size + 3]
            yield texts.windows(hashes, at, size)
            hashes, every = texts.exact(size)
            row = texts.rows(every)
            opening = every == texts.first[row]
            yield texts.windows(hashes, every[(length[row] >= size + 3) & (opening | ~np.isin(every, at))], size)
            for words in range(1, size + 3):
                hashes, every = texts.exact(words)
                yield texts.windows(hashes, every[length[texts.rows(every)] == words], words)

    return run


def _document_windows(size: int, short: list[int], packed: np.ndarray):
    """Template and exact windows of documents that the filter has, the latter also in the sizes of ``short`` items."""
    units = _units()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.unpackbits(packed).view(bool)
        for batch in text_pieces(batches):
            texts = _Texts(batch, units)
            yield texts.windows(*texts.templates(size, seen), size)
            for words in sorted({size, *short}):
                yield texts.windows(*texts.exact(words, seen), words)

    return run


def _units() -> np.ndarray:
    return np.sort(Words(pa.array([UNITS]), fold_case=True, skip_marks=True).hashes)


class _Texts:
    """The words of a batch of texts, as templates and as they stand."""

    def __init__(self, batch: pa.RecordBatch, units: np.ndarray):
        self.batch = batch
        words = Words(batch["text"], fold_case=True, skip_marks=True)
        self.template, self.values, self.plain, self.marked, self.first = _canonical(words, units)

    def rows(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, at, side="right") - 1

    def _inside(self, hashes: np.ndarray, size: int, seen: np.ndarray | None) -> np.ndarray:
        """Places of the windows that lie in one text and pass the filter."""
        at = np.arange(len(hashes)) if seen is None else np.flatnonzero(seen[hashes >> np.uint64(64 - FILTER_BITS)])
        return at[at + size <= self.first[self.rows(at) + 1]]

    def templates(self, size: int, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of template windows, and the places of those with more words than placeholders."""
        hashes = window_hashes(self.template, size)
        at = self._inside(hashes, size, seen)
        return hashes, at[2 * np.count_nonzero(self.values[at[:, None] + np.arange(size)], axis=1) < size]

    def exact(self, size: int, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of windows of unreplaced words with the marks that stand between them, and their places."""
        last = self.plain[size - 1 :]
        hashes = mix(last + np.uint64(size))
        if size > 1:
            hashes = mix(hashes + window_hashes(self.marked, size - 1)[: len(last)])
        return hashes, self._inside(hashes, size, seen)

    def windows(self, hashes: np.ndarray, at: np.ndarray, size: int) -> pa.RecordBatch:
        row = self.rows(at)
        fills = self.values[at[:, None] + np.arange(size)]
        return pa.RecordBatch.from_arrays(
            [
                self.batch["id"].take(pa.array(row)),
                self.batch["version"].take(pa.array(row)),
                pa.array(hashes[at].view(np.int64)),
                pa.array((at - self.first[row]).astype(np.int32)),
                pa.array((self.first[row + 1] - self.first[row]).astype(np.int32)),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(fills.view(np.int64).ravel())
                ),
            ],
            ["id", "version", "hash", "place", "words", "fills"],
        )


_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?:"])
_LETTER_OR_DIGIT = _DIGIT | np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _canonical(words: Words, units: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words without bare punctuation, and each row's first one.

    The words come as template hashes, placeholder values (0 for plain words),
    own hashes, and own hashes together with the bare punctuation that follows.
    """
    if not len(words.begins):
        return *(np.zeros(0, np.uint64) for _ in range(4)), np.zeros(len(words.first), np.int64)
    data = words.data

    def any_of(kind: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(kind[data], words.begins)

    real, number, stops = any_of(_LETTER_OR_DIGIT), any_of(_DIGIT), any_of(_STOP)
    lead = data[words.begins]
    after = data[np.minimum(words.begins + 1, len(data) - 1)]
    capital = ((lead >= 0x41) & (lead <= 0x5A)) | ((lead == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    opens = np.concatenate([[True], stops[:-1]])
    opens[words.first[:-1][words.first[:-1] < len(opens)]] = True
    unit = np.concatenate([[False], number[:-1]]) & np.isin(words.hashes, units)
    name = capital & ~opens
    template = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words.hashes)
    values = np.where(number | unit | name, words.hashes | np.uint64(1), np.uint64(0))
    first = np.concatenate([[0], np.cumsum(real)])[words.first]
    marks = np.zeros(len(real) + 1, np.uint64)
    np.cumsum(np.where(real, np.uint64(0), mix(lead)), out=marks[1:])
    plain, ends = words.hashes[real], np.append(np.flatnonzero(real), len(real))
    return template[real], values[real], plain, plain + marks[ends[1:]] - marks[ends[:-1]], first
