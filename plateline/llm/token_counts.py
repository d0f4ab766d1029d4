"""Token counts of every prefix of a text, for totals, truncation and budgets without encoding again.

The count of a prefix that ends inside a segment is the count before the segment
plus that of the segment's own prefix, so one pass over a text fills the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateline.llm.prefixes import PrefixCounter
from plateline.llm.tokens import SegmentTokenizer, tokenizer
from plateline.llm.words import text_pieces

ROWS_AT_ONCE = 500


def prefix_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_bytes, counts)`` for every row of ``documents(doc_id, text)``.

    ``counts`` holds the exact number of tokens of the text's first character, its
    first two, and so on up to the whole text. Null and empty texts have empty tables. Rows are independent, so repeated or missing ids do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tokenizer(tokenizer_file) as known:
            counter = PrefixCounter(known)
            for batch in text_pieces(batches):
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    yield _tabled(batch.slice(at, ROWS_AT_ONCE), known, counter)

    schema = "doc_id long, counts array<int>, n_bytes long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _tabled(rows: pa.RecordBatch, known: SegmentTokenizer, counter: PrefixCounter) -> pa.RecordBatch:
    found = [known.segments(text) for text in rows["text"].to_pylist()]
    own = counter.learn(set().union(*found))
    parts = [own[segment] for segments in found for segment in segments]
    counts = np.frombuffer(b"".join(parts), np.int32)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    totals = np.concatenate([[0], np.cumsum(counts[np.cumsum(sizes) - 1], dtype=np.int64)])
    first = np.cumsum([0, *map(len, found)])
    before = totals[:-1] - np.repeat(totals[first[:-1]], np.diff(first))
    counts = counts + np.repeat(before.astype(np.int32), sizes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])[first]
    return pa.RecordBatch.from_arrays(
        [
            rows["doc_id"],
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts)),
            pc.binary_length(rows["text"]).fill_null(0).cast(pa.int64()),
        ],
        ["doc_id", "counts", "n_bytes"],
    )


def total_tokens(counts: str = "counts") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def characters_within(budget: int, counts: str = "counts") -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    # A letter more can make a token less, so the last prefix that fits is sought, not the first that does not.
    fitting = F.transform(counts, lambda n, k: F.when(n <= budget, k + 1))
    longest = F.when(total_tokens(counts) <= budget, F.size(counts)).otherwise(F.array_max(fitting))
    return F.coalesce(longest, F.lit(0)).cast("long")
