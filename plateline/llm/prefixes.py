"""Token counts of all prefixes of a segment.

Ids are the ones of a text if each two neighbours can follow each other. So in a
long segment only the text near a prefix's end is encoded and joined to the ids
before it, and the work grows with the segment's length, not with its square.
Plain words need no encoding at all where the tokenizer merges bytes alone.
"""

from __future__ import annotations

import re
from array import array

import numpy as np

from plateline.llm.merges import WordPrefixes
from plateline.llm.tokens import CACHED_SEGMENTS, LETTERS, SegmentTokenizer

REACH = 40
ENCODED_AT_ONCE = 10_000
_WORD = re.compile(rf"[ \n]?[{LETTERS}]{{1,{REACH}}}")


class PrefixCounter:
    """Counts for the segments of one tokenizer; what it has learned is kept up to a bound."""

    def __init__(self, segments: SegmentTokenizer):
        self.tokenizer = segments.tokenizer
        self.words = WordPrefixes(segments.tokenizer)
        self.known: dict[str, bytes] = {}
        self.short: dict[str, int] = {}

    def learn(self, segments: set[str]) -> dict[str, bytes]:
        """Counts of each prefix of ``segments``, shortest first, as 32-bit numbers; valid until the next call."""
        for learned in (self.known, self.short):
            if len(learned) > CACHED_SEGMENTS:
                learned.clear()
        new = segments.difference(self.known)
        if self.words.usable:
            words = [s for s in new if _WORD.fullmatch(s)]
            self.known.update((s, self._word(s)) for s in words)
            new.difference_update(words)
        prefixes: set[str] = set()
        for s in new:
            end = len(s) if len(s) <= REACH else 0
            # What is known has all its own prefixes known.
            while end and (prefix := s[:end]) not in prefixes and prefix not in self.short:
                prefixes.add(prefix)
                end -= 1
        left = list(prefixes)
        for low in range(0, len(left), ENCODED_AT_ONCE):
            some = left[low : low + ENCODED_AT_ONCE]
            self.short.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)), strict=True))
        for s in new:
            counts = [self.short[s[:end]] for end in range(1, len(s) + 1)] if len(s) <= REACH else self._long(s)
            self.known[s] = np.array(counts, np.int32).tobytes()
        return self.known

    def _word(self, segment: str) -> bytes:
        if segment[0] != "\n":
            return self.words.counts(segment)
        # A line break is a token of its own.
        return array("i", [1, *(n + 1 for n in array("i", self.words.counts(segment[1:])))]).tobytes()

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def _long(self, segment: str) -> list[int]:
        whole = self._encode([segment])[0]
        ids, spans = whole.ids, whole.offsets
        # Tokens that begin with a character; one character can take several tokens.
        tokens = [0, *(k for k in range(1, len(ids)) if spans[k][0] >= spans[k - 1][1])]
        begins = np.array([0, *(spans[k][0] for k in tokens[1:])])
        counts = [0] * len(segment)
        for low in range(1, len(segment) + 1, ENCODED_AT_ONCE):
            left, reach = range(low, min(low + ENCODED_AT_ONCE, len(segment) + 1)), REACH
            while left:
                starts = np.maximum(np.searchsorted(begins, np.array(left) - reach, side="right") - 1, 0).tolist()
                tails = self._encode([segment[begins[s] : end] for s, end in zip(starts, left, strict=True)])
                again = []
                for end, s, tail in zip(left, starts, tails, strict=True):
                    # The tail continues the ids before it if it begins with the same whole characters' ids.
                    shared = ids[tokens[s] : tokens[s + 1]] if s + 1 < len(tokens) and begins[s + 1] <= end else None
                    if s == 0 or (shared and tail.ids[: len(shared)] == shared):
                        counts[end - 1] = tokens[s] + len(tail)
                    else:
                        again.append(end)
                left, reach = again, 2 * reach
        return counts
