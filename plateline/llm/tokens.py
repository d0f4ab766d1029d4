"""Token ids of whole texts, with the work done once for each distinct word.

Byte-pair encoding never merges across the split between a word and the white
space before the next one, so a text's ids are those of its segments (white
space and the word after it) in order. Each task keeps the ids of the segments
it has met; the tokenizer itself sees only new ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np

from plateline.llm.words import release_memory

# The characters with Unicode's White_Space property, at which tokenizers split.
_SPACE = "\t-\r \\x85\\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,!?:;$%&#*"
# Plain words and the marks after them are split by every tokenizer, and kept apart here so that
# fewer distinct segments arise; anything else stays whole up to the next white space.
_SEGMENT = re.compile(
    rf"[ \n]?[{LETTERS}]+(?=[{_MARKS}]*(?:[{_SPACE}]|\Z))|[{_MARKS}]+(?=[{_SPACE}]|\Z)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
)
# The same without white space, for tokenizers that only split at it: fewer segments differ.
_WORD = re.compile(rf"[{LETTERS}]+(?=[{_MARKS}]*(?:[{_SPACE}]|\Z))|[{_MARKS}]+(?=[{_SPACE}]|\Z)|[^{_SPACE}]+")
_SPACES = [chr(c) for c in range(0x3001) if re.match(f"[{_SPACE}]", chr(c))]
# Words that putting into normal form and lower case leaves as they are.
_NORMAL = re.compile(" ?[a-zß-öø-ÿ]+")
CACHED_SEGMENTS = 500_000


class SegmentTokenizer:
    """Ids of texts under a ``tokenizers`` file, without added tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}
        special = [re.escape(t.content.lower()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.folds_case = self._ids(["Word"]) == self._ids(["word"])
        self.keeps_words = self._keeps_words()
        bare = ["word", "é", "1", ".", "_"]
        self.drops_space = all(self._ids([c + w + c for w in bare]) == self._ids(bare) for c in _SPACES)

    def _keeps_words(self) -> bool:
        """Whether the tokenizer's normalizer leaves words of ``_NORMAL`` unchanged."""
        steps = json.loads(self.tokenizer.to_str())["normalizer"] or {"normalizers": []}
        return all(
            step["type"] in ("NFC", "Lowercase") or (step["type"], step.get("pattern"), step.get("content")) == ("Replace", {"Regex": r"\s+"}, " ")
            for step in steps.get("normalizers", [steps])
        )

    def _learn(self, new: list[str]) -> None:
        """Add the ids of ``new`` segments to ``known``; normalizing a word takes a third of its time, so most go without."""
        if self.keeps_words and self.tokenizer.normalizer is not None:
            words = [s for s in new if _NORMAL.fullmatch(s)]
            normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None
            try:
                self.known.update(zip(words, self._ids(words), strict=True))
            finally:
                self.tokenizer.normalizer = normalizer
            new = [s for s in new if s not in self.known]
        self.known.update(zip(new, self._ids(new), strict=True))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def segments(self, text: str | None, pattern: re.Pattern[str] = _SEGMENT) -> list[str]:
        if not text:
            return []
        if self.folds_case and "\u03a3" not in text:  # Python alone lower-cases a sigma by its place
            lower = text.lower()
            # A special string counts only as it is written, so a text that may hold one stays as it is.
            text = lower if len(lower) == len(text) and not self.special.search(lower) else text
        return pattern.findall(text)

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The segments of each text that have ids; these are in ``known`` until the next call."""
        pattern = _WORD if self.drops_space else _SEGMENT
        found = [self.segments(t, pattern) for t in texts]
        if len(self.known) > CACHED_SEGMENTS:
            self.known.clear()
        self._learn(list(set().union(*found).difference(self.known)))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned little-endian 32-bit numbers."""
        return [b"".join(map(self.known.__getitem__, own)) for own in self.split(texts)]


@cache
def _loaded(path: str) -> SegmentTokenizer:
    return SegmentTokenizer(path)


@contextmanager
def tokenizer(path: str) -> Iterator[SegmentTokenizer]:
    """The tokenizer of a file, loaded once for each Python worker.

    What a task has learned is dropped at its end: workers live on, and other
    texts bring mostly new words.
    """
    loaded = _loaded(path)
    try:
        yield loaded
    finally:
        loaded.known = {}
        release_memory()
