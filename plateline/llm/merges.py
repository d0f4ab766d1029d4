"""Token counts of all prefixes of a word by dynamic programming, for byte-level byte-pair encodings.

A row of tokens is a word's encoding exactly if each two neighbours stand side by
side in the encoding of their joint text. So a prefix ends in the one token that
may follow the encoding of what stands before it, and has one token more than that.
"""

from __future__ import annotations

import json
import math
from array import array
from functools import cached_property

from tokenizers import Tokenizer

WORDS_KNOWN = 500_000


def _byte_signs() -> dict[int, str]:
    """The sign by which byte-level vocabularies write each byte: printable ones are their own, others follow 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordPrefixes:
    """Counts for words of letters, with at most a space before them, under one tokenizer.

    Inside, a text is written with a sign for each of its UTF-8 bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.settings = json.loads(tokenizer.to_str())
        # For each text met: the counts of all its prefixes as 32-bit numbers, and its last token.
        self.encoded: dict[str, tuple[bytes, str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    @cached_property
    def usable(self) -> bool:
        """Whether the tokenizer encodes plain words by merging their bytes and nothing else."""
        model, split = self.settings["model"], self.settings["pre_tokenizer"] or {}
        extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        return (
            model["type"] == "BPE"
            and not any(model.get(e) for e in extras)
            and self.settings["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split["use_regex"]
            and not split["add_prefix_space"]
        )

    @cached_property
    def rank(self) -> dict[tuple[str, str], int]:
        signs = {ord(sign): byte for byte, sign in _byte_signs().items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.settings["model"]["merges"])
        return {(a.translate(signs), b.translate(signs)): k for k, (a, b) in enumerate(pairs)}

    @cached_property
    def parts(self) -> dict[str, tuple[str, str]]:
        """Each token longer than a byte with the two tokens that it is merged from."""
        found: dict[str, tuple[str, str]] = {}
        for a, b in self.rank:
            found.setdefault(a + b, (a, b))
        return found

    def counts(self, word: str) -> bytes:
        """The number of tokens of each prefix, as 32-bit numbers."""
        if word.isascii():
            return self._of_bytes(word)
        data = word.encode()
        found = array("i", self._of_bytes(data.decode("latin-1")))
        # A character ends where the next byte does not continue it.
        return array("i", [n for n, after in zip(found, [*data[1:], 0], strict=True) if after & 0xC0 != 0x80]).tobytes()

    def _of_bytes(self, text: str) -> bytes:
        if len(self.encoded) > WORDS_KNOWN or len(self.pairs) > WORDS_KNOWN:
            self.encoded, self.pairs = {}, {}
        encoded, parts, pairs = self.encoded, self.parts, self.pairs
        known = len(text)
        while known and text[:known] not in encoded:
            known -= 1
        counts = array("i", encoded[text[:known]][0] if known else b"")
        for end in range(known + 1, len(text) + 1):
            token = prefix = text[:end]
            count = 1
            if end > 1 and prefix not in parts:
                for start in range(end - 1, 0, -1):
                    token = text[start:end]
                    if token in parts or start == end - 1:
                        pair = encoded[text[:start]][1], token
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = self._side_by_side(*pair)
                        if fits:
                            count = counts[start - 1] + 1
                            break
            counts.append(count)
            encoded[prefix] = counts.tobytes(), token
        return counts.tobytes()

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether the joint text of two tokens is encoded as these two.

        Merges happen in the order of their rank. Both tokens grow towards their
        full length, and no merge across the border may come before its two
        neighbours have each been merged into something longer.
        """
        rank = self.rank
        edge, rim = self._growth(left, 1), self._growth(right, 0)
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = edge[i], rim[j]
            across = rank.get((a, b), math.inf)
            # Of equal merges the leftmost comes first.
            if across < a_next and across <= b_next:
                return False
            if a_next == b_next == math.inf:
                return True
            if a_next <= b_next:
                i += 1
            else:
                j += 1

    def _growth(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at the border while ``token`` is built, each with the rank of the merge that replaces it."""
        stages: list[tuple[str, float]] = [(token, math.inf)]
        while (pair := self.parts.get(stages[-1][0])) is not None:
            stages.append((pair[side], self.rank[pair]))
        return stages[::-1]
