"""Made-up prose for tests."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("th", "er", "on", "an", "re") for b in ("in", "es", "ou", "at") for c in ("ed", "ly", "st", "")]


def prose(seed: int, count: int) -> str:
    """Made-up words in sentences."""
    chosen = random.Random(seed).choices(WORDS, k=count)
    return " ".join(w.capitalize() + "." if k % 9 == 8 else w for k, w in enumerate(chosen))
