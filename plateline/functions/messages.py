"""Column expressions for the tagged message text that carries a live plate appearance.

A message looks like
``<current_observation><matchup>KEY</matchup><stats>PA AB h2B </stats></current_observation>``.
It is searched with regular expressions, not parsed as XML: the first match of
each element wins, the outer wrapper and the element order do not matter, and
nothing is escaped or decoded. Tokens are matched as case-sensitive substrings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateline.functions.columns import is_set
from plateline.schema import COUNTERS, TOKENS

MESSAGE_OPEN = "<current_observation><matchup>"
MESSAGE_MIDDLE = "</matchup><stats>"
MESSAGE_CLOSE = "</stats></current_observation>"

# An element body may not hold '<'; an unescaped '<' in a name breaks the element.
MATCHUP_ELEMENT = r"<matchup>([^<]*)</matchup>"
STATS_ELEMENT = r"<stats>([^<]*)</stats>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_formed(value: Column | str = "value") -> Column:
    """True when the text holds both a matchup and a stats element; false for null."""
    v = _col(value)
    return F.coalesce(v.rlike(MATCHUP_ELEMENT) & v.rlike(STATS_ELEMENT), F.lit(False))


def matchup_body(value: Column | str = "value") -> Column:
    """Body of the first matchup element (``''`` when there is none)."""
    return F.regexp_extract(_col(value), MATCHUP_ELEMENT, 1)


def stats_body(value: Column | str = "value") -> Column:
    """Body of the first stats element (``''`` when there is none)."""
    return F.regexp_extract(_col(value), STATS_ELEMENT, 1)


def token_flags(stats: Column | str = "stats", legacy_triples: bool = False) -> dict[str, Column]:
    """Ten booleans, one per counter, each true when its token occurs in the stats text.

    With ``legacy_triples`` the triple flag tests for the double token, the
    legacy consumer's rule, so a live double also counts as a triple and a live
    triple is lost.
    """
    s = _col(stats)
    flags = {c: s.contains(TOKENS[c]) for c in COUNTERS}
    if legacy_triples:
        flags["h3b"] = s.contains(TOKENS["h2b"])
    return flags


def any_flag(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def encode_message(batter: Column | str, pitcher: Column | str, set_flags: dict[str, Column]) -> Column:
    """Wrap the matchup key and the tokens of the set counters into message text.

    Tokens follow counter order, each followed by a space; nothing is escaped.
    """
    tokens = [F.when(set_flags[c], F.lit(TOKENS[c] + " ")).otherwise(F.lit("")) for c in COUNTERS]
    return F.concat(
        F.lit(MESSAGE_OPEN),
        _col(batter),
        _col(pitcher),
        F.lit(MESSAGE_MIDDLE),
        *tokens,
        F.lit(MESSAGE_CLOSE),
    )


def checkbox_flags(columns: list[str] = COUNTERS) -> dict[str, Column]:
    """Each submitted checkbox field as a boolean: set unless missing, ``''`` or ``'0'``."""
    return {c: is_set(c) for c in columns}
