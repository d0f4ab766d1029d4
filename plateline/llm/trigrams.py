"""Which three-letter strings a text must hold before a regular expression can match it.

The condition is a list of alternatives, each a set of trigrams that must all be
there. It is read off the parsed expression: plain letters in a row give
trigrams, branches and options give alternatives, and anything open-ended ends
the row. Letters count in lower case, so the condition serves either case.
"""

from __future__ import annotations

import re
from re import _parser as regex_parser  # the standard library's own parser; it has no public name

MOST_ALTERNATIVES = 64

# An alternative so far: the trigrams seen, and the last letters in a row.
_State = tuple[frozenset[str], str]


def required_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of which a matching text meets one.

    None if some match needs no trigram, or if the expression is one that only the JVM understands.
    """
    try:
        states = _read({(frozenset(), "")}, regex_parser.parse(pattern))
    except re.error:
        return None
    found = {trigrams for trigrams, _ in states}
    if frozenset() in found:
        return None
    least = [a for a in found if not any(b < a for b in found)]
    return sorted(least, key=sorted)


def _read(states: set[_State], items) -> set[_State]:
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            states = {_with_letter(s, chr(value)) for s in states}
        elif name == "SUBPATTERN":
            states = _read(states, value[-1])
        elif name == "BRANCH":
            states = set().union(*(_read(states, branch) for branch in value[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, repeated = value
            if most == 1:
                states = _read(states, repeated) | (set() if least else states)
            else:
                states = _broken(_read(states, repeated) if least else states)
        elif name != "AT":
            states = _broken(states)
        if len(states) > MOST_ALTERNATIVES:
            states = {(frozenset(), "")}
    return states


def _with_letter(state: _State, letter: str) -> _State:
    trigrams, last = state
    last = (last + letter.lower())[-3:] if letter.isascii() else ""
    return (trigrams | {last} if len(last) == 3 else trigrams), last


def _broken(states: set[_State]) -> set[_State]:
    return {(trigrams, "") for trigrams, _ in states}
