"""Boolean trigram queries derived from regular expressions, and a block index to answer them.

A query is True (no trigram is mandatory), a trigram as text, or a pair
("and" | "or", queries). It holds for every text that the expression can match,
so texts that fail it need no look. Letters count as lower case on both sides.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser

import numpy as np

#: More alternative strings than this are not spelled out; the run of literals ends there.
_MOST_STRINGS = 32


def trigram_query(pattern: str, flags: int = 0):
    """The Boolean trigram query that every match of ``pattern`` fulfils."""
    strings, found = _walk(parser.parse(pattern, flags))
    return _combine("and", [*found, _of_strings(strings)])


def _combine(op: str, parts: list):
    if op == "or" and any(p is True for p in parts):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else (op, tuple(parts))


def _of_strings(strings: set[str]):
    """One of the strings occurs: its trigrams all do."""
    return _combine("or", [_combine("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _alternatives(op, value) -> set[str] | None:
    """The few strings a single item can match, or None if they are too many to list."""
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN and value[0][0] is not ops.NEGATE:
        chars: set[str] = set()
        for kind, what in value:
            if kind is ops.LITERAL:
                chars.add(chr(what).lower())
            elif kind is ops.RANGE and what[1] - what[0] < _MOST_STRINGS:
                chars |= {chr(c).lower() for c in range(what[0], what[1] + 1)}
            else:
                return None
        return chars if len(chars) <= 6 else None
    return None


def _walk(items) -> tuple[set[str], list]:
    """Strings the text must continue with at the end of ``items``, and queries gathered before."""
    current, found = {""}, []

    def extend(strings: set[str]) -> None:
        nonlocal current
        if len(current) * len(strings) > _MOST_STRINGS:
            found.append(_of_strings(current))
            current = {""}
        current = {a + b for a in current for b in strings}

    def cut() -> None:
        nonlocal current
        found.append(_of_strings(current))
        current = {""}

    for op, value in items:
        if strings := _alternatives(op, value):
            extend(strings)
        elif op is ops.SUBPATTERN:
            strings, inner = _walk(value[3])
            if inner:
                cut()
                found.extend(inner)
                current = strings
                cut()
            else:
                extend(strings)
        elif op is ops.BRANCH:
            branches = [_walk(b) for b in value[1]]
            if all(not inner for _, inner in branches):
                extend(set().union(*(strings for strings, _ in branches)))
            else:
                cut()
                found.append(_combine("or", [_combine("and", [*inner, _of_strings(s)]) for s, inner in branches]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            least, most, inside = value
            strings, inner = _walk(inside)
            if (least, most) == (0, 1) and not inner:
                extend(strings | {""})
            else:
                if least and not inner:
                    extend(strings)
                cut()
                found.extend(inner if least else [])
        elif op is not ops.AT:
            cut()
    # An unfinished run of literals after gathered queries stands for itself.
    if found:
        cut()
        return {""}, [q for q in found if q is not True] or [True]
    return current, []


def trigrams_of(query) -> set[str]:
    """All trigrams a query asks for."""
    if query is True:
        return set()
    return {query} if isinstance(query, str) else set().union(*(trigrams_of(q) for q in query[1]))


class BlockIndex:
    """Postings of chosen trigrams over one block of documents, kept as one bit mask per trigram."""

    def __init__(self, vocabulary: set[str]):
        known = sorted(t.encode() for t in vocabulary if t.isascii())
        self.ids = {t.decode(): i + 1 for i, t in enumerate(known)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for i, t in enumerate(known):
            self.table[t[0] << 16 | t[1] << 8 | t[2]] = i + 1
        self.fold = np.arange(256, dtype=np.uint32)
        self.fold[65:91] += 32

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mask [trigram, document] of the documents lying one after another in ``data``."""
        held = np.zeros((len(self.ids) + 1, len(offsets) - 1), dtype=bool)
        if len(data) >= 3:
            low = self.fold[data]
            found = self.table[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            at = np.flatnonzero(found)
            doc = np.searchsorted(offsets, at, side="right") - 1
            whole = at + 3 <= offsets[doc + 1]
            held[found[at[whole]], doc[whole]] = True
        return held

    def candidates(self, query, held: np.ndarray) -> np.ndarray:
        """Documents whose trigrams fulfil the query; all of them if it has none."""
        if query is True or (isinstance(query, str) and query not in self.ids):
            return np.ones(held.shape[1], dtype=bool)
        if isinstance(query, str):
            return held[self.ids[query]]
        parts = [self.candidates(q, held) for q in query[1]]
        return (np.logical_and if query[0] == "and" else np.logical_or).reduce(parts)
