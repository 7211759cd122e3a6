"""Boolean trigram queries derived from regular expressions, and the index they run on.

A query is a list of alternatives; a text can match the expression only if it holds every
trigram of at least one alternative. Trigrams are bytes of the UTF-8 text with A-Z in lower
case. An expression that no trigram is mandatory for has no query (None).
"""

from __future__ import annotations

import itertools
import re
from re import _parser

import numpy as np

# An expression that stands for more strings than this is treated as "anything".
MOST_STRINGS = 64

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def trigram_query(pattern: str, flags: int = 0) -> list[frozenset[bytes]] | None:
    """The alternatives of mandatory trigrams of `pattern`, or None if it has none."""
    runs = _runs(_parser.parse(pattern, flags))
    queries = [q for run in runs if (q := _all_hold_trigrams(run)) is not None]
    # Any one run is a necessary condition; the one with the longest shortest string is
    # the most selective.
    return max(queries, key=lambda q: min(map(len, q)), default=None)


def _all_hold_trigrams(strings: set[str]) -> list[frozenset[bytes]] | None:
    found = set()
    for s in strings:
        raw = s.encode().lower()
        grams = frozenset(raw[i : i + 3] for i in range(len(raw) - 2))
        if not grams:
            return None
        found.add(grams)
    return sorted(found, key=sorted)


def _runs(items) -> list[set[str]]:
    """Sets of strings; every match holds one string of each set."""
    runs, current = [], {""}
    for item in items:
        strings = _strings(item)
        joined = None if strings is None or len(strings) * len(current) > MOST_STRINGS else strings
        if joined is None:
            runs.append(current)
            current = strings if strings is not None and len(strings) <= MOST_STRINGS else {""}
        else:
            current = {a + b for a, b in itertools.product(current, joined)}
    return [*runs, current]


def _strings(item) -> set[str] | None:
    """Every string the parsed item can match, or None if they are too many to list."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "AT":
        return {""}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v) for _, v in value}
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind == "BRANCH":
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in ("MAX_REPEAT", "MIN_REPEAT") and value[1] <= 8:
        once = _sequence(value[2])
        if once is not None and len(once) ** value[1] <= MOST_STRINGS:
            times = range(value[0], value[1] + 1)
            return {"".join(p) for n in times for p in itertools.product(once, repeat=n)}
    return None


def _sequence(items) -> set[str] | None:
    runs = _runs(items)
    return runs[0] if len(runs) == 1 else None


class TrigramIndex:
    """Which texts of a block hold which of the wanted trigrams.

    `data` holds the block's UTF-8 bytes end to end, text i from offsets[i] to
    offsets[i + 1]. Only wanted trigrams get a posting list, so the index stays far smaller
    than the text it covers.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, wanted: set[bytes], step: int = 1 << 18):
        self.size = len(offsets) - 1
        keys = {gram: gram[0] << 16 | gram[1] << 8 | gram[2] for gram in wanted}
        is_wanted = np.zeros(1 << 24, dtype=bool)
        is_wanted[list(keys.values())] = True
        at, codes = [], []
        for start in range(int(offsets[0]), int(offsets[-1]) - 2, step):
            low = _LOWER[data[start : min(start + step + 2, int(offsets[-1]))]]
            code = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
            hit = np.flatnonzero(is_wanted[code])
            at.append(hit + start)
            codes.append(code[hit])
        at = np.concatenate(at) if at else np.zeros(0, dtype=np.int64)
        codes = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint32)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[row + 1] if len(at) else np.zeros(0, dtype=bool)
        row, codes = row[inside], codes[inside]
        self.postings = {gram: np.unique(row[codes == key]) for gram, key in keys.items()}

    def candidates(self, query: list[frozenset[bytes]] | None) -> np.ndarray:
        """Positions of the texts that can match; all of them where there is no query."""
        if query is None:
            return np.arange(self.size)
        found = []
        for grams in query:
            lists = sorted((self.postings[g] for g in grams), key=len)
            rows = lists[0]
            for other in lists[1:]:
                rows = np.intersect1d(rows, other, assume_unique=True)
            found.append(rows)
        return np.unique(np.concatenate(found))


def case_blind(pattern: str) -> re.Pattern:
    """`pattern` compiled so that letters match in either case, within ASCII."""
    return re.compile(pattern, re.IGNORECASE | re.ASCII)
