"""An inverted index of byte trigrams, and translation of regular expressions into Boolean trigram queries.

Texts and patterns are ASCII-lowercased, so one index serves both case-sensitive and case-insensitive patterns.
A query may return false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalmill.llm.texts import utf8_bytes

# A subpattern is expanded into its exact matches only if it matches at most this many distinct strings.
MAX_EXACT_STRINGS = 12


class TrigramQuery(NamedTuple):
    """An AND (if ``every``) or OR of ``parts``, each a subquery or a trigram encoded as a 24-bit integer."""

    every: bool
    parts: frozenset

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )


# Matches every text. Used for patterns with no required trigrams.
MATCH_ALL = TrigramQuery(True, frozenset())

# The result of analyzing a subpattern: the exact set of strings it matches, or a query that all matches satisfy.
_MatchInfo = set[bytes] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for the pattern, compiled with ``re.ASCII``."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each given trigram to the sorted row indices of the texts that contain it."""

    def __init__(self, texts: pa.StringArray, trigrams: Sequence[int]):
        self._size = len(texts)
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        is_prefix = np.zeros(1 << 16, bool)
        is_prefix[[trigram >> 8 for trigram in trigrams]] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_prefix[bigrams])
        candidates = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        rows = np.searchsorted(offsets, positions, side="right") - 1
        mask = np.isin(candidates, trigrams) & (positions + 3 <= offsets[rows + 1])
        self._trigrams, self._rows = np.divmod(
            np.unique(candidates[mask] << 32 | rows[mask]), 1 << 32
        )

    def postings(self, trigram: int) -> np.ndarray:
        return self._rows[
            slice(*np.searchsorted(self._trigrams, [trigram, trigram + 1]))
        ]

    def search(self, query: TrigramQuery) -> np.ndarray:
        """Return the sorted indices of texts that satisfy the query, intersecting the shortest posting lists first."""
        if not query.parts:
            return np.arange(self._size)
        hits = [
            self.search(part) if isinstance(part, TrigramQuery) else self.postings(part)
            for part in query.parts
        ]
        return reduce(
            np.intersect1d if query.every else np.union1d, sorted(hits, key=len)
        )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.every else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True,
            frozenset(
                int.from_bytes(literal[start : start + 3])
                for start in range(len(literal) - 2)
            ),
        )
        for literal in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the exact matches of adjacent nodes while possible, then AND the queries of the resulting runs."""
    required, exact_strings = [], {b""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) <= MAX_EXACT_STRINGS:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
        else:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        any(isinstance(branch, TrigramQuery) for branch in branches)
        or len(set().union(*branches)) > MAX_EXACT_STRINGS
    ):
        return _any_of(map(_as_query, branches))
    return set().union(*branches)


def _analyze_node(operator: int, operand) -> _MatchInfo:
    match str(operator), operand:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return _analyze_alternation([{b""}, _analyze_sequence(body)])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, body):
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return MATCH_ALL
