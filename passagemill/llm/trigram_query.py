"""Derive the Boolean trigram query that a text must satisfy to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Each subexpression is
represented by the exact set of strings it can match if that set is small, and by a query otherwise.
Unsupported constructs match everything, so a query can give false positives but no false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

_MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """An AND or OR of ``terms``, each a lowercase ASCII trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies once lowercased.

    Returns ``MATCH_ALL`` if no trigrams are required.
    """
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    # Java parses "[" inside a character class as a nested class; Python treats it as a literal.
    return (
        MATCH_ALL
        if re.search(r"\[[^\]]*\[", pattern)
        else _to_query(_analyze_sequence(parsed))
    )


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    terms -= {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Query(needs_all, terms)


def _to_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Concatenate exact string sets, starting a new set at an inexact node or the size limit."""
    completed, strings = [], {""}
    for part in (_analyze_node(*node) for node in nodes):
        if isinstance(part, Query):
            completed, strings = [*completed, strings, part], {""}
        elif len(strings) * len(part) > _MAX_EXACT_STRINGS:
            completed, strings = [*completed, strings], part
        else:
            strings = {left + right for left in strings for right in part}
    return (
        _combine_queries(True, map(_to_query, [*completed, strings]))
        if completed
        else strings
    )


def _analyze_node(opcode: object, value: object) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 128:
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return _analyze_sequence(value[3])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _to_query(required)
    return MATCH_ALL


def _analyze_alternation(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in alternatives):
        if len(strings := set().union(*alternatives)) <= _MAX_EXACT_STRINGS:
            return strings
    return _combine_queries(False, map(_to_query, alternatives))
