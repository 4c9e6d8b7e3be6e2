"""Trigram prefilter queries for regular expressions (based on Cox, 2012).

A query is a necessary but not sufficient condition for a match. Unsupported syntax adds no
constraint, so false positives are possible but false negatives are not. Trigrams are lowercase
ASCII.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from typing import Any

# Maximum number of literal strings that a subpattern may expand to.
_MAX_EXPANSIONS = 24

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """Trigrams and subqueries, combined with AND if ``needs_all`` is set and with OR otherwise."""

    parts: frozenset[Query | str]
    needs_all: bool = True

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            t for p in self.parts for t in ([p] if isinstance(p, str) else p.trigrams())
        }

    def holds(self, has_trigram: Callable[[str], Any]) -> Any:
        """Evaluate a non-empty query; ``has_trigram`` maps each trigram to a boolean or Column."""
        results = (
            has_trigram(p) if isinstance(p, str) else p.holds(has_trigram)
            for p in self.parts
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, results)


MATCH_ALL = Query(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by any text containing a ``pattern`` match; may be ``MATCH_ALL``."""
    try:
        return _query_from_sequence(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _query_from_sequence(nodes: Iterable[tuple]) -> Query:
    parts, literals = [], {""}
    for node in nodes:
        expansions = _expand_node(node)
        if extended := _cross_concat(literals, expansions):
            literals = extended
        else:
            parts += [
                _query_from_strings(literals),
                MATCH_ALL if expansions else _query_from_node(node),
            ]
            literals = expansions or {""}
    return Query(frozenset([*parts, _query_from_strings(literals)]) - {MATCH_ALL})


def _query_from_node(node: tuple) -> Query:
    opcode, args = node
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and args[0] > 0):
        return _query_from_sequence(args[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_from_sequence, args[1]))
    return MATCH_ALL


def _query_from_strings(strings: set[str]) -> Query:
    clauses = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return _any_of(
        Query(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    return (
        MATCH_ALL if MATCH_ALL in alternatives else Query(alternatives, needs_all=False)
    )


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a regex node matches, or None if it is unsupported or matches too many."""
    opcode, args = node
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_alternatives([args[-1]])
    if opcode is syntax.BRANCH:
        return _expand_alternatives(args[1])
    if opcode is syntax.IN:
        return _expand_alternatives([member] for member in args)
    if opcode is syntax.RANGE and args[1] - args[0] < _MAX_EXPANSIONS:
        return _expand_alternatives(
            [(syntax.LITERAL, code)] for code in range(args[0], args[1] + 1)
        )
    if opcode in _REPEATS and args[1] <= _MAX_EXPANSIONS:
        return _expand_alternatives(
            list(args[2]) * count for count in range(args[0], args[1] + 1)
        )
    return None


def _expand_alternatives(sequences: Iterable[Iterable[tuple]]) -> set[str] | None:
    expansions = [
        reduce(_cross_concat, map(_expand_node, nodes), {""}) for nodes in sequences
    ]
    return None if None in expansions else _cross_concat({""}, set().union(*expansions))


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
