"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three lowercase ASCII
characters. Unsupported constructs are treated as matching anything, so a query has no false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as ops
from re import _parser
from typing import NamedTuple

# Limits for expanding a subpattern into its exact matches: strings per subpattern and characters per class.
MAX_EXACT_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 6

# Syntax that Python accepts but interprets differently from Java, whose regex engine does the matching.
JAVA_ONLY_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-z]*[ux]")


class Query(NamedTuple):
    """A boolean query over ``parts`` (trigrams or subqueries): AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _to_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's set of exact matches to a query. An existing query is returned unchanged."""
    if isinstance(known, Query):
        return known
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in minimal_strings
    )


def _analyze_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    conjuncts, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(parts: list[set[str] | Query]) -> set[str] | Query:
    if any(isinstance(part, Query) for part in parts):
        return _any_of(map(_to_query, parts))
    return set().union(*parts)


def _analyze_char_class(members: list[tuple]) -> set[str] | Query:
    if any(opcode not in (ops.LITERAL, ops.RANGE) for opcode, _ in members):
        return MATCH_ALL
    bounds = [
        (value, value) if opcode is ops.LITERAL else value for opcode, value in members
    ]
    if max(high for _, high in bounds) > 127:
        return MATCH_ALL
    characters = {
        chr(code).lower() for low, high in bounds for code in range(low, high + 1)
    }
    return characters if len(characters) <= MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    return _analyze_concatenation(map(_analyze_node, nodes))


def _analyze_node(node: tuple) -> set[str] | Query:
    match node:
        case ops.LITERAL, _:
            return _analyze_char_class([node])
        case ops.IN, members:
            return _analyze_char_class(members)
        case ops.AT | ops.ASSERT | ops.ASSERT_NOT, _:
            return {""}
        case ops.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case ops.BRANCH, (_, alternatives):
            return _analyze_alternation(list(map(_analyze_sequence, alternatives)))
        case ops.MAX_REPEAT | ops.MIN_REPEAT | ops.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(subpattern)])
            repeats = [_analyze_sequence(subpattern)] * min(min_count, 3)
            return _analyze_concatenation(
                repeats if max_count == len(repeats) else [*repeats, MATCH_ALL]
            )
    return MATCH_ALL


def trigram_query(pattern: str) -> Query:
    """Return a query satisfied by any text containing a ``pattern`` match; ``MATCH_ALL`` if no trigram is required."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL
