"""A trigram inverted index and Boolean queries that find candidate documents for a regular expression.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are lowercased, so one index serves
both case-sensitive and case-insensitive patterns. The data is processed with built-in Spark functions only.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    explode_outer,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    transform,
    when,
)

# A query is an AND of clauses, a clause is an OR of alternatives, and an alternative is an AND of trigrams.
Clause = frozenset[frozenset[str]]
Query = frozenset[Clause]

# Pattern segments that match more strings than this are not expanded into literals.
_MAX_EXPANSIONS = 16

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies. The query is empty if the pattern has no required trigrams."""
    return _extract_required_trigrams(re._parser.parse(pattern))


def get_query_trigrams(queries: Iterable[Query]) -> list[str]:
    """Return the sorted, distinct trigrams referenced by the queries."""
    return sorted(
        {
            trigram
            for query in queries
            for clause in query
            for alt in clause
            for trigram in alt
        }
    )


def _cross_concat(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_alternatives(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return (
        None
        if None in alternatives
        else _cross_concat({""}, set().union(*alternatives))
    )


def _expand_literals(items: Iterable[tuple]) -> set[str] | None:
    """Return all strings the parsed items match, lowercased, or None if there are too many or any is non-ASCII."""
    literals: set[str] | None = {""}
    for opcode, value in items:
        match opcode.name:
            case "LITERAL" if value < 128:
                expansions = {chr(value).lower()}
            case "RANGE" if value[1] < 128:
                expansions = {
                    chr(code).lower() for code in range(value[0], value[1] + 1)
                }
            case "IN":
                expansions = _union_alternatives(
                    _expand_literals([member]) for member in value
                )
            case "BRANCH":
                expansions = _union_alternatives(map(_expand_literals, value[1]))
            case "SUBPATTERN":
                expansions = _expand_literals(value[3])
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if (
                value[1] <= _MAX_EXPANSIONS
            ):
                expansions = _union_alternatives(
                    _expand_literals([*value[2]] * n)
                    for n in range(value[0], value[1] + 1)
                )
            case "AT" | "ASSERT" | "ASSERT_NOT":
                expansions = {""}
            case _:
                expansions = None
        if (literals := _cross_concat(literals, expansions)) is None:
            break
    return literals


def _build_or_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Build a single-clause query without redundant alternatives, or an empty query if any alternative is empty."""
    alternatives = set(alternatives)
    minimal = frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )
    return frozenset([minimal] if all(minimal) else [])


def _build_substring_query(strings: set[str]) -> Query:
    return _build_or_query(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _extract_required_trigrams(items: Iterable[tuple]) -> Query:
    """Build a query by greedily expanding segments into literals. A match must contain one literal per segment."""
    query, literals = frozenset(), {""}
    for opcode, value in items:
        expansions = _expand_literals([(opcode, value)])
        if extended := _cross_concat(literals, expansions):
            literals = extended
            continue
        query |= _build_substring_query(literals)
        literals = expansions or {""}
        match opcode.name:
            case "SUBPATTERN" if not expansions:
                query |= _extract_required_trigrams(value[3])
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if not expansions:
                query |= _extract_required_trigrams([*value[2]] * min(value[0], 3))
            case "BRANCH" if not expansions:
                query |= _build_or_query(
                    alt
                    for branch in value[1]
                    for alt in _get_most_selective_clause(
                        _extract_required_trigrams(branch)
                    )
                )
    return query | _build_substring_query(literals)


def _get_most_selective_clause(query: Query) -> Clause:
    return max(
        query,
        key=lambda clause: (min(map(len, clause)), sorted(map(sorted, clause))),
        default={frozenset()},
    )


def build_index(
    documents: DataFrame, trigrams: Sequence[str] | None = None
) -> DataFrame:
    """Index documents (`doc_id`, `text`) as one postings `bitmap` of 64 consecutive ids per `trigram` and `block`.

    Blocks spread a very common trigram across tasks to avoid skew. Omit `trigrams` to index every trigram for future
    rules, or pass just the required ones if the rules are already known. Rows with a null id are dropped.
    """
    lowercased = documents.select(
        col("doc_id").cast("long"), lower("text").alias("text")
    )
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all("text", lit(r"(?=(\p{ASCII}{3}))"))
        )
    else:
        doc_trigrams = array(
            *(when(col("text").contains(trigram), trigram) for trigram in trigrams)
        )
    postings = lowercased.select(
        "doc_id", explode_outer(doc_trigrams.cast("array<string>")).alias("trigram")
    ).dropna()
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("doc_id", lit(_BLOCK_SIZE)).cast("int")
    )
    block = shiftright("doc_id", _BLOCK_BITS).alias("block")
    return postings.groupBy("trigram", block).agg(bit_or(bit).alias("bitmap"))


def _intersect_bitmaps(bitmaps: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)


def _union_bitmaps(bitmaps: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Evaluate queries on the postings. Return each `doc_id` that satisfies any, with a `passes` flag per query."""
    trigrams = get_query_trigrams(queries)
    column_names = {trigram: f"posting_{i}" for i, trigram in enumerate(trigrams)}
    postings = [
        bit_or(when(col("trigram") == trigram, col("bitmap")).otherwise(0)).alias(name)
        for trigram, name in column_names.items()
    ]

    def intersect_postings(alternative: frozenset[str]) -> Column:
        return _intersect_bitmaps(col(column_names[trigram]) for trigram in alternative)

    blocks = index.filter(col("trigram").isin(trigrams)).groupBy("block").agg(*postings)
    bitmaps = [
        _intersect_bitmaps(
            _union_bitmaps(map(intersect_postings, clause)) for clause in query
        )
        for query in queries
    ]
    bits = explode(sequence(lit(0), lit(_BLOCK_SIZE - 1))).alias("bit")
    hits = blocks.filter(_union_bitmaps(bitmaps) != 0).select(
        "block", array(*bitmaps).alias("bitmaps"), bits
    )
    passes = transform("bitmaps", lambda bitmap: bit_get(bitmap, "bit") == 1)
    candidates = hits.select(
        (col("block") * _BLOCK_SIZE + col("bit")).alias("doc_id"),
        passes.alias("passes"),
    )
    return candidates.filter(array_contains("passes", True))
