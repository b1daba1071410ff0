"""A trigram inverted index, searched with Boolean queries derived from regular expressions."""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    size,
    substring,
    when,
)

from threadmill.llm.documents import DOC_KEY_COLUMNS, with_doc_key
from threadmill.llm.expressions import window_starts

# A subpattern with more literal expansions than this is treated as matching anything.
_MAX_EXPANSIONS = 16

# Patterns are parsed here in Python but run in Java. The two interpret this syntax differently:
# nested and intersected classes, \v, octal escapes, and the flags for Unicode case and comments.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z]*[ux]")

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A query requiring all ``trigrams`` and at least one subquery per group in ``choices``."""

    trigrams: frozenset[str] = frozenset()
    choices: tuple[tuple["Query", ...], ...] = ()

    def __bool__(self) -> bool:
        """Return False for the empty query, which matches every document."""
        return bool(self.trigrams or self.choices)

    def __and__(self, other: "Query") -> "Query":
        return Query(self.trigrams | other.trigrams, self.choices + other.choices)

    def mentioned(self) -> set[str]:
        nested_trigrams = (
            subquery.mentioned() for group in self.choices for subquery in group
        )
        return set(self.trigrams).union(*nested_trigrams)

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return a predicate that checks whether an array of trigrams satisfies the query."""
        terms = [
            array_contains(doc_trigrams, trigram) for trigram in sorted(self.trigrams)
        ]
        for group in self.choices:
            terms.append(
                reduce(
                    operator.or_,
                    (subquery.holds_for(doc_trigrams) for subquery in group),
                )
            )
        return reduce(operator.and_, terms, lit(True))


def build_trigram_query(pattern: str) -> Query:
    """Build a prefilter query for the pattern, allowing false positives but no false negatives."""
    try:
        return (
            Query()
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _build_sequence_query(syntax.parse(pattern))
        )
    except re.error:
        return Query()


def build_index(docs: DataFrame) -> DataFrame:
    """Return one posting per document and distinct ``trigram`` (three bytes of lowercased text).

    Save the index sorted by trigram to reuse it across scans. If it is queried without saving,
    Spark pushes the trigram filter below the shuffle, so only the requested postings are built.
    """
    return (
        with_doc_key(docs)
        .select(*DOC_KEY_COLUMNS, lower("text").cast("binary").alias("bytes"))
        .withColumn("at", explode(window_starts(length("bytes"), 3)))
        .select(
            substring("bytes", col("at") + 1, 3).cast("string").alias("trigram"),
            *DOC_KEY_COLUMNS,
        )
        .distinct()
    )


def search_index(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the documents matching any query, with the matching query names in ``satisfied``.

    Postings are grouped by document, so a trigram found in every document does not cause skew.
    """
    query_trigrams = sorted(
        set().union(*(query.mentioned() for query in queries.values()))
    )
    postings = index.filter(col("trigram").isin(query_trigrams))
    names = (
        when(query.holds_for(col("present")), name) for name, query in queries.items()
    )
    satisfied = array_compact(array(*names).cast("array<string>"))
    return (
        postings.groupBy(DOC_KEY_COLUMNS)
        .agg(collect_set("trigram").alias("present"))
        .select(*DOC_KEY_COLUMNS, satisfied.alias("satisfied"))
        .filter(size("satisfied") > 0)
    )


def _build_sequence_query(parts: Sequence) -> Query:
    """Build a query, combining adjacent parts with few expansions to get trigrams spanning them."""
    query, literals = Query(), {""}
    for part in parts:
        expansions = _expand_literals(part)
        if extended := _concat_expansions([literals, expansions]):
            literals = extended
            continue
        query &= _build_or_query(map(_build_literal_query, sorted(literals)))
        literals = expansions or {""}
        if expansions is None:
            query &= _build_nested_query(*part)
    return query & _build_or_query(map(_build_literal_query, sorted(literals)))


def _build_nested_query(opcode, operand) -> Query:
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and operand[0] > 0):
        return _build_sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _build_or_query(map(_build_sequence_query, operand[-1]))
    return Query()


def _build_literal_query(text: str) -> Query:
    return Query(frozenset(text[i : i + 3] for i in range(len(text) - 2)))


def _build_or_query(queries: Iterable[Query]) -> Query:
    subqueries = tuple(queries)
    if not all(subqueries):
        return Query()
    return subqueries[0] if len(subqueries) == 1 else Query(choices=(subqueries,))


def _expand_literals(part: tuple) -> set[str] | None:
    """Return all strings the part can match, lowercased, or None unless they are few and ASCII."""
    opcode, operand = part
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is syntax.RANGE and operand[1] < 128:
        return {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN:
        return _union_expansions(map(_expand_literals, operand))
    if opcode is syntax.SUBPATTERN:
        return _concat_expansions(map(_expand_literals, operand[-1]))
    if opcode is syntax.BRANCH:
        return _union_expansions(
            _concat_expansions(map(_expand_literals, branch)) for branch in operand[-1]
        )
    if opcode in _REPEAT_OPCODES and operand[1] <= _MAX_EXPANSIONS:
        expansions = _concat_expansions(map(_expand_literals, operand[-1]))
        return _union_expansions(
            _concat_expansions([expansions] * n)
            for n in range(operand[0], operand[1] + 1)
        )
    return None


def _concat_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    literals = {""}
    for expansions in parts:
        if expansions is None or len(literals) * len(expansions) > _MAX_EXPANSIONS:
            return None
        literals = {prefix + suffix for prefix in literals for suffix in expansions}
    return literals


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    literals = None if None in alternatives else set().union(*alternatives)
    return literals if literals and len(literals) <= _MAX_EXPANSIONS else None
