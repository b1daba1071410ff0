"""Scan documents for credentials, using a trigram index to prefilter the candidates for each rule.

Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from threadmill.functions.rows import evaluate_once
from threadmill.llm.documents import DOC_KEY_COLUMNS, with_doc_key
from threadmill.llm.expressions import running_totals
from threadmill.llm.staging import materialize
from threadmill.llm.trigrams import build_index, build_trigram_query, search_index
from threadmill.operators.joins import estimate_broadcast_bytes, lookup


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression that must not match the empty string.

    Non-overlapping matches are found left to right, then dropped if their capture ``group`` is
    shorter than ``min_length`` characters. A span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "authorization", r"(?i:authorization: (?:bearer|basic)) [\w.+/=~-]{16,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{4,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, the credential ``spans`` and the original ``row`` for each input row.

    A span has ``start``, ``stop`` and ``kind``, with zero-based code point offsets and an exclusive
    stop. Spans are sorted by start, then by rule order; spans from different rules may overlap. A
    rule runs only on texts that match its trigram query, or on all texts if it requires no
    trigrams, so the result is the same as a full scan with every rule. ``index`` may be a saved
    ``build_index`` result for the same documents.

    Null or empty text has no spans. IDs may be null or duplicated, as rows are scanned
    independently. Empty input returns no rows, and other columns may have any name.
    """
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("There must be rules, each of a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    candidates = materialize(
        search_index(build_index(docs) if index is None else index, queries),
        bytes=2 * estimate_broadcast_bytes("satisfied"),
    )
    joined = lookup(
        with_doc_key(docs),
        candidates.rows,
        DOC_KEY_COLUMNS,
        "left",
        candidates.metrics["bytes"],
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("satisfied", rule.kind)
            if rule.kind in queries
            else lit(True)
        )
        has_match = is_candidate & col("text").rlike(rule.pattern)
        return when(has_match, _find_match_spans(col("text"), rule_id, rule)).otherwise(
            array()
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(lit([rule.kind for rule in rules]), span["rule"])
        return span.withField("kind", kind).dropFields("rule")

    spans = sort_array(
        concat(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    return joined.select("doc_id", transform(spans, resolve_kind).alias("spans"), "row")


def _find_match_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's spans, with end offsets from the cumulative sum of gap and match lengths."""

    def group_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), F.length)

    def build_span(stop: Column, length: Column) -> Column:
        start = (stop - length).alias("start")
        return struct(start, lit(rule_id).alias("rule"), stop.alias("stop"))

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(match_lengths))
        offset_deltas = zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        return zip_with(
            evaluate_once(offset_deltas, running_totals), match_lengths, build_span
        )

    spans = evaluate_once(group_lengths(0), locate_matches)
    if (rule.group, rule.min_length) == (0, 1):
        return spans
    masked_spans = zip_with(
        spans, group_lengths(rule.group), lambda s, n: when(n >= rule.min_length, s)
    )
    return array_compact(masked_spans)
