"""Detect license notices with an exact set-containment join of text blocks and templates.

A token is a word bigram. Blocks overlap by half, so any passage up to the length of the longest
template falls entirely within one block, regardless of line wrapping. Tokens are sorted by
ascending corpus frequency. A block that contains ``needed`` tokens of a template must pass three
filters, and only blocks that pass are fully compared:

- prefix: it contains one of the template's first ``size - needed + 1`` tokens;
- length: it contains at least ``needed`` tokens from the template vocabulary;
- position: from that shared token on, both sides have at least ``needed`` tokens left.

Only built-in Spark functions are used, and only tokens that occur in a template are shuffled.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from threadmill.functions.rows import evaluate_once
from threadmill.llm.documents import DOC_KEY_COLUMNS, with_doc_key
from threadmill.llm.expressions import (
    ascii_lower,
    window_at,
    window_starts,
    split_words,
)
from threadmill.llm.license_texts import PHRASES, TEMPLATES
from threadmill.llm.staging import materialize
from threadmill.operators.joins import lookup
from threadmill.sources.scratch import Frozen

LabelledTexts = Sequence[tuple[str, str]]

# In lowercased text, matches anything but ASCII control characters, spaces and punctuation.
_WORD_PATTERN = "[a-z0-9\u0080-\U0010ffff]+"
_MIN_STRIDE = 32
_TOKEN_BYTES = 160


@dataclass(frozen=True)
class _TokenizedTemplates:
    """The ``tokens`` of each numbered and labelled template, and bounds on their sizes."""

    tokens: DataFrame
    longest: int
    bytes: int


def find_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_percent: int = 80,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``mentions``, ``notices`` and original ``row``.

    Templates and phrases are (label, text) pairs. A mention is an exact word-sequence match of a
    phrase, with its ``start`` and ``label``. A notice is a block containing at least
    ``min_percent`` of a template's tokens, with the block's ``start``, the ``label`` and the
    matched fraction, ``containment``. Both are sorted by zero-based word offset. Words are runs of
    digits, ASCII letters (case-insensitive) and non-ASCII characters. Long texts are not truncated.

    A null or empty text has no words, mentions or notices. IDs may be null or duplicated: each row
    is evaluated on its own text. Empty input returns no rows, and other columns may have any name.
    """
    tokenized_docs = with_doc_key(docs).withColumn(
        "words", split_words(ascii_lower("text"), _WORD_PATTERN)
    )
    notices = _find_notices(
        tokenized_docs, _tokenize_templates(docs.sparkSession, templates), min_percent
    )
    with_mentions = tokenized_docs.select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        size("words").cast("long").alias("n_words"),
        evaluate_once(
            col("words"), lambda text_words: _find_mentions(text_words, phrases)
        ).alias("mentions"),
        "row",
    )
    return lookup(
        with_mentions, notices.rows, DOC_KEY_COLUMNS, "left", notices.metrics["bytes"]
    ).select(
        "doc_id",
        "n_words",
        "mentions",
        coalesce("notices", array()).alias("notices"),
        "row",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _find_mentions(text_words: Column, phrases: LabelledTexts) -> Column:
    def find_phrase(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return array(*window_at(text_words, start, len(phrase))) == lit(phrase)

        def build_mention(start: Column) -> Column:
            return struct(start.alias("start"), lit(label).alias("label"))

        starts = F.filter(window_starts(size(text_words), len(phrase)), matches_at)
        may_occur = array_contains(text_words, max(reversed(phrase), key=len))
        return when(may_occur, transform(starts, build_mention)).otherwise(array())

    empty_mentions = array().cast("array<struct<start: int, label: string>>")
    mentions = (find_phrase(label, _tokenize(text)) for label, text in phrases)
    return sort_array(concat(empty_mentions, *mentions))


def _tokenize_templates(
    spark: SparkSession, templates: LabelledTexts
) -> _TokenizedTemplates:
    tokenized = [(label, _tokenize(text)) for label, text in templates]
    lengths = [len(template_words) for _, template_words in tokenized]
    if min(lengths, default=0) < 2:
        raise ValueError("There must be templates, each of at least two words")
    records = []
    for template_id, (label, template_words) in enumerate(tokenized):
        bigrams = sorted(set(map(" ".join, pairwise(template_words))))
        records.append(
            {
                "template": template_id,
                "label": label,
                "size": len(bigrams),
                "tokens": bigrams,
            }
        )
    schema = (
        "array<struct<template: int, label: string, size: int, tokens: array<string>>>"
    )
    rows = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(records)), schema))
    )
    tokens = rows.select("template", "label", "size", explode("tokens").alias("token"))
    return _TokenizedTemplates(tokens, max(lengths), sum(lengths) * _TOKEN_BYTES)


def _find_notices(
    docs: DataFrame, templates: _TokenizedTemplates, min_percent: int
) -> Frozen:
    stride = max(templates.longest, _MIN_STRIDE)
    with materialize(_extract_block_tokens(docs, templates, stride)) as block_tokens:
        frequencies = block_tokens.rows.groupBy("token").agg(
            count("*").alias("frequency")
        )

        def collect_sorted_tokens(
            tokens: DataFrame, keys: list[str], output_col: str
        ) -> DataFrame:
            with_frequency = lookup(
                tokens, frequencies, ["token"], "left", templates.bytes
            )
            sort_key = struct(zeroifnull("frequency").alias("frequency"), "token")
            return with_frequency.groupBy(keys).agg(
                sort_array(collect_list(sort_key))["token"].alias(output_col)
            )

        matches = _containment_join(
            collect_sorted_tokens(
                block_tokens.rows, [*DOC_KEY_COLUMNS, "block"], "tokens"
            ),
            collect_sorted_tokens(
                templates.tokens, ["template", "label", "size"], "template_tokens"
            ),
            templates.bytes,
            min_percent,
        )
        notice = struct((col("block") * stride).alias("start"), "label", "containment")
        notices = sort_array(collect_set(notice)).alias("notices")
        estimated_bytes = zeroifnull(F.sum(64 * size("notices") + 96))
        return materialize(
            matches.groupBy(DOC_KEY_COLUMNS).agg(notices), bytes=estimated_bytes
        )


def _extract_block_tokens(
    docs: DataFrame, templates: _TokenizedTemplates, stride: int
) -> DataFrame:
    """Return the distinct template tokens in each block. A block starts every ``stride`` words."""
    position = col("at")
    tokens = docs.withColumn("at", explode(window_starts(size("words"), 2))).select(
        *DOC_KEY_COLUMNS,
        position,
        concat_ws(" ", *window_at("words", position, 2)).alias("token"),
    )
    matched_tokens = lookup(
        tokens, templates.tokens, ["token"], "left_semi", templates.bytes
    )
    last_block = floor(position / stride)
    block = explode(sequence(greatest(last_block - 1, lit(0)), last_block)).alias(
        "block"
    )
    return matched_tokens.select(*DOC_KEY_COLUMNS, block, "token").distinct()


def _containment_join(
    blocks: DataFrame, templates: DataFrame, template_bytes: int, min_percent: int
) -> DataFrame:
    """Return block-template pairs with sufficient ``containment``, once per shared prefix token."""
    min_overlap = expr(f"(size * {min_percent} + 99) DIV 100")
    prefix = F.slice("template_tokens", 1, (col("size") - min_overlap + 1).cast("int"))
    prefixes = templates.select(
        "template", min_overlap.alias("needed"), explode(prefix).alias("token")
    )
    probes = blocks.select("*", posexplode("tokens").alias("place", "token"))
    candidates = (
        lookup(probes, prefixes, ["token"], table_bytes=template_bytes)
        .filter(size("tokens") >= col("needed"))
        .filter(size("tokens") - col("place") >= col("needed"))
    )
    overlap = size(array_intersect("tokens", "template_tokens"))
    return (
        lookup(candidates, templates, ["template"], table_bytes=template_bytes)
        .filter(overlap >= col("needed"))
        .withColumn("containment", overlap / col("size"))
    )
