"""Quality filtering based on per-document metrics and per-host boilerplate line detection.

Uses only built-in Spark functions. Only line hashes are shuffled to count line frequencies.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.functions.rows import evaluate_once
from threadmill.llm.documents import null_to_empty
from threadmill.llm.expressions import (
    NOT_WHITE_SPACE,
    window_at,
    window_starts,
    split_words,
)
from threadmill.llm.recurring import find_recurring_parts
from threadmill.llm.staging import materialize
from threadmill.operators.joins import estimate_broadcast_bytes, lookup
from threadmill.sources.scratch import Frozen

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_TEXT_KEY = ["host", "content"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    documents and in more than ``max_line_share`` of them. Paragraphs (lines of at least
    ``paragraph_chars``) use the more lenient ``max_paragraph_share``: they usually recur because an
    article was duplicated, and removing every occurrence would leave no copy at all.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.002
    max_paragraph_share: float = 0.05
    paragraph_chars: int = 160
    max_removed_percent: int = 50


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Compute document metrics, remove per-host boilerplate lines and apply the quality rules.

    Returns for each input row:

    - ``doc_id``, ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: the text passed the base checks and lost at most ``max_removed_percent`` of its
      length to boilerplate removal;
    - ``n_removed_lines``, ``removed_chars``, the cleaned ``text``, and the input ``row``.

    Words are split on ASCII whitespace and lines on line feeds. Lines are compared after
    lowercasing and normalizing numbers and whitespace. Blank lines are never removed.

    Documents with identical text are counted once and get identical results, so duplicate texts or
    rows do not create boilerplate. Ids are not used and may be null. Null text is treated as empty
    and fails; a null host is treated as its own host. Long texts are processed in full, in
    O(n log n). Empty input returns no rows, and other columns may have any name.
    """
    texts = docs.select(
        struct("*").alias("row"),
        "doc_id",
        null_to_empty("text").alias("text"),
        xxhash64(host).alias("host"),
        unhex(md5(null_to_empty("text"))).alias("content"),
    )
    boilerplate = _find_boilerplate_lines(texts, rules)
    metrics_df = texts.withColumns(
        {
            "base": _compute_metrics(col("text"), rules),
            "chars": length("text").cast("long"),
        }
    )
    joined_df = lookup(
        metrics_df, boilerplate.rows, _TEXT_KEY, "left", boilerplate.metrics["bytes"]
    )
    removed_chars = zeroifnull("removed_chars")
    exceeds_removal_limit = 100 * removed_chars > rules.max_removed_percent * col(
        "chars"
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return joined_df.select(
        "doc_id",
        *(col("base")[name].alias(name) for name in metric_names),
        col("base.failed").alias("base_failed"),
        (~col("base.failed") & ~exceeds_removal_limit).alias("kept"),
        zeroifnull(array_size("numbers")).cast("long").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        _remove_lines(col("text"), col("numbers")).alias("text"),
        "row",
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with boilerplate lines removed.

    All columns are preserved. If present, ``n_chars`` is updated to the cleaned text length.
    """
    cleaned = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", length("text").cast("long"))
    return (
        assess_quality(docs, rules, host)
        .filter("kept")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> Frozen:
    """Return the boilerplate line ``numbers`` and their total length for each text that has any."""
    with (
        materialize(_hash_lines(texts, rules)) as lines,
        _find_frequent_lines(lines.rows, rules) as frequent,
    ):
        boilerplate_lines = lookup(
            lines.rows,
            frequent.rows,
            ["host", "part"],
            "left_semi",
            frequent.metrics["bytes"],
        )
        removals_by_text = (
            boilerplate_lines.select(*_TEXT_KEY, "number", "chars")
            .distinct()
            .groupBy(_TEXT_KEY)
            .agg(
                collect_list("number").alias("numbers"),
                F.sum("chars").alias("removed_chars"),
            )
        )
        size_bytes = estimate_broadcast_bytes() + zeroifnull(
            F.sum(4 * size("numbers") + 64)
        )
        return materialize(removals_by_text, bytes=size_bytes)


def _hash_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    lines = texts.select(
        *_TEXT_KEY, posexplode(split("text", "\n")).alias("number", "raw")
    )
    digits_masked = regexp_replace(lower("raw"), "[0-9]+", "0")
    normalized = trim(regexp_replace(digits_masked, r"\s\s+|[\t-\r]", " "))
    return (
        lines.filter(col("raw").rlike(NOT_WHITE_SPACE))
        .withColumn("normal", normalized)
        .select(
            *_TEXT_KEY,
            "number",
            length("raw").alias("chars"),
            xxhash64("normal").alias("part"),
            (length("normal") >= rules.paragraph_chars).alias("is_paragraph"),
        )
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> Frozen:
    max_share = when(col("is_paragraph"), rules.max_paragraph_share).otherwise(
        rules.max_line_share
    )
    occurrences = lines.select(*_TEXT_KEY, "part", max_share.alias("max_share"))
    return find_recurring_parts(occurrences, rules.max_line_documents)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_idx = array_except(window_starts(size(lines), 1), line_numbers)
        return array_join(transform(remaining_idx, lambda i: get(lines, i)), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining)
    )


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE)
    )

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                non_blank_lines, lambda x: size(x) - size(array_distinct(x))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def add_failed_flag(counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        return counts.withField(
            "failed", (counts["n_words"] < rules.min_words) | is_repetitive
        )

    return evaluate_once(
        evaluate_once(split_words(text), compute_counts), add_failed_flag
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as longs, with the hash in the high bits and the start position in the low
    bits. Only those with equal hashes are compared by their words.
    """

    def encode_ngram(start: Column) -> Column:
        digest = F.hash(*window_at(words, start, _REPEAT_WINDOW))
        return shiftleft(digest.cast("long"), 32) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(" ", *window_at(words, start, _REPEAT_WINDOW))
        positions = sequence(start, start + _REPEAT_WINDOW - 1)
        return struct(ngram.alias("window"), positions.alias("covered"))

    encoded_ngrams = transform(window_starts(size(words), _REPEAT_WINDOW), encode_ngram)
    candidates = _filter_tied_values(
        encoded_ngrams, lambda encoded: shiftright(encoded, 32)
    )
    duplicates = _filter_tied_values(
        transform(candidates, decode_ngram), lambda entry: entry["window"]
    )
    return size(array_distinct(flatten(duplicates["covered"])))


def _filter_tied_values(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return evaluate_once(sort_array(values), filter_sorted)
