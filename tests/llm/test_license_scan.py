"""Tests for the license scan against a brute-force comparison of all blocks and templates."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.samples import (
    ascii_lower,
    documents,
    replace_random_words,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from threadmill.llm.license_scan import find_licenses
from threadmill.llm.license_texts import PHRASES, TEMPLATES


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_licenses(text: str | None, templates, percent: int) -> tuple:
    words = tokenize(text)
    mentions = sorted(
        (start, label)
        for label, phrase in [
            (label, tokenize(phrase_text)) for label, phrase_text in PHRASES
        ]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )
    stride = max(32, *(len(tokenize(template)) for _, template in templates))
    template_bigrams = [
        (label, set(pairwise(tokenize(template)))) for label, template in templates
    ]
    text_bigrams = list(pairwise(words))
    notices = set()
    for start in range(0, len(text_bigrams), stride):
        block = set(text_bigrams[start : start + 2 * stride])
        for label, bigrams in template_bigrams:
            if 100 * len(block & bigrams) >= percent * len(bigrams):
                notices.add((start, label, len(block & bigrams) / len(bigrams)))
    return len(words), tuple(mentions), tuple(sorted(notices))


def assert_matches_brute_force(
    spark, rows, templates=TEMPLATES, percent: int = 80
) -> None:
    result_df = find_licenses(documents(spark, rows), templates, min_percent=percent)
    expected = Counter(
        (doc_id, *brute_force_licenses(text, templates, percent))
        for doc_id, text, _ in rows
    )
    assert rows_of(result_df, "doc_id", "n_words", "mentions", "notices") == expected


def test_matches_brute_force(spark, either_size):
    notices = [
        replace_random_words(text, num_edits, num_edits)
        for _, text in TEMPLATES
        for num_edits in (0, 1, 2)
    ]
    texts = [
        f"{generate_text(n, n)} {text} {generate_text(40, n + 1)}"
        for n, text in enumerate(notices)
    ]
    texts += [
        "Under\nthe MIT-License; CC BY-NC, cc_by_nc",
        "Apache License, Version 2.0",
    ]
    texts += [
        "thunder the mit licenses",
        "under the MİT license",
        "cc by\xa0nc",
        "cc by ncé",
    ]
    texts += [f"{generate_text(50_000, 1)} under the MIT license"]
    assert_matches_brute_force(
        spark,
        make_doc_rows(texts)
        + make_edge_case_rows()
        + [(None, "CC BY NC", None), (0, "CC0 1.0", "a")] * 2,
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_filters_have_no_false_negatives_with_frequent_tokens(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{n}", generate_text(rng.randint(2, 40), n, vocabulary=7)) for n in range(20)
    ]
    texts = [
        generate_text(rng.randint(1, 150), seed + 50, vocabulary=7)
        for seed in range(40)
    ]
    assert_matches_brute_force(spark, make_doc_rows(texts), templates, percent)


def test_labels_wrapped_and_reworded_notice_but_not_similar_license_name(spark):
    notice = dict(TEMPLATES)["isc"].replace(" ", "\n * ").replace("software", "program")
    rows = make_doc_rows([notice, "the general public has a license to use GNU"])
    result_df = find_licenses(documents(spark, rows))
    assert dict(rows_of(result_df, "doc_id", "notices.label").keys()) == {
        0: ("isc",),
        1: (),
    }


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [])
