"""Tests for substring deduplication against a reference that compares words instead of hashes."""

import math
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.samples import (
    documents,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
    split,
    sliding_windows,
)
from threadmill.llm import parcels
from threadmill.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows, window_size: int) -> Counter:
    def get_sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_doc_by_ngram = {}
    for doc_id, text, _ in rows:
        for words in sliding_windows(split(text), window_size):
            first_doc_by_ngram[words] = min(
                first_doc_by_ngram.get(words, math.inf), get_sort_key(doc_id)
            )
    results = Counter()
    for doc_id, text, _ in rows:
        words = split(text)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(sliding_windows(words, window_size))
            if first_doc_by_ngram[ngram] < get_sort_key(doc_id)
            for offset in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        intervals = tuple((run[0], run[-1] + 1) for run in runs)
        results[
            doc_id, remaining_words, len(words), len(removed_positions), intervals
        ] += 1
    return results


def run_substring_dedup(spark, rows, window_size: int, **options) -> Counter:
    result_rows = rows_of(
        remove_repeated_passages(documents(spark, rows), window_size, **options)
    )
    return Counter(
        (doc_id, tuple(split(text)), *rest)
        for doc_id, text, *rest in result_rows.elements()
    )


def make_corpus() -> list:
    passage = generate_text(30, seed=1)
    texts = [
        f"{generate_text(n, n + 10)} {passage}\n{generate_text(20 - n, n + 50)}"
        for n in range(20)
    ]
    texts += [f"{passage} x {passage}", " ".join(passage.split()[:12]), passage.upper()]
    texts += ["a " * 40, "b " + "a " * 30 + "c " + "a " * 13]
    texts += [generate_text(300, seed, vocabulary=2) for seed in range(8)]
    return make_doc_rows(reversed(texts))[::-1] + make_edge_case_rows()


def test_matches_brute_force(spark):
    assert run_substring_dedup(spark, make_corpus(), 13) == brute_force_dedup(
        make_corpus(), 13
    )


def test_matches_brute_force_with_small_chunks_multiple_hops_and_shuffle_joins(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(parcels, "_WIDEST_FAN_OUT", 8)
    assert run_substring_dedup(
        spark, make_corpus(), 5, chunk_bytes=1_000
    ) == brute_force_dedup(make_corpus(), 5)


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    rows = make_doc_rows(["a b c", " x\ty\n\na b c\n z", "y a b"])
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert dict(rows_of(result_df, "doc_id", "text").keys()) == {
        0: "a b c",
        1: " x\ty\n\nz",
        2: "",
    }


@pytest.mark.parametrize("rows", [[], make_doc_rows([None, "too short"])])
def test_handles_table_without_full_windows(spark, rows):
    assert run_substring_dedup(spark, rows, 13) == brute_force_dedup(rows, 13)
