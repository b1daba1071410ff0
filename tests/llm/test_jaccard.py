"""Test the prefix-tree similarity join against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from threadmill.llm import jaccard, ordered_sets, parcels
from threadmill.llm.jaccard import drop_near_duplicates, find_similar_documents
from threadmill.llm.trie import SetBlock


def get_shingles(text: str | None, n: int) -> set:
    words = samples.split(samples.ascii_lower(text))
    return set(samples.sliding_windows(words, min(n, len(words)))) if words else set()


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(rows, n: int, percent: int) -> Counter:
    shingles = {(doc_id, text): get_shingles(text, n) for doc_id, text, _ in rows}
    components = {doc: {doc} for doc in shingles}
    degrees = Counter()
    for left, right in combinations(shingles, 2):
        if not shingles[left].isdisjoint(shingles[right]) and meets_jaccard_threshold(
            shingles[left], shingles[right], percent
        ):
            degrees.update([left, right])
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def make_expected_row(doc: tuple) -> tuple:
        ids = (doc_id for doc_id, _ in components[doc])
        component_id = min(
            ids, key=lambda doc_id: math.inf if doc_id is None else doc_id
        )
        return doc[0], len(shingles[doc]), component_id, degrees[doc]

    return Counter(make_expected_row((doc_id, text)) for doc_id, text, _ in rows)


def make_corpus() -> list:
    base_text = generate_text(120, seed=1)
    long_text = generate_text(400, seed=2)
    boilerplate = generate_text(12, seed=3)
    texts = [
        replace_random_words(base_text, seed % 5, seed, vocabulary=3)
        for seed in range(70)
    ]
    texts += [
        " ".join(long_text.split()[step * 9 : step * 9 + 200]) for step in range(15)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed % 30, seed + 100)}" for seed in range(40)
    ]
    texts += [
        base_text.upper(),
        "É a b",
        "é a b",
        "é A  b",
        "a b",
        "a b c d",
        "a b c d a b c d",
    ]
    texts += [replace_random_words(generate_text(60_000, seed=902), 300, seed=5)]
    random.Random(0).shuffle(texts)
    return make_doc_rows(texts) + make_edge_case_rows()


@pytest.fixture
def crowded(monkeypatch, as_if_large):
    """Lower the skew thresholds so small groups are treated as hot and split into several blocks."""
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 9)
    monkeypatch.setattr(ordered_sets, "_HOT_DOCUMENTS", 4)
    monkeypatch.setattr(parcels, "_WIDEST_FAN_OUT", 16)


def test_matches_brute_force(spark):
    result_df = find_similar_documents(documents(spark, make_corpus()), n=4, percent=85)
    assert rows_of(result_df) == brute_force_components(make_corpus(), 4, 85)


def test_matches_brute_force_with_hot_ngrams_and_blocked_groups(spark, crowded):
    result_df = find_similar_documents(
        documents(spark, make_corpus()), chunk_bytes=8_000
    )
    assert rows_of(result_df) == brute_force_components(make_corpus(), 5, 80)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    rows = make_doc_rows(" ".join(text) for text in (words, words[:20], words[4:]))
    result_df = find_similar_documents(documents(spark, rows), n=4, percent=85)
    assert sorted(rows_of(result_df)) == [(0, 20, 0, 1), (1, 17, 0, 1), (2, 16, 2, 0)]


def test_keeps_one_row_per_component_and_preserves_schema(spark, crowded):
    rows = [row for row in make_corpus() if row[0] is not None and row[0] != 9_010]
    docs = documents(spark, rows + rows[:30])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = {
        (component_id,) for _, _, component_id, _ in brute_force_components(rows, 5, 80)
    }
    assert rows_of(deduplicated_df, "doc_id") == Counter(expected_ids)


def test_large_near_duplicate_cluster_is_connected_with_linear_work(spark, monkeypatch):
    original_link, row_counts = jaccard._link, []

    def link_spy(nodes, blocked, partner, percent):
        row_counts.append(blocked.withColumn("partner", partner).count())
        return original_link(nodes, blocked, partner, percent)

    monkeypatch.setattr(jaccard, "BLOCK_SETS", 32)
    monkeypatch.setattr(jaccard, "_link", link_spy)
    rows = make_doc_rows(f"{generate_text(40, seed=1)} stamp{i}" for i in range(2_000))
    result_df = find_similar_documents(documents(spark, rows), count_links=False)
    assert rows_of(result_df, "component_id") == {(0,): len(rows)}
    assert sum(row_counts) <= 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(find_similar_documents(documents(spark, [])))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 6), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([30, 60, 85, 100]),
    st.lists(st.booleans(), min_size=7, max_size=7),
)
def test_trie_join_returns_similar_pairs_if_first_shared_symbol_is_owned(
    records, percent, owned_mask
):
    weights = np.array([1, 3, 1, 2, 5, 1, 4])
    sizes = np.array(
        [
            weights[list(symbols)].sum() + num_unshared
            for symbols, num_unshared in records
        ]
    )
    block = SetBlock(
        [np.array(sorted(symbols)) for symbols, _ in records], sizes, weights
    )
    indices = np.arange(len(records))
    matches = block.join(indices, indices, percent, np.array(owned_mask))
    expected = []
    for left, right in combinations(indices, 2):
        shared = sorted(records[left][0] & records[right][0])
        overlap = weights[shared].sum()
        if (
            100 * overlap >= percent * (sizes[left] + sizes[right] - overlap)
            and owned_mask[shared[0]]
        ):
            expected += [(left, right), (right, left)]
    assert sorted(
        (probe, neighbor) for probe, neighbors in matches for neighbor in neighbors
    ) == sorted(expected)
