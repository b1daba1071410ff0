"""Test the SimHash search against a brute-force reference that fingerprints windows from scratch."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from tests.builders import make_df
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
    sliding_windows,
)
from threadmill.llm.decontamination import (
    SimHashConfig,
    drop_contaminated,
    find_benchmark_items,
    hamming_join,
)
from threadmill.operators import bloom, joins

COMMON_PHRASE = "which of the following is true"
BENCHMARK_ITEMS = [
    generate_text(num_words, seed=num_words) for num_words in (3, 14, 25, 40, 300)
]
BENCHMARK_ITEMS += [
    f"{COMMON_PHRASE} {generate_text(12, seed)}" for seed in range(500, 506)
]
BENCHMARK_ITEMS += [BENCHMARK_ITEMS[2], "go go go go go stop", "too short", "", None]


def benchmark(spark, texts=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def get_shingles(text: str | None) -> list[tuple]:
    return sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), 3)


def brute_force_matches(spark, rows, config: SimHashConfig) -> Counter:
    distinct_items = [
        get_shingles(text) for text in set(BENCHMARK_ITEMS) if get_shingles(text)
    ]
    doc_freq = Counter(shingle for item in distinct_items for shingle in set(item))
    shingles_df = make_df(spark, "a string, b string, c string", list(doc_freq))
    hashes = {
        row[:3]: row[3]
        for row in rows_of(shingles_df.selectExpr("*", "xxhash64(a, b, c)"))
    }

    def idf_weight(shingle: tuple) -> int:
        return (len(distinct_items) // doc_freq.get(shingle, 1)).bit_length()

    def simhash(shingles: list) -> list[bool]:
        weighted_hashes = [
            (hashes[shingle], idf_weight(shingle))
            for shingle in shingles
            if shingle in hashes
        ]
        return [
            sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
            for bit in range(64)
        ]

    def find_best_match(shingles: list, item: list) -> list[tuple]:
        candidates = []
        for start in (i for i, shingle in enumerate(shingles) if shingle in hashes):
            window = shingles[start : start + len(item)]
            intersection = Counter(window) & Counter(item)
            union = Counter(window) | Counter(item)
            similarity = sum(map(idf_weight, intersection.elements())) / sum(
                map(idf_weight, union.elements())
            )
            if similarity >= config.min_similarity:
                distance = sum(a != b for a, b in zip(simhash(window), simhash(item)))
                if distance <= config.radius:
                    candidates.append((start, len(window) + 2, similarity, distance))
        return sorted(candidates, key=lambda match: -match[2])[:1]

    def find_matches(shingles: list) -> tuple:
        items = [
            (item_id, get_shingles(text))
            for item_id, text in enumerate(BENCHMARK_ITEMS)
            if get_shingles(text)
        ]
        return tuple(
            (item_id, *match)
            for item_id, item in items
            for match in find_best_match(shingles, item)
        )

    return Counter(
        (doc_id, find_matches(get_shingles(text))) for doc_id, text, _ in rows
    )


def test_matches_brute_force(spark, either_size):
    snippets = [
        replace_random_words(item, num_edits, num_edits)
        for item in BENCHMARK_ITEMS[1:4]
        for num_edits in range(6)
    ]
    snippets += [
        BENCHMARK_ITEMS[0],
        replace_random_words(BENCHMARK_ITEMS[4], 20, 1),
        BENCHMARK_ITEMS[5],
        COMMON_PHRASE,
        "go " * 9 + "stop",
    ]
    texts = [
        f"{generate_text(245, n + 600)} {text} {generate_text(n, n + 700)}"
        for n, text in enumerate(snippets)
    ]
    texts += [
        " ".join(BENCHMARK_ITEMS[3].split()[:30]),
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[1]}",
    ]
    rows = (
        make_doc_rows(texts)
        + make_edge_case_rows()
        + [(None, BENCHMARK_ITEMS[1], None), (0, texts[0], "a")]
    )
    result_df = find_benchmark_items(documents(spark, rows), benchmark(spark))
    assert rows_of(result_df, "doc_id", "matches") == brute_force_matches(
        spark, rows, SimHashConfig()
    )


def test_default_radius_achieves_90_percent_recall_on_edited_items(spark):
    items = [
        item for item in BENCHMARK_ITEMS[1:4] + BENCHMARK_ITEMS[5:11] for _ in range(30)
    ]
    snippets = [
        replace_random_words(item, 1 + seed % 5, seed + 1_000)
        for seed, item in enumerate(items)
    ]
    rows = make_doc_rows(
        f"{generate_text(9, n + 2_000)} {text} {generate_text(9, 1)}"
        for n, text in enumerate(snippets)
    )

    def get_doc_item_pairs(results: Counter) -> set[tuple]:
        return {(doc_id, match[0]) for doc_id, matches in results for match in matches}

    similar_pairs = get_doc_item_pairs(
        brute_force_matches(spark, rows, SimHashConfig(radius=64))
    )
    result_df = find_benchmark_items(documents(spark, rows), benchmark(spark))
    detected_pairs = get_doc_item_pairs(rows_of(result_df, "doc_id", "matches"))
    assert detected_pairs <= similar_pairs and len(similar_pairs) > 100
    assert len(detected_pairs) >= 0.9 * len(similar_pairs)


def test_drops_reformatted_and_lightly_edited_items_and_keeps_clean_rows(spark):
    reformatted = BENCHMARK_ITEMS[3].upper().replace(" ", ",\n ")
    contaminated = [
        f"{generate_text(50_000, 1)} {BENCHMARK_ITEMS[1]}",
        f"({reformatted})",
        replace_random_words(BENCHMARK_ITEMS[3], 1, 2),
    ]
    clean = [
        generate_text(200, 5),
        f"{COMMON_PHRASE} {generate_text(12, 4)}",
        None,
        "too short",
    ]
    docs = documents(spark, make_doc_rows(clean + contaminated))
    result_df = drop_contaminated(docs, benchmark(spark))
    assert result_df.dtypes == docs.dtypes
    assert rows_of(result_df, "doc_id", "matches") == Counter(
        (n, "theirs") for n in range(len(clean))
    )


def test_finds_long_item_at_correct_offset(spark):
    article = generate_text(1_500, seed=7)
    docs = documents(
        spark,
        make_doc_rows(
            [
                f"{generate_text(80, 8)} {article} {generate_text(80, 9)}",
                generate_text(1_500, 6),
            ]
        ),
    )
    result_df = find_benchmark_items(docs, benchmark(spark, [article]))
    assert sorted(rows_of(result_df, "doc_id", "matches")) == [
        (0, ((0, 80, 1_500, 1.0, 0),)),
        (1, ()),
    ]


def test_bloom_filter_fallback_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4_096)
    texts = [
        f"{generate_text(90, n)} {replace_random_words(item, 1, n)}"
        for n, item in enumerate(BENCHMARK_ITEMS[1:7])
    ]
    rows = make_doc_rows(texts) + make_edge_case_rows()
    with patch.object(bloom, "summarise", wraps=bloom.summarise) as summarise_spy:
        result_df = find_benchmark_items(documents(spark, rows), benchmark(spark))
    assert summarise_spy.called
    assert rows_of(result_df, "doc_id", "matches") == brute_force_matches(
        spark, rows, SimHashConfig()
    )


@pytest.mark.parametrize("radius, blocks", [(14, 5), (3, 4), (9, 8)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(10)]
    probes = [
        item ^ sum(1 << bit for bit in flipped_bits)
        for item in items
        for num_flips in range(radius + 3)
        for flipped_bits in (
            rng.sample(range(64), num_flips),
            range(num_flips),
            range(64 - num_flips, 64),
        )
    ]

    def make_fingerprint_df(id_col: str, fingerprints: list[int]):
        rows = [(row_id, 7, value - 2**63) for row_id, value in enumerate(fingerprints)]
        return make_df(spark, f"{id_col} long, span int, fingerprint long", rows)

    config = SimHashConfig(radius=radius, blocks=blocks)
    result_df = hamming_join(
        make_fingerprint_df("probe", probes),
        make_fingerprint_df("item", items),
        len(items),
        config,
    )
    assert rows_of(result_df, "probe", "item", "distance") == Counter(
        (p, i, (probe ^ item).bit_count())
        for p, probe in enumerate(probes)
        for i, item in enumerate(items)
        if (probe ^ item).bit_count() <= radius
    )


def test_empty_benchmark_flags_no_rows(spark):
    result_df = find_benchmark_items(
        documents(spark, make_doc_rows(BENCHMARK_ITEMS[:2])), benchmark(spark, [])
    )
    assert sorted(rows_of(result_df, "doc_id", "contaminated")) == [
        (0, False),
        (1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(find_benchmark_items(documents(spark, []), benchmark(spark)))
