"""Tests for source mixing against a sequential Sainte-Lague allocation of blocks."""

from collections import Counter, defaultdict

import pytest

from tests.builders import collect_dicts
from tests.llm.samples import (
    documents,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
    split,
)
from threadmill.llm.mixing import (
    MixRules,
    cycling_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
)

RULES = MixRules(block_tokens=50, min_blocks=1, blocks_per_shard=7)


def make_corpus() -> list:
    doc_counts = {"b": 60, "Z": 25, "é": 2, "😀": 14, "～": 6, None: 9}
    rows = [(99, None, "no words")]
    for i, (source, count) in enumerate(doc_counts.items(), 1):
        rows += make_doc_rows(
            (generate_text(20 + 7 * n % 90, n) for n in range(count)), source, 100 * i
        )
    return rows


def sort_sources(sources) -> list:
    return sorted(sources, key=lambda source: (source is None, source))


def compute_targets(rows) -> tuple[dict, Counter]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    weights = {source: i % 3 + 1 for i, source in enumerate(sort_sources(sizes))}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return (
                capped_targets
                | {
                    source: scale * weight
                    for source, weight in uncapped_weights.items()
                },
                sizes,
            )
        capped_targets |= newly_capped


def compute_quotas(rows) -> Counter:
    targets, sizes = compute_targets(rows)
    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sizes.total() / RULES.block_tokens)):
        eligible_sources = [
            s
            for s in sort_sources(sizes)
            if allocated[s] * RULES.block_tokens < 3 * sizes[s]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[selected_source] += 1
        quotas[block_index // RULES.blocks_per_shard, selected_source] += 1
    return quotas


def test_quotas_match_sainte_lague_and_are_filled_by_pieces(spark, either_size):
    mix = plan_mix(documents(spark, make_corpus()), cycling_weights(1, 2, 3), RULES)
    assert {row[:2]: row[2] for row in rows_of(mix.quotas)} == compute_quotas(
        make_corpus()
    )
    blocks = defaultdict(list)
    sampled_tokens = Counter()
    for shard, slot, offset, source, doc_id, start, stop in rows_of(
        mix.pieces
    ).elements():
        blocks[shard, source, slot] += range(offset, offset + stop - start)
        sampled_tokens[doc_id] += stop - start
    assert Counter(key[:2] for key in blocks) == compute_quotas(make_corpus())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in blocks.values()
    )
    partial_blocks = Counter(
        key[1]
        for key, positions in blocks.items()
        if len(positions) < RULES.block_tokens
    )
    assert set(partial_blocks.values()) <= {1}
    assert sampled_tokens == Counter(
        dict(rows_of(mix.documents, "doc_id", "taken").keys())
    )


def test_every_source_meets_its_target_with_edge_case_rows(spark):
    rows = make_corpus() + make_edge_case_rows()
    targets, sizes = compute_targets(rows)
    mix = plan_mix(documents(spark, rows), cycling_weights(1, 2, 3))
    planned_rows = collect_dicts(mix.documents)
    sampled_tokens = Counter()
    expected = Counter((doc_id, len(split(text))) for doc_id, text, _ in rows)
    assert Counter((row["doc_id"], row["size"]) for row in planned_rows) == expected
    for row in planned_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    assert dict(sampled_tokens) == pytest.approx(targets, abs=mix.block_tokens)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def sample_documents(rows, seed: int) -> Counter:
        mix = plan_mix(
            documents(spark, rows), cycling_weights(1, 2, 3), MixRules(seed=seed)
        )
        return rows_of(mix.documents, "doc_id", "taken")

    assert (
        sample_documents(make_corpus()[::-1], 0)
        == sample_documents(make_corpus(), 0)
        != sample_documents(make_corpus(), 1)
    )


def test_repeats_or_drops_whole_documents(spark):
    rows = [
        (n, generate_text(10, n), "a" if n < 16 else None if n < 20 else "out")
        for n in range(24)
    ]
    docs_df = documents(spark, [*rows, (50, "", "a")])
    mixed_df = mix_documents(docs_df, fixed_weights({"a": 1, None: 5}))
    assert mixed_df.dtypes == docs_df.dtypes
    row_counts = rows_of(mixed_df, "doc_id", "text", "source")
    assert set(row_counts) <= set(rows)
    assert Counter((row[2], count) for row, count in row_counts.items()) == {
        ("a", 1): 12,
        (None, 3): 4,
    }


@pytest.mark.parametrize("rows", [[], make_doc_rows([None, " "])])
def test_handles_table_without_words(spark, rows):
    mix = plan_mix(documents(spark, rows), cycling_weights(1, 2, 3))
    assert rows_of(mix.documents, "size", "target", "taken") == Counter(
        [(0, 0.0, 0)] * len(rows)
    )
