"""Compare generic operators with brute-force results on skewed data (one key has over a third of the rows)."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.builders import make_df, collect_tuples, values
from threadmill.operators import joins, overlap
from threadmill.operators.graphs import connected_components, find_roots, page_rank
from threadmill.operators.groups import first_per_key, last_per_key, top_n
from threadmill.operators.joins import HotKeys, lookup, measure, prefilter
from threadmill.operators.quantiles import nearest_rank, get_order_statistics
from threadmill.operators.sequences import (
    least,
    add_row_numbers,
    apply_over_groups,
    total,
)
from threadmill.sources.settings import session_settings

SCHEMA = "key string, place int, value int"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = Random(1)
    keys = ["hot"] * 40 + [f"k{number}" for number in range(60)]
    return [
        (rng.choice(keys), index, rng.choice([None, -5, 0, 3, 900]))
        for index in range(900)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return dict(sorted(groups.items()))


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        values(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_first_and_last_per_key_return_complete_rows(spark, skewed):
    df = make_df(spark, SCHEMA, skewed)
    groups = group_by_key(skewed).values()
    assert collect_tuples(first_per_key(df, ["key"], ["place"])) == [
        group[0] for group in groups
    ]
    assert collect_tuples(last_per_key(df, ["key"], ["place"])) == [
        group[-1] for group in groups
    ]


@pytest.mark.parametrize("n", [3, 5_000])
def test_top_n(spark, skewed, as_if_large, n):
    top_df = top_n(make_df(spark, SCHEMA, skewed), ["key"], [desc("place")], n, "rank")
    assert collect_tuples(top_df, "key", "rank", "place") == [
        (key, rank, row[1])
        for key, group in group_by_key(skewed).items()
        for rank, row in enumerate(group[::-1][:n], start=1)
    ]


def test_running_aggregates(spark, skewed, either_size):
    def add_running_aggregates(subset_df, groups):
        return groups.following(
            groups.preceding(subset_df, before=total("value")), low=least("value")
        )

    df = make_df(spark, SCHEMA, skewed)
    result_df = apply_over_groups(
        df, HotKeys.find(df, ["key"]), ["place"], add_running_aggregates
    )
    assert collect_tuples(result_df, "key", "place", "before", "low") == [
        (
            key,
            row[1],
            sum(value or 0 for *_, value in group[:index]),
            min(
                (value for *_, value in group[index + 1 :] if value is not None),
                default=None,
            ),
        )
        for key, group in group_by_key(skewed).items()
        for index, row in enumerate(group)
    ]


def test_running_aggregate_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large
):
    def add_running_total(subset_df, groups):
        return groups.preceding(subset_df, before=total("value"))

    df = make_df(spark, SCHEMA, skewed)
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = apply_over_groups(
            df, HotKeys.find(df, ["key"]), ["place"], add_running_total
        )
        assert (
            get_max_partition_share(result_df.filter("key = 'hot' AND before > -1e9"))
            < 0.5
        )


def test_only_frequent_keys_are_detected_as_hot(spark):
    df = spark.range(90_000).selectExpr("if(id < 30000, -1, id) AS key")
    hot_keys = HotKeys.find(df, ["key"])
    assert values(df.filter(hot_keys.is_hot()).distinct(), "key") == [-1]
    assert not HotKeys.find(df.filter("key >= 0"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    df = make_df(spark, SCHEMA, [*skewed, (None, -1, 1), (None, -2, 1)])
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    assert collect_tuples(lookup(df, lookup_df, ["key"], how)) == collect_tuples(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_supports_unhashable_columns(spark, skewed, as_if_large):
    df = make_df(spark, SCHEMA, skewed).selectExpr(
        "*", "map(1, value) m", "parse_json('1') v"
    )
    lookup_df = make_df(spark, "key string", [("hot",)])
    assert lookup(df, lookup_df, ["key"]).count() == len(group_by_key(skewed)["hot"])


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = make_df(spark, "key string, label int", [("hot", 1)])
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_share(
                lookup(make_df(spark, SCHEMA, skewed), lookup_df, ["key"])
            )
            < 0.3
        )


def test_salted_lookup_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(3_200, numPartitions=32).selectExpr(
        "if(id < 0, 'rare', 'hot') AS key"
    )
    lookup_df = make_df(spark, "key string, label int", [("hot", 1)])
    with session_settings(spark, NO_COALESCE_CONF):
        assert get_max_partition_share(lookup(duplicates_df, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize(
    ("allowed_bytes", "most_kept"),
    [(10**6, 1_000), (10**4, 1_100), (0, 10_000)],
    ids=["by keys", "by Bloom filter", "not at all"],
)
def test_prefilter_keeps_every_match(spark, monkeypatch, allowed_bytes, most_kept):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", allowed_bytes)
    large_df, keys_df = (
        spark.range(size).selectExpr("string(id) AS id") for size in (10_000, 1_000)
    )
    retained_ids = values(prefilter(large_df, keys_df, measure(keys_df, "id")), "id")
    assert set(map(str, range(1_000))) <= set(retained_ids)
    assert len(retained_ids) <= most_kept


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df, materialized = add_row_numbers(
            make_df(spark, SCHEMA, skewed), ["key", "place"]
        )
    assert materialized.count == len(skewed)
    expected = enumerate(sorted(row[:2] for row in skewed))
    assert collect_tuples(numbered_df, "number", "key", "place") == [
        (n, *row) for n, row in expected
    ]


def test_exact_percentiles_skip_nulls(spark, either_size):
    rng = Random(2)
    numbers = [-(2**63), 2**63 - 1, 0, *range(10**15, 10**15 + 50), *range(-40, 40)]
    rows = [(rng.choice("aaabc"), rng.choice(numbers)) for _ in range(500)] + [
        ("one", 7)
    ]
    positions = {f"p{percent}": nearest_rank(percent) for percent in (1, 50, 95, 100)}
    with_nulls_df = make_df(
        spark, "key string, value long", rows + [("a", None), ("unknown", None)] * 9
    )
    assert collect_tuples(
        get_order_statistics(with_nulls_df, ["key"], **positions)
    ) == [
        (
            key,
            *(
                sorted(group)[ceil(p * len(group) / 100) - 1][1]
                for p in (1, 50, 95, 100)
            ),
        )
        for key, group in group_by_key(rows).items()
    ] + [
        ("unknown", None, None, None, None)
    ]


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark, either_size):
    chain = [(f"c{depth}", f"c{depth - 1}") for depth in range(1, 150)]
    star = [(f"s{number}", "c2") for number in range(100)]
    cycles = [
        ("r0", "r1"),
        ("r1", "r2"),
        ("r2", "r0"),
        ("tail", "r0"),
        ("x", "y"),
        ("y", "x"),
    ]
    parents_df = make_df(spark, "node string, parent string", chain + star + cycles)
    roots_df, _ = find_roots(parents_df, measure(parents_df, "node", "parent"))
    expected = [(node, "c0", int(node[1:])) for node, _ in chain] + [
        (n, "c0", 3) for n, _ in star
    ]
    assert collect_tuples(roots_df, "node", "root", "depth") == sorted(expected)


def test_connected_components(spark):
    rng = Random(3)
    nodes = [f"n{number:03d}" for number in rng.sample(range(200), 200)]
    path = nodes[:120]
    star = nodes[120:198]
    pair = nodes[198:]
    edges = [
        *pairwise(path),
        *((max(star), node) for node in star),
        tuple(pair),
        ("lone", "lone"),
    ]
    components_df = connected_components(
        make_df(spark, "a string, b string", edges * 2)
    )
    expected = [
        (node, min(component))
        for component in (path, star, pair)
        for node in sorted(component)[1:]
    ]
    assert collect_tuples(components_df, "node", "component") == sorted(expected)


def test_page_rank_matches_linear_system_solution(spark):
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 4, (12, 12)) * (1 - np.eye(12, dtype=int))
    weights[:3] = 0
    weights[:, 0] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12
    )
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix.T, np.full(12, 0.15 / 12)
    )

    nodes = [(f"{node:02d}", int(weight)) for node, (weight,) in enumerate(out_weights)]
    edges = [
        (f"{a:02d}", f"{b:02d}", int(weights[a, b])) for a, b in np.argwhere(weights)
    ]
    ranks_df = page_rank(
        make_df(spark, "node string, out_weight long", nodes),
        make_df(spark, "source string, target string, weight long", edges),
    )
    assert [rank for _, rank in collect_tuples(ranks_df)] == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize(
    "short", [1, 4, 100], ids=["all long", "some long", "all short"]
)
def test_nearest_sets_are_exact_for_any_short_profile_threshold(
    spark, monkeypatch, short
):
    monkeypatch.setattr(overlap, "SHORT_PROFILE", short)
    monkeypatch.setattr(overlap, "TILE_CELLS", 60)
    rng = Random(5)
    sets = {
        f"s{n:02d}": {"bot", *map(str, rng.sample(range(30), n % 7))} for n in range(25)
    }
    sets["apart"] = {"hermit"}
    rows = [(name, member) for name, members in sets.items() for member in members]
    nearest_df = overlap.NamedSets(
        make_df(spark, "name string, member string", rows * 2)
    ).nearest(3)

    expected = []
    for name, query_set in sorted(sets.items()):
        candidates = {
            other: members for other, members in sets.items() if other != name
        }
        scored = [
            (-len(query_set & m) / len(query_set | m), other)
            for other, m in candidates.items()
            if query_set & m
        ]
        for rank, (neg_jaccard, other) in enumerate(sorted(scored)[:3], start=1):
            expected.append(
                (name, rank, other, len(query_set & sets[other]), -neg_jaccard)
            )
    assert (
        collect_tuples(nearest_df, "name", "rank", "neighbour", "shared", "jaccard")
        == expected
    )


def test_tile_shuffle_excludes_long_profiles(spark, capsys, monkeypatch):
    monkeypatch.setattr(overlap, "SHORT_PROFILE", 4)
    rows = [(f"s{number}", "bot") for number in range(40)]
    nearest_df = overlap.NamedSets(
        make_df(spark, "name string, member string", rows)
    ).nearest(3)
    nearest_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert any("tile" in columns for columns in shuffle_inputs)
    assert not any("sets" in columns for columns in shuffle_inputs)
