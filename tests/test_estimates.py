"""Compare estimates with exact counts, on data large enough to make the sketches approximate."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor
from pathlib import Path
from random import Random

import pytest

from tests.awkward import make_edge_case_tables
from tests.builders import at, make_message, post, collect_tuples, values, write_dataset
from threadmill.plans import estimates
from threadmill.reports import sketches
from threadmill.sources.datasets import ForumData


def generate_posts(count: int) -> list[dict]:
    rng = Random(1)
    return [
        post(
            f"n{i}",
            author=rng.choice([None, "None", "bot", *[f"u{rng.randrange(10**4)}"] * 3]),
            subreddit=rng.choice(["large"] * 5 + ["other", None]),
            upvotes=int(rng.paretovariate(0.8)) % 10**6 - 3,
            created_utc=at(days=rng.choice([0, 1, 5, 27, 28, 29, 70])),
            source_url=rng.choice(
                [None, f"rare/{i}", f"hot/{int(rng.paretovariate(0.7))}"]
            ),
        )
        for i in range(count)
    ]


SENT_POSTS = generate_posts(60_000)
STORED_POSTS = SENT_POSTS[:40_000] + make_edge_case_tables()["posts"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    messages = [
        make_message(*entry)
        for entry in enumerate([*SENT_POSTS, None, {"source_url": "x"}])
    ]
    dataset_dir = tmp_path_factory.mktemp("many")
    # Write multiple files so that sketches from multiple tasks have to be merged.
    for part in range(6):
        write_dataset(
            dataset_dir, posts=STORED_POSTS[part::6], topic_messages=messages[part::6]
        )
    return str(dataset_dir)


def group_authors_by_day() -> dict[tuple, list[str]]:
    authors_by_day = defaultdict(list)
    for row in STORED_POSTS:
        has_group_keys = row["subreddit"] is not None and row["created_utc"] is not None
        if has_group_keys and row["author"] not in (None, "None"):
            authors_by_day[row["subreddit"], row["created_utc"].date()].append(
                row["author"]
            )
    return dict(authors_by_day)


def test_distinct_authors(spark, data_dir):
    authors_by_day = group_authors_by_day()
    rows = collect_tuples(estimates.approx_distinct_authors(spark, data_dir))
    assert {row[:2] for row in rows} == authors_by_day.keys()
    for community, day, post_count, estimate_1d, estimate_28d in rows:
        trailing_authors = (
            authors_by_day.get((community, day - timedelta(lag)), ())
            for lag in range(28)
        )
        assert post_count == len(authors_by_day[community, day])
        assert estimate_1d == pytest.approx(
            len(set(authors_by_day[community, day])), rel=0.05
        )
        assert estimate_28d == pytest.approx(
            len(set().union(*trailing_authors)), rel=0.05
        )


def test_daily_sketches_estimate_authors_over_date_range(spark, data_dir):
    start_date = at(days=5).date()
    end_date = at(days=28).date()
    sketches_df = sketches.daily_author_sketches(ForumData(spark, data_dir).posts())
    authors_by_day = group_authors_by_day()
    exact_authors = set().union(
        *(authors_by_day["large", at(days=day).date()] for day in (5, 27, 28))
    )
    estimated_counts = dict(
        collect_tuples(
            sketches.estimate_authors_between(sketches_df, start_date, end_date)
        )
    )
    assert estimated_counts["large"] == pytest.approx(len(exact_authors), rel=0.05)


def test_upvote_quantiles(spark, data_dir):
    upvotes = defaultdict(list)
    for row in STORED_POSTS:
        if row["subreddit"] is not None and row["upvotes"] is not None:
            upvotes[row["subreddit"]].append(row["upvotes"])
    rows = collect_tuples(estimates.approx_upvote_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        name: len(votes) for name, votes in upvotes.items()
    }
    for community, n, *quantiles in rows:
        sorted_upvotes = sorted(upvotes[community])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sorted_upvotes
            assert bisect_left(sorted_upvotes, value) + 1 <= ceil(
                (probability + 0.005) * n
            )
            assert bisect_right(sorted_upvotes, value) >= floor(
                (probability - 0.005) * n
            )


def test_frequent_links(spark, data_dir):
    exact_counts = Counter(row["source_url"] for row in SENT_POSTS if row["source_url"])
    error_bound = exact_counts.total() / 1000
    estimated_counts = dict(
        collect_tuples(estimates.approx_frequent_links(spark, data_dir))
    )
    assert {
        link for link, count in exact_counts.items() if count > 2 * error_bound
    } <= estimated_counts.keys()
    for link, estimate in estimated_counts.items():
        assert exact_counts[link] >= error_bound
        assert abs(estimate - exact_counts[link]) <= error_bound


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    maybe_stored = dict(
        collect_tuples(estimates.approx_stored_id_screen(spark, data_dir))
    )
    assert len(maybe_stored) == len(SENT_POSTS)
    assert all(maybe_stored[row["id"]] for row in SENT_POSTS[:40_000])
    assert sum(maybe_stored[row["id"]] for row in SENT_POSTS[40_000:]) < 0.01 * 20_000


def test_saved_bloom_filter_is_compact_and_supports_incremental_adds(spark, tmp_path):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).selectExpr("string(id) AS id")

    sketches.IdBloomFilter(spark, str(tmp_path)).build(
        make_ids_df(0, 0), capacity=100_000
    )
    bloom_filter = sketches.IdBloomFilter(spark, str(tmp_path))
    assert not any(values(bloom_filter.screen(make_ids_df(0, 100)), "maybe_stored"))
    bloom_filter.add(make_ids_df(0, 50_000))
    bloom_filter.add(make_ids_df(50_000, 100_000))
    assert all(values(bloom_filter.screen(make_ids_df(0, 100_000)), "maybe_stored"))
    files = Path(bloom_filter.saved.location()).glob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 3 * 100_000
