"""Test each report on a small input against hand-computed results."""

from datetime import date

import pytest

from tests.builders import (
    at,
    make_df,
    make_message,
    post,
    make_sighting,
    collect_tuples,
)
from threadmill import schemas
from threadmill.reports.catalog import REPORTS, get_report_inputs

SCHEMAS = {
    "sightings": schemas.SIGHTINGS_SCHEMA,
    "feeds": schemas.FEEDS_SCHEMA,
    "marks": schemas.MARKS_SCHEMA,
    "messages": schemas.ENVELOPE_SCHEMA,
    "commits": schemas.COMMITS_SCHEMA,
    "posts": schemas.POSTS_SCHEMA,
}
FORUM_URL = "https://www.forum.example"


def day(day_offset: int) -> date:
    """Return the date at a day offset. Day 0 is a Saturday, so weeks start on days -5, 2 and 9."""
    return at(days=day_offset).date()


def make_sighting_on_day(
    post_id: str, day_offset: int, created: float | None = 100.0, **columns
) -> dict:
    return make_sighting(post_id, created, fetched_at=at(days=day_offset), **columns)


def make_post_on_day(post_id: str, day_offset: float, **columns) -> dict:
    return post(
        post_id, **{"subreddit": "a", "created_utc": at(days=day_offset), **columns}
    )


@pytest.fixture
def report(spark):
    def run_report(name: str, **tables: list) -> list[tuple]:
        input_names = get_report_inputs(REPORTS[name])
        return collect_tuples(
            REPORTS[name](*(make_df(spark, SCHEMAS[n], tables[n]) for n in input_names))
        )

    return run_report


def test_mark_health(report):
    watermarks = [
        ("a", 9.0, at()),
        ("a", 5.0, at(days=1)),
        ("a", 5.0, at(days=1)),
        ("a", 4.0, at()),
    ]
    watermarks += [
        ("b", 3.0, at()),
        ("c", 3.0, at()),
        ("d", 3.0, at()),
        ("e", None, at()),
    ]
    latest_created = {"a": 8.0, "b": 3.0, "c": 4.0}
    sightings = [
        make_sighting(name, created, subreddit=name)
        for name, created in latest_created.items()
    ]
    assert report(
        "mark_health", marks=watermarks, feeds=[("a", 1), ("f", 1)], sightings=sightings
    ) == [
        ("a", True, 9, 1, 8, "ahead"),
        ("b", False, 3, 0, 3, "current"),
        ("c", False, 3, 0, 4, "behind"),
        ("d", False, 3, 0, None, "no_posts"),
        ("e", False, None, 0, None, "no_mark"),
        ("f", True, None, 0, None, "no_mark"),
    ]


def test_missed_polls(report):
    sightings = [
        make_sighting_on_day("p", 1),
        make_sighting_on_day("p", 4),
        *(make_sighting_on_day("q", n, subreddit="other") for n in (0, 5)),
    ]
    assert report(
        "missed_polls", sightings=sightings, feeds=[("a", 0), ("silent", 5)]
    ) == [
        ("a", day(0), day(0), 1),
        ("a", day(2), day(3), 2),
        ("a", day(5), day(5), 1),
    ]


def test_unfollowed_communities(report):
    sightings = [
        make_sighting_on_day("p", 0),
        *(make_sighting_on_day("q", n, subreddit="A") for n in (0, 1)),
    ]
    expected = [("A", 1, at(days=1), "a")]
    assert (
        report("unfollowed_communities", sightings=sightings, feeds=[("a", 1)])
        == expected
    )


def test_rank_by_hot_order(report):
    epoch = 1_134_028_003
    sightings = [
        make_sighting("old", epoch, score=100),
        make_sighting("new", epoch + 67_500, score=10),
    ]
    assert report("rank_by_hot_order", sightings=sightings, feeds=[("a", 1)]) == [
        ("a", 1, "new", 10, epoch + 67_500, 2.5, True),
        ("a", 2, "old", 100, epoch, 2, False),
    ]


def test_listing_turnover(report):
    ids_by_day = {0: "pqz", 3: "qr", 4: "p"}
    sightings = [
        make_sighting_on_day(post_id, day_offset)
        for day_offset, ids in ids_by_day.items()
        for post_id in ids
    ]
    assert report("listing_turnover", sightings=sightings, feeds=[("a", 2)]) == [
        ("a", day(0), None, 2, 0, 0),
        ("a", day(3), day(0), 1, 1, 1),
        ("a", day(4), day(3), 1, 0, 2),
    ]


def test_late_posts_dropped_and_lookback_tradeoff(report):
    sightings = [
        make_sighting_on_day("p", 0, 9_000),
        make_sighting_on_day("p", 1, 9_000),
        make_sighting_on_day("late", 1, 5_400),
    ]
    tables = {"sightings": sightings, "feeds": [("a", None)]}
    assert report("late_posts_dropped", **tables) == [
        ("late", "a", day(1), 5_400, 9_000, 3_600)
    ]
    assert report("lookback_tradeoff", **tables) == [
        ("a", 0, 1, 1, 1),
        ("a", 3_600, 2, 1, 1),
        *(("a", seconds, 3, 2, 0) for seconds in (21_600, 86_400, 259_200)),
    ]


def test_fetch_limit_coverage(report):
    sightings = [
        *(make_sighting_on_day(f"p{n}", 0, score=n) for n in range(20)),
        make_sighting_on_day("p0", 1),
    ]
    assert report("fetch_limit_coverage", sightings=sightings) == [
        ("a", 10, 20, 11, 0.55),
        *(("a", limit, 20, 20, 1) for limit in (25, 100, 1_000)),
    ]


def test_score_growth_by_age(report):
    scores = {-1: 99, 0: -2, 5.9: 4, 6: 6, 500: 8}
    created = at().timestamp()
    rows = [
        make_sighting("p", created, score=n, fetched_at=at(hours=age))
        for age, n in scores.items()
    ]
    assert report(
        "score_growth_by_age", sightings=[*rows, *rows, make_sighting("once", created)]
    ) == [
        ("a", 0, 2, 0.125),
        ("a", 6, 1, 0.75),
        ("a", 168, 1, 1),
    ]


def test_post_score_history(report):
    sightings = [
        make_sighting_on_day("p", day_offset, score=score)
        for day_offset, score in enumerate([1, 1, None, 1])
    ]
    assert report("post_score_history", sightings=sightings * 2) == [
        ("p", 1, 1, None, at(), at(days=2), 2),
        ("p", 2, None, None, at(days=2), at(days=3), 1),
        ("p", 3, 1, None, at(days=3), None, 1),
    ]


def test_trending_title_terms(report):
    texts = [
        (1, "old"),
        (2, "OLD new new"),
        (3, "old, new"),
        (8, "old-new rare"),
        (8, "old rare"),
    ]
    posts = [
        make_post_on_day(f"p{n}", day_offset, text=text)
        for n, (day_offset, text) in enumerate(texts)
    ]
    assert report("trending_title_terms", posts=posts) == [
        (day(2), "new", 1, 3, 0, 4),
        (day(2), "old", 2, 4, 1, 2.5),
    ]


def test_message_outcome_and_reconciliation_reports(report):
    messages = [
        make_message(0, post("new", upvotes=2), msg_timestamp=at(days=1)),
        make_message(1, None),
    ]
    messages += [
        make_message(4, post("new", upvotes=1)),
        make_message(5, post("stored")),
    ]
    tables = {"messages": messages, "posts": [post("stored"), post("old")]}
    assert report("message_outcome_counts", **tables) == [
        (day(0), 3, 1, 1, 0, 1),
        (day(1), 1, 0, 0, 1, 0),
    ]
    assert report(
        "reconcile_source_topic_table",
        **tables,
        sightings=[make_sighting_on_day("p", 0)] * 2,
    ) == [
        ("new", 0, 2, False, "pending"),
        ("old", 0, 0, True, "stored_only"),
        ("p", 1, 0, False, "unpublished"),
        ("stored", 0, 1, True, "loaded"),
    ]
    assert report("conflicting_duplicates", **tables) == [
        ("new", 2, 2, 1, 2, at(), at(days=1))
    ]
    assert report("topic_offset_gaps", **tables) == [(0, 2, 3, 2, at(), at())]


def test_publish_delay_percentiles(report):
    delays = enumerate([-0.5, 10, 86_400, 86_401])
    messages = [
        make_message(n, make_post_on_day(f"p{n}", -seconds / 86_400))
        for n, seconds in delays
    ]
    expected = [("a", 4, 10, 86_401, 86_401, 1)]
    assert report("publish_delay_percentiles", messages=messages) == expected


def test_consumer_lag(report):
    seconds_by_offset = {10: 50, 12: 20.5, 15: 30}
    messages = [
        make_message(offset, None, msg_timestamp=at(seconds=s))
        for offset, s in seconds_by_offset.items()
    ]
    commits = [
        (1, "load", 0, 16, at()),
        (2, "load", 0, 11, at()),
        (3, "load", 0, 99, at(days=-1)),
    ]
    commits += [(4, "lost", 0, 17, at()), (5, "new", 1, 3, at())]
    assert report("consumer_lag", messages=messages, commits=commits) == [
        ("load", 0, 11, 16, 2, at(seconds=20.5), 29, False),
        ("load", 1, None, None, 0, None, 0, False),
        ("lost", 0, 17, 16, 0, None, 0, True),
        ("lost", 1, None, None, 0, None, 0, False),
        ("new", 0, None, 16, 3, at(seconds=20.5), 29, False),
        ("new", 1, 3, None, 0, None, 0, False),
    ]


def test_unusual_posting_days(report):
    counts = [4, 5] * 7 + [8, 0, 2]
    posts = [
        make_post_on_day(f"{n} {k}", n)
        for n, count in enumerate(counts)
        for k in range(count)
    ]
    assert report(
        "unusual_posting_days",
        posts=[*posts, make_post_on_day("young", 3, subreddit="b")],
    ) == [
        ("a", day(14), 8, 4.5, 0.5, "spike"),
        ("a", day(15), 0, 5, 0.5, "drop"),
        ("a", day(16), 2, 4.5, 0.5, "normal"),
    ]


def test_posts_column_profile(report):
    posts = [
        post(f"p{n}", author=name) for n, name in enumerate([None, "", "😀😀", "😀😀"])
    ]
    profile = {row[0]: row[1:] for row in report("posts_column_profile", posts=posts)}
    assert (profile["author"], profile["upvotes"]) == (
        (4, 1, 2, 1, 2),
        (4, 4, 0, None, None),
    )


def test_stale_stored_counts(report):
    posts = [make_post_on_day(post_id, 0, upvotes=5) for post_id in "pqrs"]
    sightings = [
        make_sighting_on_day("p", 0, score=99),
        *map(
            lambda post_id, score: make_sighting_on_day(post_id, 1, score=score),
            "pqr",
            (2, 8, 5),
        ),
    ]
    expected = [("a", 3, 2, 0, "p", -3)]
    assert report("stale_stored_counts", posts=posts, sightings=sightings) == expected


def test_community_and_author_activity_reports(report):
    posts = [
        make_post_on_day("p", 0, author="ann", upvotes=-1, num_comments=2),
        make_post_on_day("q", 0.5, author="None", upvotes=4),
        make_post_on_day("r", 6, author="bob", upvotes=9),
        make_post_on_day("s", 7, author="ann"),
    ]
    assert report("community_daily_activity", posts=posts) == [
        ("a", day(0), 2, 1, 3, 2, 2),
        ("a", day(6), 1, 1, 9, 0, 3),
        ("a", day(7), 1, 1, 0, 0, 2),
    ]
    assert [row[1:4] for row in report("top_posts_per_week", posts=posts)] == [
        (day(-5), 1, "q"),
        (day(-5), 2, "p"),
        (day(2), 1, "r"),
        (day(2), 2, "s"),
    ]
    assert report("posting_hour_profile", posts=posts[:2]) == [
        ("all", "*", -1, 2, 1.5),
        ("community", "a", -1, 2, 1.5),
        ("community_hour", "a", 0, 1, -1),
        ("community_hour", "a", 12, 1, 4),
        ("hour", "*", 0, 1, -1),
        ("hour", "*", 12, 1, 4),
    ]
    assert report("author_leaderboard", posts=posts) == [
        ("a", "ann", 2, 2, -1, at(), at(days=7)),
        ("a", "bob", 1, 1, 9, at(days=6), at(days=6)),
    ]
    assert report(
        "author_retention_cohorts",
        posts=[*posts, make_post_on_day("t", 1, author="cy")],
    ) == [
        (day(-5), 0, 2, 2, 1),
        (day(-5), 1, 1, 2, 0.5),
        (day(2), 0, 1, 1, 1),
    ]


def test_external_link_reports(report):
    first_url = "http://WWW.Site.example:80/1"
    second_url = "https://site.example?2"
    link_rows = [
        ("cy", first_url, 2),
        ("bob", first_url, 4),
        ("bob", second_url, None),
        ("ann", second_url, None),
    ]
    link_rows += [("di", f"{FORUM_URL}/p", None), ("ed", "/relative", 1)]
    posts = [
        make_post_on_day(f"p{n}", n, author=author, source_url=link, upvotes=upvotes)
        for n, (author, link, upvotes) in enumerate(link_rows)
    ]
    assert report("source_host_stats", posts=posts) == [
        ("forum.example", 1, 1, 1, None, 0.2),
        ("site.example", 4, 2, 1, 3, 0.8),
    ]
    assert report("reposted_links", posts=posts) == [
        ("p1", first_url, 1, "p0", "p0", 86_400),
        ("p3", second_url, 1, "p2", "p2", 86_400),
    ]
    assert report("link_sharing_groups", posts=posts) == [
        *((author, "ann", 3) for author in ("ann", "bob", "cy")),
        ("di", "di", 1),
        ("ed", "ed", 1),
    ]


def test_extract_body_links(report):
    bodies = ["http://old.example", "(xhttp://a.example). HTTP://b https:// https://c"]
    sightings = [
        make_sighting_on_day("p", day_offset, selftext=body)
        for day_offset, body in enumerate(bodies)
    ]
    assert report("extract_body_links", sightings=sightings) == [
        ("p", 1, "a", "http://a.example)."),
        ("p", 2, "a", "https://c"),
    ]


def test_crosspost_roots(report):
    source_urls = {"p": "out", "q": "p", "r": "q", "x": "y", "y": "x"}
    posts = [
        post(post_id, url=post_id, source_url=source_url)
        for post_id, source_url in source_urls.items()
    ]
    assert report("crosspost_roots", posts=posts) == [
        ("p", None, "p", 0, "out"),
        ("q", "p", "p", 1, "out"),
        ("r", "q", "p", 2, "out"),
        ("x", "y", None, None, None),
        ("y", "x", None, None, None),
    ]
