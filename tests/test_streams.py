"""Test that streaming jobs match their equivalent SQL regardless of batching and restarts."""

from collections.abc import Callable
from itertools import batched
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.awkward import make_edge_case_tables
from tests.builders import (
    at,
    make_df,
    append_parquet_file,
    make_message,
    post,
    collect_tuples,
    values,
)
from tests.comparing import assert_same_result, run_sql
from tests.conditions import large_data_paths, delete_last_commit
from threadmill.operators.messages import decode_wire_posts, get_first_messages
from threadmill.plans.catalog import get_equivalent_sql
from threadmill.schemas import ENVELOPE_SCHEMA, SIGHTINGS_SCHEMA
from threadmill.sources.datasets import ForumData
from threadmill.sources.files import stream_parquet
from threadmill.sources.scratch import shared_folder
from threadmill.sources.topics import FileTopic
from threadmill.streaming.alerts import RepostAlerts
from threadmill.streaming.archive import TopicArchive
from threadmill.streaming.extract import ContinuousExtract
from threadmill.streaming.health import TopicHealth
from threadmill.streaming.lateness import LateMessages
from threadmill.streaming.latest import LatestPosts
from threadmill.streaming.load import load_topic
from threadmill.streaming.views import (
    AuthorSessions,
    DeliveryCheck,
    HostWatch,
    HourlyActivity,
)

TABLES = make_edge_case_tables()


def split_into_batches(rows: list[dict], num_batches: int = 3) -> list[list[dict]]:
    """Split rows into batches, preserving offset order. Timestamps remain out of order."""
    return [list(batch) for batch in batched(rows, len(rows) // num_batches + 1)]


def run_with_crash(state_dir: Path, batches: list, run_batch: Callable) -> None:
    """Run once per batch, simulating a crash after the second run's writes so the third replays them."""
    for batch_index, batch in enumerate(batches):
        run_batch(batch)
        if batch_index == 1:
            delete_last_commit(state_dir / "progress")


@pytest.fixture
def state(tmp_path) -> Path:
    return tmp_path / "state"


@pytest.fixture
def send(spark, tmp_path) -> Callable:
    """Provide a function that appends messages to a topic and returns the topic's stream."""

    def send(messages: list[dict]):
        return FileTopic(
            spark, append_parquet_file(tmp_path / "arrived", ENVELOPE_SCHEMA, messages)
        ).read_stream()

    return send


@pytest.fixture
def poll(spark, tmp_path) -> Callable:
    """Provide a function that appends sightings as Parquet and returns a stream of all sightings."""
    return lambda rows: stream_parquet(
        spark,
        SIGHTINGS_SCHEMA,
        append_parquet_file(tmp_path / "polls", SIGHTINGS_SCHEMA, rows),
    )


@pytest.fixture
def expected(awkward_dir) -> Callable:
    return lambda name: run_sql(awkward_dir, get_equivalent_sql(name))


@pytest.mark.parametrize(
    ("view", "name"),
    [
        (LatestPosts, "stream_upsert_latest"),
        (HourlyActivity, "stream_hourly_activity"),
        (HostWatch, "stream_sliding_host_counts"),
        (AuthorSessions, "stream_author_sessions"),
        (LateMessages, "stream_late_messages"),
        (TopicHealth, "stream_topic_health"),
    ],
)
def test_topic_views_match_equivalent_sql(spark, state, send, expected, view, name):
    # The fifth batch is the first to read compacted state.
    batches = split_into_batches(TABLES["topic_messages"], 5)
    run_with_crash(
        state, batches, lambda messages: view(spark, str(state)).run(send(messages))
    )
    assert_same_result(view(spark, str(state)).read(), expected(name))


def test_delivery_check_is_independent_of_stream_arrival_order(
    spark, state, send, poll, expected
):
    def run_batch(batch):
        DeliveryCheck(spark, str(state)).run(poll(batch[0]), send(batch[1]))

    sightings = split_into_batches(TABLES["submissions"], 5)
    messages = split_into_batches(TABLES["topic_messages"], 5)
    run_with_crash(state, list(zip(sightings, messages, strict=True)), run_batch)
    assert_same_result(
        DeliveryCheck(spark, str(state)).read(), expected("stream_delivery_check")
    )


def test_emits_one_alert_per_repost(spark, state, send, expected, awkward_dir):
    def run_batch(messages):
        RepostAlerts(spark, str(state)).run(
            send(messages), ForumData(spark, awkward_dir).posts()
        )

    run_with_crash(state, split_into_batches(TABLES["topic_messages"]), run_batch)
    assert_same_result(
        RepostAlerts(spark, str(state)).read(), expected("stream_repost_alerts")
    )


def test_continuous_extract_persists_watermarks(
    spark, state, poll, expected, awkward_dir, stores
):
    def make_extract_job() -> ContinuousExtract:
        return ContinuousExtract(spark, str(state), stores.topic, stores.marks)

    weekly_batches = [
        [
            row
            for row in TABLES["submissions"]
            if (row["fetched_at"] - at()).days // 7 == week
        ]
        for week in range(3)
    ]
    feeds = ForumData(spark, awkward_dir).feeds()
    run_with_crash(
        state, weekly_batches, lambda rows: make_extract_job().run(poll(rows), feeds)
    )
    published_df = make_extract_job().read()
    assert_same_result(published_df, expected("stream_publish_sightings"))
    assert values(decode_wire_posts(stores.topic.read()), "id") == values(
        published_df, "id"
    )


def test_latest_posts_are_unchanged_by_merge(spark, state, send, expected):
    latest_posts = LatestPosts(spark, str(state))
    for batch_index, messages in enumerate(
        split_into_batches(TABLES["topic_messages"])
    ):
        latest_posts.run(send(messages), merge=batch_index == 0)
    assert_same_result(latest_posts.read(), expected("stream_upsert_latest"))
    with large_data_paths(spark):
        latest_posts.merge()
    assert_same_result(latest_posts.read(), expected("stream_upsert_latest"))


def make_post_message(minute: int, post_id: str | None = None) -> dict:
    payload = post(
        post_id or f"p{minute}", author="ann", created_utc=at(minutes=minute)
    )
    return make_message(minute, payload)


def test_long_session_preserves_start_time(spark, state, send):
    sessions = AuthorSessions(spark, str(state))
    sessions.run(
        send([make_post_message(minute, "redated") for minute in (0, 100, 130, 160)])
    )
    assert sessions.read().isEmpty()
    sessions.run(send([make_post_message(190)]))
    assert collect_tuples(sessions.read()) == [
        ("ann", at(minutes=100), at(minutes=190), 2)
    ]


def test_late_post_merges_two_sessions(spark, state, send):
    sessions = AuthorSessions(spark, str(state))
    sessions.run(send([make_post_message(minute) for minute in (0, 30, 90, 100)]))
    assert values(sessions.read(), "posts") == [2, 2]
    sessions.run(send([make_post_message(60)]))
    assert collect_tuples(sessions.read()) == [("ann", at(), at(minutes=100), 5)]


def test_skewed_author_sessions_span_block_boundaries(spark, state, send, as_if_large):
    sessions = AuthorSessions(spark, str(state))
    session_ranges = [(start, start + 180) for start in range(0, 2_400, 240)]
    minutes = [
        minute for start, end in session_ranges for minute in range(start, end + 1, 30)
    ]
    sessions.run(send([make_post_message(minute) for minute in minutes]))
    sessions.run(send([make_post_message(210)]))
    assert collect_tuples(sessions.read()) == [
        ("ann", at(), at(minutes=420), 15),
        *(
            ("ann", at(minutes=start), at(minutes=end), 7)
            for start, end in session_ranges[2:]
        ),
    ]


def test_batch_of_only_malformed_messages_leaves_view_unchanged(spark, state, send):
    valid_messages = [
        make_message(i, post(f"p{i}", source_url="http://site.example"))
        for i in range(3)
    ]
    hosts = HostWatch(spark, str(state))
    hosts.run(send(valid_messages))
    hosts.run(send([make_message(3, None)]))
    assert (
        collect_tuples(hosts.read(), "host", "posts", "messages")
        == [("site.example", 3, 3)] * 4
    )


def test_skewed_batch_cleans_up_scratch_files(spark, state, send, poll, as_if_large):
    scratch_dir = Path(urlsplit(shared_folder(spark)).path)
    initial_paths = set(scratch_dir.iterdir())
    streams = poll(TABLES["submissions"]), send(TABLES["topic_messages"])
    DeliveryCheck(spark, str(state)).run(*streams)
    assert set(scratch_dir.iterdir()) == initial_paths


def test_archive_stores_messages_exactly_once_and_can_be_loaded(
    spark, send, stores, tmp_path
):
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    for batch_index, messages in enumerate(
        split_into_batches(TABLES["topic_messages"])
    ):
        archive.run(send(messages))
        if batch_index == 1:
            delete_last_commit(archive.progress)
    stream = send([])
    min((tmp_path / "arrived").iterdir()).unlink()
    archive.run(stream)
    source_df = make_df(spark, ENVELOPE_SCHEMA, TABLES["topic_messages"])
    assert collect_tuples(archive.as_topic().read()) == collect_tuples(source_df)
    assert (tmp_path / "archive" / "archive_date=2025-03-01").is_dir()
    load_topic(archive.as_topic(), stores.table, stores.quarantine, stores.progress)
    assert values(stores.table.read(), "id") == values(
        get_first_messages(source_df), "id"
    )
