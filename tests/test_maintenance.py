"""Test that corrections and exports preserve unaffected data and are safe to rerun."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import (
    at,
    make_df,
    make_message,
    post,
    make_sighting,
    collect_tuples,
    values,
)
from tests.conditions import StoreUnavailableError, fail_next_calls
from threadmill.jobs import corrections, exports
from threadmill.jobs.load import load_messages
from threadmill.jobs.reporting import ReportingTables
from threadmill.schemas import ENVELOPE_SCHEMA, POSTS_SCHEMA, SIGHTINGS_SCHEMA
from threadmill.sources.datasets import ForumData
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.stores import Stores
from threadmill.sources.tables import ParquetPostsTable

STORED_POSTS = [
    post("a", author="ann", upvotes=1, num_comments=2, url="kept"),
    post("b", author="ann", upvotes=5, created_utc=at()),
]


@pytest.fixture
def table(spark, stores):
    stores.table.append(make_df(spark, POSTS_SCHEMA, STORED_POSTS))
    return stores.table


def assert_table_equals(table, expected_rows: list[dict]) -> None:
    assert collect_tuples(table.read()) == collect_tuples(
        make_df(table.spark, POSTS_SCHEMA, expected_rows)
    )


def test_erase_authors_changes_only_author_and_is_idempotent(spark, table):
    rows = [
        make_sighting("a"),
        make_sighting("b"),
        make_sighting("b", author="ann", fetched_at=at(days=1)),
    ]
    sightings_df = make_df(spark, SIGHTINGS_SCHEMA, rows)
    assert corrections.erase_authors(table, sightings_df).counts == {"erased": 1}
    assert corrections.erase_authors(table, sightings_df).counts == {"erased": 0}
    assert_table_equals(table, [STORED_POSTS[0] | {"author": "None"}, STORED_POSTS[1]])
    assert table.version() == 2


def test_creation_time_backfill_prefers_topic_and_preserves_existing_values(
    spark, table
):
    messages = [make_message(0, post("a", created_utc=at(hours=1).timestamp()))]
    sightings_df = make_df(
        spark, SIGHTINGS_SCHEMA, [make_sighting("a"), make_sighting("b")]
    )
    changes = corrections.backfill_creation_times(
        table, make_df(spark, ENVELOPE_SCHEMA, messages), sightings_df
    )
    assert changes.counts == {"topic": 1, "submissions": 0, "none": 0}
    assert_table_equals(
        table, [STORED_POSTS[0] | {"created_utc": at(hours=1)}, STORED_POSTS[1]]
    )


def test_merge_sightings_is_idempotent(spark, table, tmp_path):
    rows = [
        make_sighting("a", score=-3),
        make_sighting("new", None),
        make_sighting("untitled", title=None),
    ]
    sightings_df = make_df(spark, SIGHTINGS_SCHEMA, rows)
    quarantine = Quarantine.for_sightings(spark, str(tmp_path / "rejects"))
    first_run, second_run = (
        corrections.merge_sightings(table, sightings_df, quarantine) for _ in range(2)
    )
    assert first_run.counts == {"updated": 1, "inserted": 1, "rejected": 1}
    assert second_run.counts == {"updated": 0, "inserted": 0, "rejected": 1}
    inserted_post = post("new", author="None", subreddit="a", upvotes=1, downvotes=0)
    assert_table_equals(
        table, [STORED_POSTS[0] | {"upvotes": -3}, STORED_POSTS[1], inserted_post]
    )
    assert values(quarantine.read(), "id") == ["untitled"]


def test_correction_rewrites_only_affected_files(spark, tmp_path, either_size):
    table = ParquetPostsTable(spark, str(tmp_path / "a table"))
    rows = [post(f"p{i}", author="ann") for i in range(40)]
    table.replace(make_df(spark, POSTS_SCHEMA, rows).repartition(10))
    for i in (3, 4):
        files_before = set(table.read().inputFiles())
        corrections.erase_authors(
            table, make_df(spark, SIGHTINGS_SCHEMA, [make_sighting(f"p{i}")])
        )
        files_after = set(table.read().inputFiles())
        assert len(files_before - files_after) == len(files_after - files_before) == 1
        rows[i]["author"] = "None"
    for superseded_path in map(Path, table.superseded()):
        for part_file in (
            superseded_path.glob("*.parquet")
            if superseded_path.is_dir()
            else [superseded_path]
        ):
            part_file.unlink()
    assert len(list(tmp_path.rglob("*.parquet"))) == 10
    assert_table_equals(table, rows)


def test_failed_correction_leaves_table_unchanged(table):
    def failing_transform(posts_df):
        return posts_df.withColumn("text", raise_error("disk full").cast("string"))

    with pytest.raises(Exception, match="disk full"):
        table.revise(table.read().select("id"), failing_transform)
    assert_table_equals(table, STORED_POSTS)


def test_surrogate_keys_are_stable_and_complete_after_failure(
    spark, tmp_path, either_size
):
    first_batch = [
        post("a", author="ann", subreddit=""),
        post("b", author="None", source_url="x"),
    ]
    second_batch = [
        post("c", author="Ann", subreddit="", source_url="x "),
        post("d", author="ann"),
    ]
    reporting = ReportingTables(spark, str(tmp_path))
    assert reporting.extend(make_df(spark, POSTS_SCHEMA, first_batch)) == 2
    fail_next_calls(reporting.dimensions["source_url"], "append")
    with pytest.raises(StoreUnavailableError):
        reporting.extend(make_df(spark, POSTS_SCHEMA, first_batch + second_batch))
    assert [
        reporting.extend(make_df(spark, POSTS_SCHEMA, first_batch + second_batch))
        for _ in range(2)
    ] == [2, 0]
    assert collect_tuples(
        reporting.read().drop("created_utc", "upvotes", "num_comments")
    ) == [
        ("a", 1, "", 1, "ann", None, None, 1),
        ("b", None, None, None, None, 1, "x", 1),
        ("c", 1, "", 2, "Ann", 2, "x ", 2),
        ("d", None, None, 1, "ann", None, None, 2),
    ]


def test_table_compaction_preserves_rows_in_single_file(table):
    assert len(table.read().inputFiles()) > 1
    exports.compact_table(table)
    assert len(table.read().inputFiles()) == 1
    assert_table_equals(table, STORED_POSTS)


def test_export_is_partitioned_by_date_and_fully_overwritten(table, tmp_path):
    path = str(tmp_path / "export")
    export = exports.export_by_date(table.read(), path)
    assert sorted(
        partition_dir.name for partition_dir in Path(export.location()).glob("*=*")
    ) == [
        "created_date=2025-03-01",
        "created_date=__HIVE_DEFAULT_PARTITION__",
    ]
    exports.export_by_date(table.read().filter("id = 'a'"), path)
    assert collect_tuples(export.read(), "id", "created_date", "date_text") == [
        ("a", None, None)
    ]


def test_table_round_trips_through_republish_and_load(spark, awkward_dir, stores):
    posts_df = ForumData(spark, awkward_dir).posts()
    assert exports.republish(posts_df, stores.topic) == posts_df.count()
    load_messages(stores.topic.read(), stores.table, stores.quarantine)
    assert collect_tuples(stores.table.read()) == collect_tuples(posts_df)


def test_compacted_topic_loads_same_rows_as_original(
    spark, awkward_dir, stores, tmp_path
):
    all_messages_df = ForumData(spark, awkward_dir).messages()
    exports.compact_topic(all_messages_df, stores.topic)
    assert set(collect_tuples(stores.topic.read())) < set(
        collect_tuples(all_messages_df)
    )

    baseline_stores = Stores.in_folder(spark, str(tmp_path / "other"))
    baseline_stores.table.create()
    load_messages(all_messages_df, baseline_stores.table, baseline_stores.quarantine)
    load_messages(stores.topic.read(), stores.table, stores.quarantine)
    assert collect_tuples(stores.table.read()) == collect_tuples(
        baseline_stores.table.read()
    )
    with pytest.raises(FileExistsError):
        exports.compact_topic(all_messages_df, stores.topic)
