"""Tests for table loads from the topic, staged batches and dumps. Corrupt input is synthetic."""

import gzip
import json
import os
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    make_df,
    append_parquet_file,
    make_message,
    post,
    make_sighting,
    collect_tuples,
    values,
)
from tests.conditions import (
    StoreUnavailableError,
    add_corrupt_file,
    fail_next_calls,
    delete_last_commit,
)
from threadmill.jobs.load import (
    LoadReport,
    backfill,
    import_staged,
    recover_quarantined,
)
from threadmill.schemas import (
    ENVELOPE_SCHEMA,
    POSTS_SCHEMA,
    SIGHTINGS_SCHEMA,
    STAGED_POSTS_SCHEMA,
)
from threadmill.sources.dumps import read_dump_files
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.settings import session_settings
from threadmill.sources.stores import Stores, open_topic
from threadmill.streaming.load import load_topic


def send_messages(stores, *messages: dict) -> None:
    append_parquet_file(Path(stores.topic.path), ENVELOPE_SCHEMA, list(messages))


def load(stores, progress: str | None = None) -> LoadReport:
    return load_topic(
        stores.topic, stores.table, stores.quarantine, progress or stores.progress
    )


def test_load_keeps_first_valid_message_per_new_id(spark, stores):
    stores.table.append(make_df(spark, POSTS_SCHEMA, [post("stored", upvotes=1)]))
    send_messages(
        stores,
        make_message(0, post("stored", upvotes=9)),
        make_message(1, {"id": "mended", "upvotes": 9}),
        make_message(2, post("mended", upvotes=2)),
        make_message(3, post("by time", upvotes=9)),
        make_message(4, post("by time", upvotes=3), msg_timestamp=at(days=-30)),
        make_message(0, post("by partition", upvotes=9), msg_partition=1),
        make_message(5, post("by partition", upvotes=4)),
    )
    assert load(stores) == LoadReport(
        inserted=3, repeated=2, already_stored=1, rejected=1
    )
    assert collect_tuples(stores.table.read(), "upvotes", "id", "downvotes") == [
        (1, "stored", None),
        (2, "mended", None),
        (3, "by time", None),
        (4, "by partition", None),
    ]


def test_checkpoint_skips_processed_messages_and_replay_is_idempotent(stores, tmp_path):
    send_messages(
        stores,
        make_message(0, post("a")),
        make_message(1, b"\xff"),
        make_message(2, b"\xff"),
    )
    load(stores)
    assert load(stores) == LoadReport()
    send_messages(stores, make_message(3, post("b")))
    assert load(stores) == LoadReport(inserted=1)
    assert load(stores, str(tmp_path / "anew")) == LoadReport(
        already_stored=2, rejected=2
    )
    assert values(stores.table.read(), "id") == ["a", "b"]
    assert collect_tuples(
        stores.quarantine.read(), "msg_offset", "msg_value", "reject_reason"
    ) == [
        (1, b"\xff", "malformed"),
        (2, b"\xff", "malformed"),
    ]


def test_new_file_with_old_modification_time_is_loaded(stores):
    send_messages(stores, make_message(0, post("a")))
    load(stores)
    send_messages(stores, make_message(1, post("b")))
    os.utime(max(Path(stores.topic.path).iterdir()), (0, at().timestamp()))
    assert load(stores) == LoadReport(inserted=1)


@pytest.mark.parametrize("stop", ["quarantine", "table", "progress"])
def test_restart_recovers_from_failure_at_each_write_step(stores, stop):
    send_messages(stores, make_message(0, post("a")), make_message(1, None))
    if stop == "progress":
        load(stores)
        delete_last_commit(stores.progress)
    else:
        fail_next_calls(getattr(stores, stop), "append")
        with pytest.raises(StoreUnavailableError):
            load(stores)
    send_messages(stores, make_message(2, post("a")), make_message(3, post("b")))
    load(stores)
    assert values(stores.table.read(), "id") == ["a", "b"]
    assert values(stores.quarantine.read(), "msg_offset") == [1]


@pytest.mark.parametrize("stopped", [False, True])
def test_batch_size_limit_does_not_affect_deduplication(spark, stores, stopped):
    for offset, day in enumerate((2, 0, 1)):
        send_messages(
            stores,
            make_message(offset, post("a", upvotes=day), msg_timestamp=at(days=day)),
        )
    rate_limited_stores = replace(
        stores, topic=open_topic(spark, f"{stores.topic.path}#1")
    )
    if stopped:
        fail_next_calls(stores.table, "append")
        with pytest.raises(StoreUnavailableError):
            load(rate_limited_stores)
        delete_last_commit(stores.progress)
    assert load(rate_limited_stores) == LoadReport(inserted=1, repeated=2)
    assert collect_tuples(stores.table.read(), "id", "upvotes") == [("a", 0)]
    assert len(list(Path(stores.progress, "commits").glob("[0-9]*"))) == 3
    assert stopped or not list(Path(stores.progress).rglob("*.parquet"))


def test_missing_topic_or_table_fails_load(spark, stores, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing to stream"):
        load(stores)
    stores_without_table = Stores.in_folder(spark, str(tmp_path / "other"))
    stores_without_table.topic.create()
    with pytest.raises(FileNotFoundError, match="no table"):
        load(stores_without_table)


@pytest.mark.parametrize("damaged", ["topic", "table"])
def test_corrupt_store_is_not_treated_as_empty(spark, stores, damaged):
    send_messages(stores, make_message(0, post("a")))
    add_corrupt_file(
        stores.topic.path if damaged == "topic" else stores.table.location()
    )
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    expected_errors = (StreamingQueryException, Py4JJavaError)
    with session_settings(spark, ignore_corrupt_conf), pytest.raises(
        expected_errors, match="damaged"
    ):
        load(stores)


def test_staged_import_applies_defaults_and_is_idempotent(spark, stores, tmp_path):
    rows = [
        post("a", stage_id=2, upvotes=1),
        post("a", stage_id=1, upvotes=2**31, num_comments=4),
        {"stage_id": 0, "id": "a", "title": "no stand-in for text"},
        {"stage_id": 3, "text": "no id"},
    ]
    staged_df = make_df(spark, STAGED_POSTS_SCHEMA, rows)
    quarantine = Quarantine.for_staged_posts(spark, str(tmp_path / "rejects"))
    assert import_staged(staged_df, stores.table, quarantine) == LoadReport(1, 1, 0, 2)
    assert import_staged(staged_df, stores.table, quarantine) == LoadReport(0, 0, 2, 2)
    assert collect_tuples(
        stores.table.read(), "upvotes", "downvotes", "num_comments"
    ) == [(None, 0, 4)]
    assert collect_tuples(quarantine.read(), "stage_id", "reject_reason") == [
        (0, "missing_text"),
        (3, "missing_id"),
    ]


def test_backfill_keeps_first_valid_line_across_files(spark, stores, tmp_path):
    def make_line(title: str | None) -> str:
        return json.dumps({"id": "a", "title": title, "created_utc": 1.7e12})

    dumps_dir = tmp_path / "dumps"
    (dumps_dir / "later").mkdir(parents=True)
    (dumps_dir / "early.jsonl").write_text(
        "\n".join([make_line(None), " ", "<html>", make_line("1"), make_line("2")])
    )
    (dumps_dir / "later" / "0.jsonl.gz").write_bytes(
        gzip.compress(make_line("3").encode())
    )
    lines_df = read_dump_files(spark, str(dumps_dir))
    quarantine = Quarantine.for_dump_lines(spark, str(tmp_path / "rejects"))
    assert backfill(lines_df, stores.table, quarantine) == LoadReport(1, 2, 0, 2)
    assert backfill(lines_df, stores.table, quarantine).inserted == 0
    assert collect_tuples(stores.table.read(), "text", "author", "created_utc") == [
        ("1", "None", None)
    ]
    assert collect_tuples(quarantine.read(), "reject_reason", "raw_line") == [
        ("malformed", "<html>"),
        ("missing_text", make_line(None)),
    ]


def test_quarantined_messages_missing_text_are_recovered_once(spark, stores):
    payloads_without_text = [
        {"id": "own", "title": "sent"},
        {"id": "seen"},
        {"id": "unknown"},
    ]
    send_messages(
        stores, *(make_message(*entry) for entry in enumerate(payloads_without_text))
    )
    load(stores)
    rows = [
        make_sighting("own"),
        make_sighting("seen"),
        make_sighting("seen", title=None, fetched_at=at(days=1)),
    ]
    sightings_df = make_df(spark, SIGHTINGS_SCHEMA, rows)
    assert recover_quarantined(
        sightings_df, stores.table, stores.quarantine
    ) == LoadReport(2, 0, 0, 1)
    assert (
        recover_quarantined(sightings_df, stores.table, stores.quarantine).inserted == 0
    )
    assert collect_tuples(stores.table.read(), "id", "text") == [
        ("own", "sent"),
        ("seen", "About seen"),
    ]
    assert stores.quarantine.read().count() == 3
