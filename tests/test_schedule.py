"""End-to-end pipeline tests for stage ordering, retries and multi-day backfills."""

from itertools import groupby

import pytest

from tests.builders import at, make_df, make_sighting, collect_tuples, values
from tests.conditions import StoreUnavailableError, fail_next_calls
from threadmill.jobs.load import LoadReport
from threadmill.jobs.schedule import RunReport, catch_up, run_once
from threadmill.schemas import FEEDS_SCHEMA, SIGHTINGS_SCHEMA
from threadmill.sources.stores import Stores

HISTORY = [
    make_sighting("first", 100),
    make_sighting("untitled", 101, title=None),
    make_sighting("first", 100, score=50, fetched_at=at(days=1)),
    make_sighting("late", 90, fetched_at=at(days=1)),
    make_sighting("other", 5, subreddit="b", fetched_at=at(days=1)),
    make_sighting("first", 150, score=70, fetched_at=at(days=3)),
    make_sighting("untitled", 160, fetched_at=at(days=3)),
    make_sighting("beyond the limit", 999, score=0, fetched_at=at(days=3)),
]


def make_inputs(spark, rows):
    return make_df(spark, SIGHTINGS_SCHEMA, list(rows)), make_df(
        spark, FEEDS_SCHEMA, [("a", 2), ("b", None)]
    )


def read_stores(stores):
    watermarks = collect_tuples(stores.marks.read(), "subreddit", "last_processed")
    return (
        values(stores.topic.read(), "msg_value"),
        watermarks,
        collect_tuples(stores.table.read()),
    )


def test_run_creates_table_and_is_idempotent(spark, tmp_path):
    stores = Stores.in_folder(spark, str(tmp_path))
    first_day_inputs = make_inputs(spark, HISTORY[:2])
    assert run_once(*first_day_inputs, stores) == RunReport(
        2, LoadReport(inserted=1, rejected=1)
    )
    assert run_once(*first_day_inputs, stores) == RunReport(0, LoadReport())
    assert values(stores.table.read(), "id") == ["first"]
    assert values(stores.quarantine.read(), "id") == ["untitled"]


def test_each_stage_is_retried_once(spark, stores):
    fail_next_calls(stores.marks, "advance")
    fail_next_calls(stores.table, "append")
    report = run_once(*make_inputs(spark, HISTORY[:1]), stores, retry_delay=0)
    assert report == RunReport(1, LoadReport(inserted=1, repeated=1))


def test_load_is_skipped_when_extract_fails_twice(spark, stores):
    fail_next_calls(stores.marks, "advance", times=2)
    with pytest.raises(StoreUnavailableError):
        run_once(*make_inputs(spark, HISTORY[:1]), stores, retry_delay=0)
    assert stores.topic.read().count() == 2
    assert stores.table.read().isEmpty()


def test_backfill_matches_daily_runs(spark, stores, tmp_path):
    daily_stores = Stores.in_folder(spark, str(tmp_path / "daily"))
    for _, daily_rows in groupby(HISTORY, lambda row: row["fetched_at"]):
        run_once(*make_inputs(spark, daily_rows), daily_stores)
    catch_up(*make_inputs(spark, HISTORY), stores)
    assert read_stores(stores) == read_stores(daily_stores)


def test_backfill_rerun_after_failure_stores_each_post_once(spark, stores):
    fail_next_calls(stores.marks, "advance", times=2)
    with pytest.raises(StoreUnavailableError):
        catch_up(*make_inputs(spark, HISTORY), stores, retry_delay=0)
    catch_up(*make_inputs(spark, HISTORY), stores)
    stored_rows = collect_tuples(stores.table.read(), "id", "upvotes")
    assert stored_rows == [("first", 1), ("other", 1), ("untitled", 1)]
    assert catch_up(*make_inputs(spark, HISTORY), stores)[1] == RunReport(
        0, LoadReport()
    )
