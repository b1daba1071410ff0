"""Tests for incremental extraction and watermark handling across runs."""

import pytest

from tests.builders import at, make_df, post, make_sighting, collect_tuples, values
from tests.conditions import StoreUnavailableError, add_corrupt_file, fail_next_calls
from threadmill.jobs.extract import ExtractSettings, preview, run_extract
from threadmill.jobs.marks import (
    drop_future_watermarks,
    import_watermark,
    rebuild_watermarks,
)
from threadmill.operators.listings import by_hotness
from threadmill.operators.messages import decode_wire_posts
from threadmill.schemas import (
    FEEDS_SCHEMA,
    MARKS_SCHEMA,
    POSTS_SCHEMA,
    SIGHTINGS_SCHEMA,
)
from threadmill.sources.marks import MarkLog
from threadmill.sources.settings import session_settings


@pytest.fixture
def extract(spark, stores):
    def run(rows, limit=None, **settings) -> int:
        inputs = make_df(spark, SIGHTINGS_SCHEMA, rows), make_df(
            spark, FEEDS_SCHEMA, [("a", limit)]
        )
        return run_extract(
            *inputs, stores.topic, stores.marks, ExtractSettings(**settings)
        )

    return run


@pytest.fixture
def mark_of_100(spark, stores):
    """Seed a watermark of 100. The maximum applies even with lower and null values saved later."""
    watermark_rows = [
        ("a", 100.0, at()),
        ("a", 50.0, at(days=1)),
        ("a", None, at(days=2)),
    ]
    stores.marks.append(make_df(spark, MARKS_SCHEMA, watermark_rows))


def published(stores) -> list[str]:
    return values(decode_wire_posts(stores.topic.read()), "id")


def saved(stores) -> list[float]:
    return values(stores.marks.read().dropna(), "last_processed")


def test_missing_watermark_defaults_to_zero(extract, stores):
    assert (
        extract(
            [
                make_sighting("zero", 0),
                make_sighting("one", 1),
                make_sighting("undated", None),
            ]
        )
        == 1
    )
    assert published(stores) == ["one"]
    assert saved(stores) == [1]
    assert values(stores.topic.read(), "msg_key") == [None]


def test_only_posts_strictly_above_watermark_are_published(
    extract, stores, mark_of_100
):
    extract([make_sighting(f"p{created}", created) for created in (101, 99, 100, 102)])
    assert published(stores) == ["p101", "p102"]
    assert saved(stores) == [50, 100, 102]


def test_posts_below_watermark_count_toward_fetch_limit(extract, stores, mark_of_100):
    extract(
        [
            make_sighting(f"p{created}", created, score=-created)
            for created in (90, 110, 120)
        ],
        2,
    )
    assert published(stores) == ["p110"]
    assert max(saved(stores)) == 110


def test_rerun_writes_nothing(extract, stores, tmp_path):
    rows = [
        make_sighting("p"),
        make_sighting("p"),
        make_sighting("unfollowed", subreddit="A"),
    ]
    assert extract(rows) == 1
    files_before = set(tmp_path.rglob("*"))
    assert extract(rows) == 0
    assert set(tmp_path.rglob("*")) == files_before


def test_late_post_requires_lookback_and_leaves_watermark_unchanged(
    extract, stores, mark_of_100
):
    late_rows = [make_sighting("late", 41), make_sighting("too late", 40)]
    assert extract(late_rows) == 0
    assert extract(late_rows, lookback_seconds=60) == 1
    assert saved(stores) == [50, 100]


def test_hot_ranking_prefers_recent_post_to_older_higher_scoring_post(extract, stores):
    rows = [
        make_sighting("old", 1.7e9, score=500),
        make_sighting("young", 1.7e9 + 86_400, score=10),
    ]
    extract(rows, limit=1, ranking=by_hotness)
    assert published(stores) == ["young"]


def test_watermark_is_not_saved_when_publish_fails(extract, stores):
    fail_next_calls(stores.topic, "publish")
    with pytest.raises(StoreUnavailableError):
        extract([make_sighting("p")])
    assert not stores.marks.exists()


def test_retry_after_failed_watermark_update_republishes_posts(extract, stores):
    fail_next_calls(stores.marks, "advance")
    with pytest.raises(StoreUnavailableError):
        extract([make_sighting("p")])
    extract([make_sighting("p")])
    assert published(stores) == ["p", "p"]
    assert saved(stores) == [100]


def test_corrupt_watermark_log_fails_extract(spark, extract, stores):
    add_corrupt_file(stores.marks.path)
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    with session_settings(spark, ignore_corrupt_conf), pytest.raises(
        Exception, match="damaged.parquet"
    ):
        extract([make_sighting("p")])
    assert published(stores) == []


def test_preview_excludes_stored_and_untitled_posts(spark, stores):
    rows = [
        make_sighting("stored", score=3),
        make_sighting("untitled", score=2, title=None),
        make_sighting("new"),
    ]
    inputs = make_df(spark, SIGHTINGS_SCHEMA, rows), make_df(
        spark, FEEDS_SCHEMA, [("a", 3)]
    )
    preview_df = preview(
        *inputs, stores.marks.read(), make_df(spark, POSTS_SCHEMA, [post("stored")])
    )
    assert collect_tuples(preview_df, "id", "listing_rank") == [("new", 3)]


def test_imported_watermark_filters_previously_published_posts(
    extract, stores, tmp_path
):
    watermark_file = tmp_path / "mark.json"
    watermark_file.write_text("{}")
    assert import_watermark(str(watermark_file), "a", stores.marks) == 0
    watermark_file.write_text('{"last_processed":')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        import_watermark(str(watermark_file), "a", stores.marks)
    watermark_file.write_text('{\n  "last_processed": 100\n}')
    assert import_watermark(str(watermark_file), "a", stores.marks) == 1
    extract([make_sighting("old", 100), make_sighting("new", 101)])
    assert published(stores) == ["new"]


def test_drop_future_watermarks_writes_valid_ones_to_new_log_only(spark, tmp_path):
    valid_ts = at(hours=1).timestamp()
    future_ts = at(days=300).timestamp()
    watermarks_df = make_df(
        spark, MARKS_SCHEMA, [("a", valid_ts, at()), ("a", future_ts, at())]
    )
    target = MarkLog(spark, str(tmp_path / "new"))
    drop_future_watermarks(watermarks_df, target)
    assert values(target.read(), "last_processed") == [valid_ts]
    with pytest.raises(FileExistsError):
        drop_future_watermarks(watermarks_df, target)


def test_repaired_watermark_stays_valid_while_future_dated_post_is_listed(
    spark, extract, stores, tmp_path
):
    now = at().timestamp()
    sightings = [
        make_sighting("ahead", at(days=900).timestamp()),
        make_sighting("sound", now - 60),
    ]
    extract(sightings)
    watermark_log = MarkLog(spark, str(tmp_path / "unblocked"))
    drop_future_watermarks(stores.marks.read(), watermark_log)
    feeds_df = make_df(spark, FEEDS_SCHEMA, [("a", 10)])
    settings = ExtractSettings(max_lead_seconds=3_600)
    for rows in (sightings, [*sightings, make_sighting("new", now - 30)]):
        run_extract(
            make_df(spark, SIGHTINGS_SCHEMA, rows),
            feeds_df,
            stores.topic,
            watermark_log,
            settings,
        )
    assert published(stores).count("new") == 1
    assert values(watermark_log.read(), "last_processed") == [now - 60, now - 30]


def test_rebuilt_watermarks_prevent_republishing(spark, extract, stores, tmp_path):
    rows = [make_sighting("p", 100.25), make_sighting("untitled", 200.5, title=None)]
    extract(rows)
    watermark_log = MarkLog(spark, str(tmp_path / "rebuilt"))
    stored_df = stores.table.read()
    for _ in range(2):
        assert collect_tuples(
            rebuild_watermarks(stores.topic.read(), stored_df, watermark_log)
        ) == [("a", "topic")]
    assert values(watermark_log.read(), "last_processed") == [200.5]
    inputs = make_df(spark, SIGHTINGS_SCHEMA, rows), make_df(
        spark, FEEDS_SCHEMA, [("a", 10)]
    )
    assert run_extract(*inputs, stores.topic, watermark_log) == 0


def test_watermarks_are_not_rebuilt_from_corrupt_table(
    spark, extract, stores, tmp_path
):
    extract([make_sighting("p")])
    add_corrupt_file(stores.table.location())
    watermark_log = MarkLog(spark, str(tmp_path / "rebuilt"))
    with pytest.raises(Exception, match="damaged"):
        rebuild_watermarks(stores.topic.read(), stores.table.read(), watermark_log)
    assert not watermark_log.exists()
