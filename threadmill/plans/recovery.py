"""Data recovery scenarios and fault injection at critical points in a job."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from threadmill.jobs.extract import run_extract
from threadmill.jobs.load import recover_quarantined
from threadmill.jobs.marks import drop_future_watermarks, rebuild_watermarks
from threadmill.operators.joins import estimate_broadcast_bytes, prefilter
from threadmill.operators.listings import build_current_listing
from threadmill.operators.marks import is_new, with_marks
from threadmill.operators.messages import decode_wire_posts
from threadmill.plans.sandbox import Sandbox
from threadmill.sources.marks import MarkLog
from threadmill.sources.scratch import Frozen
from threadmill.streaming.load import load_topic

log = logging.getLogger(__name__)

STOP_TIME = datetime(2025, 3, 10, tzinfo=UTC)


class PlannedStop(Exception):
    """Raised inside a job to simulate a crash."""


def _stop(*_) -> None:
    raise PlannedStop


class _CrashingMarkLog(MarkLog):
    advance = _stop


@contextmanager
def _expect_crash() -> Iterator[None]:
    """Suppress only ``PlannedStop``, matching it by name when a streaming query wraps it."""
    try:
        yield
    except PlannedStop:
        return
    except StreamingQueryException as error:
        if PlannedStop.__name__ in str(error):
            return
        raise
    log.warning("The job had nothing to write, so it ended before the planned stop")


def rebuild_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic twice, with separate checkpoints, into a new table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.stores.table
    table.create()
    for replay in ("first", "second"):
        checkpoint_dir = f"{sandbox.folder}/{replay}_progress"
        report = load_topic(
            sandbox.data.topic(), table, sandbox.stores.quarantine, checkpoint_dir
        )
        log.info("The %s replay inserted %d posts", replay, report.inserted)
    return table.read()


def resume_load_after_stop(
    spark: SparkSession, data_dir: str, stop_time: datetime = STOP_TIME
) -> DataFrame:
    """Crash a load between its table write and checkpoint commit, restart it and return the table.

    Messages at or after ``stop_time`` arrive while the job is down. ``loaded_in_run`` is 0 for
    pre-existing posts, and otherwise the number of the run that wrote the post.
    """
    sandbox = Sandbox(spark, data_dir)
    stores = sandbox.stores
    table = sandbox.copy_posts()
    messages = sandbox.data.messages()
    is_before_crash = col("msg_timestamp") < stop_time
    initial_snapshot = table.read()

    stores.topic.append(messages.filter(is_before_crash))
    with _expect_crash():
        load_topic(
            stores.topic, table, stores.quarantine, stores.progress, on_written=_stop
        )
    first_run = table.appended_since(initial_snapshot)
    crash_snapshot = table.read()

    stores.topic.append(messages.filter(~is_before_crash))
    sandbox.load(stores.topic)
    existing_posts, first_run_posts, second_run_posts = (
        posts.withColumn("loaded_in_run", lit(run))
        for run, posts in enumerate(
            (initial_snapshot, first_run, table.appended_since(crash_snapshot))
        )
    )
    return existing_posts.unionByName(first_run_posts).unionByName(second_run_posts)


def retry_publish_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash an extract between publishing and saving watermarks, retry it and load the topic.

    Returns each post's message count, its table row count and its community's final watermark.
    """
    sandbox = Sandbox(spark, data_dir)
    sightings = sandbox.data.sightings()
    feeds = sandbox.data.feeds()
    topic = sandbox.stores.topic
    table = sandbox.copy_posts()
    watermarks = sandbox.copy_marks()
    initial_snapshot = table.read()

    with _expect_crash():
        run_extract(sightings, feeds, topic, _CrashingMarkLog(spark, watermarks.path))
    run_extract(sightings, feeds, topic, watermarks)
    sandbox.load(topic)

    by_post = decode_wire_posts(topic.read()).groupBy("id", "subreddit")
    published = Frozen(
        by_post.agg(count("*").alias("copies")), id_bytes=estimate_broadcast_bytes("id")
    )
    stored = prefilter(
        table.read(), published.rows.select("id"), published.metrics["id_bytes"]
    )
    stored = stored.groupBy("id").count()
    inserted = table.appended_since(initial_snapshot).select(
        "id", lit(True).alias("added")
    )
    return (
        with_marks(published.rows, watermarks.read(), "final_mark")
        .join(stored.withColumnRenamed("count", "stored_rows"), "id", "left")
        .join(inserted, "id", "left")
        .select("id", "subreddit", "copies", "stored_rows", "added", "final_mark")
        .fillna({"stored_rows": 0, "added": False})
    )


def recover_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, repair quarantined records missing only text and return the new posts."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    sandbox.load(sandbox.data.topic())
    loaded_snapshot = table.read()
    recover_quarantined(sandbox.data.sightings(), table, sandbox.stores.quarantine)
    return table.appended_since(loaded_snapshot)


def unblock_future_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop future-dated watermarks and return the communities they blocked.

    ``released`` counts the listed posts that were skipped only because of the invalid watermark.
    """
    sandbox = Sandbox(spark, data_dir)
    saved_watermarks = sandbox.data.marks()
    watermarks = sandbox.stores.marks
    drop_future_watermarks(saved_watermarks, watermarks)
    before_repair = saved_watermarks.groupBy("subreddit").agg(
        F.max("last_processed").alias("blocking_mark")
    )
    is_unblocked = is_new() & (col("created_utc") <= col("blocking_mark"))
    return (
        with_marks(before_repair, watermarks.read())
        .filter(col("mark") < col("blocking_mark"))
        .join(
            build_current_listing(sandbox.data.sightings(), sandbox.data.feeds()),
            "subreddit",
            "left",
        )
        .groupBy("subreddit", "blocking_mark", "mark")
        .agg(count_if(is_unblocked).alias("released"))
    )


def rebuild_lost_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each community's watermark from the topic and table and return it with its source."""
    sandbox = Sandbox(spark, data_dir)
    sources = rebuild_watermarks(
        sandbox.data.messages(), sandbox.data.posts(), sandbox.stores.marks
    )
    communities = sandbox.data.feeds().join(sources, "subreddit", "full")
    watermarks = with_marks(communities, sandbox.stores.marks.read())
    return watermarks.select("subreddit", "mark", "taken_from").fillna(
        {"taken_from": "none"}
    )
