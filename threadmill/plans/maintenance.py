"""Maintenance queries for the posts table and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    json_object_keys,
    octet_length,
    sha2,
    size,
)

from threadmill.jobs import corrections, exports
from threadmill.jobs.reporting import ReportingTables
from threadmill.operators.messages import message_text, parse_messages
from threadmill.plans.sandbox import Sandbox
from threadmill.reports.scores import score_history
from threadmill.schemas import POST_COLUMNS
from threadmill.sources.folders import save_table
from threadmill.sources.quarantine import Quarantine
from threadmill.streaming.archive import TopicArchive


def upsert_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest sightings into the table and return each post with its merge outcome."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    quarantine = Quarantine.for_sightings(spark, f"{sandbox.folder}/rejected_sightings")
    changes = corrections.merge_sightings(table, sandbox.data.sightings(), quarantine)
    return changes.label(table.read()).fillna({"outcome": "unchanged"})


def repair_missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing creation times and return the stored values for the affected posts."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    repairs = corrections.backfill_creation_times(
        table, sandbox.data.messages(), sandbox.data.sightings()
    )
    repaired_df = repairs.label(table.read(), "inner")
    return repaired_df.select(
        "id", "created_utc", col("outcome").alias("repaired_from")
    )


def erase_deleted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase author names deleted at the source and return each post's resulting stored author."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    changes = corrections.erase_authors(table, sandbox.data.sightings())
    is_erased = isnotnull("outcome").alias("erased")
    return changes.label(table.read()).select("id", "author", is_erased)


def post_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the versioned history of each post's score and comment count."""
    sandbox = Sandbox(spark, data_dir)
    return save_table(
        score_history(sandbox.data.sightings()), f"{sandbox.folder}/score_history"
    ).read()


def export_posts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table partitioned by creation date and return the exported rows."""
    sandbox = Sandbox(spark, data_dir)
    return exports.export_by_date(
        sandbox.data.posts(), f"{sandbox.folder}/export"
    ).read()


def republish_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty topic from the table and return the parsed messages with JSON key counts."""
    sandbox = Sandbox(spark, data_dir)
    exports.republish(sandbox.data.posts(), sandbox.stores.topic)
    key_count = size(json_object_keys(message_text())).alias("key_count")
    return parse_messages(sandbox.stores.topic.read()).select(*POST_COLUMNS, key_count)


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a topic with one message per post; return each retained message's position and size."""
    sandbox = Sandbox(spark, data_dir)
    compacted_df = exports.compact_topic(sandbox.data.messages(), sandbox.stores.topic)
    value_bytes = octet_length("msg_value").alias("value_bytes")
    return compacted_df.select(
        "id",
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        value_bytes,
        "copies_dropped",
    )


def archive_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw messages by date and return their metadata, sizes and payload hashes."""
    sandbox = Sandbox(spark, data_dir)
    archive = TopicArchive(spark, f"{sandbox.folder}/archive")
    archive.run(sandbox.data.topic().read_stream())
    return archive.read().select(
        *("msg_partition", "msg_offset", "topic", "msg_timestamp", "timestamp_type"),
        "archive_date",
        octet_length("msg_key").alias("key_bytes"),
        octet_length("msg_value").alias("value_bytes"),
        sha2("msg_value", 256).alias("value_sha256"),
    )


def build_reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact and dimension tables, extend them after a load, and return them joined."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    reporting = ReportingTables(spark, f"{sandbox.folder}/reporting")
    initial_snapshot = table.read()
    reporting.extend(initial_snapshot, run=1)
    sandbox.load(sandbox.data.topic())
    reporting.extend(table.appended_since(initial_snapshot), run=2)
    return reporting.read()
