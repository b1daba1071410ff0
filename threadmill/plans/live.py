"""Queries that run streaming jobs over all available input."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans.sandbox import Sandbox
from threadmill.sources.datasets import ForumData
from threadmill.sources.scratch import new_folder
from threadmill.streaming.alerts import RepostAlerts
from threadmill.streaming.extract import ContinuousExtract
from threadmill.streaming.health import TopicHealth
from threadmill.streaming.lateness import LateMessages
from threadmill.streaming.latest import LatestPosts
from threadmill.streaming.views import (
    AuthorSessions,
    DeliveryCheck,
    HostWatch,
    HourlyActivity,
)


def stream_publish_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new posts as each poll arrives and return the published sightings."""
    sandbox = Sandbox(spark, data_dir)
    extract = ContinuousExtract(
        spark, f"{sandbox.folder}/extract", sandbox.stores.topic, sandbox.stores.marks
    )
    extract.run(sandbox.data.sightings_stream(), sandbox.data.feeds())
    return extract.read()


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest published state into a table and return that table."""
    return _run_streaming_job(LatestPosts, spark, data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated new posts and their engagement by community and hour."""
    return _run_streaming_job(HourlyActivity, spark, data_dir)


def stream_sliding_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts linked by at least three posts within a one-day sliding window."""
    return _run_streaming_job(HostWatch, spark, data_dir)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's posting activity into sessions."""
    return _run_streaming_job(AuthorSessions, spark, data_dir)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than ten minutes behind the latest timestamp in their partition."""
    return _run_streaming_job(LateMessages, spark, data_dir)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly messages, bytes and rejects per partition to spot stalls or faulty producers."""
    return _run_streaming_job(TopicHealth, spark, data_dir)


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sighting to the messages that followed it within an hour."""
    data = ForumData(spark, data_dir)
    check = DeliveryCheck(spark, new_folder(spark))
    check.run(data.sightings_stream(), data.topic().read_stream())
    return check.read()


def stream_repost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming post whose link appears in an earlier stored post."""
    data = ForumData(spark, data_dir)
    alerts = RepostAlerts(spark, new_folder(spark))
    alerts.run(data.topic().read_stream(), data.posts())
    return alerts.read()


def _run_streaming_job(
    job_class: type, spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, new_folder(spark))
    job.run(ForumData(spark, data_dir).topic().read_stream())
    return job.read()
