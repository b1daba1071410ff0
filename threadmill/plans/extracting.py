"""Queries that extract posts from polled listings and publish them to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from threadmill.jobs.extract import (
    DEFAULT_SETTINGS,
    ExtractSettings,
    preview,
    run_extract,
)
from threadmill.operators.listings import (
    by_hotness,
    build_current_listing,
    build_daily_listings,
)
from threadmill.operators.marks import is_new, with_marks
from threadmill.operators.messages import decode_wire_posts
from threadmill.operators.posts import deduplicate_sightings, to_posts
from threadmill.plans.sandbox import Sandbox
from threadmill.reports.scores import hot_order
from threadmill.sources.datasets import ForumData
from threadmill.sources.scratch import Frozen


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sightings in the ten-field post schema, with their poll time."""
    return deduplicate_sightings(to_posts(ForumData(spark, data_dir).sightings()))


def daily_top_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring posts per feed and polling day, up to the feed's fetch limit."""
    data = ForumData(spark, data_dir)
    listings = build_daily_listings(data.sightings(), data.feeds())
    return listings.select(
        "run_date", "id", "subreddit", "listing_rank", "score", "created_utc"
    )


def rank_by_hot_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed's posts by hotness, which weighs score against age."""
    data = ForumData(spark, data_dir)
    return hot_order(data.sightings(), data.feeds())


def preview_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that the next scheduled run would insert into the table (dry run)."""
    data = ForumData(spark, data_dir)
    return preview(data.sightings(), data.feeds(), data.marks(), data.posts())


def extract_and_publish(
    spark: SparkSession, data_dir: str, settings: ExtractSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract from the saved high-water marks into an empty topic and return its posts."""
    sandbox = Sandbox(spark, data_dir)
    topic = sandbox.stores.topic
    marks = sandbox.copy_marks()
    run_extract(sandbox.data.sightings(), sandbox.data.feeds(), topic, marks, settings)
    return decode_wire_posts(topic.read())


def publish_hot_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract with hotness ranking, so old high-scoring posts take fewer listing slots."""
    return extract_and_publish(spark, data_dir, ExtractSettings(ranking=by_hotness))


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance high-water marks as a run would; return each feed's counts and old and new marks."""
    sandbox = Sandbox(spark, data_dir)
    feeds = sandbox.data.feeds()
    previous_marks = sandbox.data.marks()
    marks = sandbox.copy_marks()
    run_stats = Frozen(
        with_marks(
            build_current_listing(sandbox.data.sightings(), feeds), previous_marks
        )
        .groupBy("subreddit", "mark")
        .agg(
            count("*").alias("listed"),
            count_if(is_new()).alias("published"),
            F.max("created_utc").alias("created_utc"),
        )
    ).rows
    marks.advance(run_stats)
    feed_stats = with_marks(
        feeds.join(run_stats, "subreddit", "left"), previous_marks, "mark_before"
    )
    return (
        with_marks(feed_stats, marks.read(), "mark_after")
        .select("subreddit", "mark_before", "listed", "published", "mark_after")
        .fillna(0)
    )
