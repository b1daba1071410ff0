"""End-to-end pipeline runs that publish listings to the topic and load them into the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnotnull, lit

from threadmill.functions.times import DAY, utc_date
from threadmill.jobs.extract import ExtractSettings
from threadmill.jobs.schedule import catch_up, run_once
from threadmill.operators.marks import is_new, with_marks
from threadmill.operators.messages import decode_wire_posts, get_first_messages
from threadmill.plans.sandbox import Sandbox


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled extract and load, and return the posts table."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    sandbox.copy_marks()
    run_once(sandbox.data.sightings(), sandbox.data.feeds(), sandbox.stores)
    return table.read()


def publish_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with a one-day watermark lookback and return the outcome for each published post."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    watermarks = sandbox.copy_marks()
    initial_snapshot = table.read()
    settings = ExtractSettings(lookback_seconds=DAY)
    run_once(sandbox.data.sightings(), sandbox.data.feeds(), sandbox.stores, settings)

    inserted = table.appended_since(initial_snapshot).select(
        "id", lit(True).alias("added")
    )
    published = with_marks(
        decode_wire_posts(sandbox.stores.topic.read()), sandbox.data.marks()
    )
    return (
        with_marks(published, watermarks.read(), "mark_after")
        .join(inserted, "id", "left")
        .select(
            "id",
            "subreddit",
            "created_utc",
            (~is_new()).alias("in_overlap"),
            isnotnull("added").alias("inserted"),
            "mark_after",
        )
    )


def scheduled_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the poll history from zero watermarks and return daily counts per community."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.copy_posts()
    initial_snapshot = table.read()
    listings, _ = catch_up(
        sandbox.data.sightings(), sandbox.data.feeds(), sandbox.stores
    )

    run_keys = ["run_date", "subreddit"]
    insert_counts = (
        get_first_messages(sandbox.stores.topic.read())
        .join(table.appended_since(initial_snapshot), "id")
        .groupBy(utc_date("msg_timestamp").alias("run_date"), "subreddit")
        .agg(count("*").alias("inserted"))
    )
    return (
        listings.groupBy(run_keys)
        .agg(
            count("*").alias("listed"),
            count_if(is_new()).alias("published"),
            F.min("mark").alias("mark_before"),
            F.max(greatest("mark", "created_utc")).alias("mark_after"),
        )
        .join(insert_counts, run_keys, "left")
        .select(
            *run_keys, "listed", "published", "inserted", "mark_before", "mark_after"
        )
        .fillna({"inserted": 0})
    )
