"""Approximate queries based on mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.messages import get_valid_messages
from threadmill.reports import sketches
from threadmill.sources.datasets import ForumData
from threadmill.sources.folders import save_table
from threadmill.sources.scratch import new_folder


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily author sketches and estimate daily and 28-day distinct authors per community."""
    daily_sketches = sketches.daily_author_sketches(ForumData(spark, data_dir).posts())
    return sketches.estimate_trailing_authors(
        save_table(daily_sketches, new_folder(spark)).read()
    )


def approx_upvote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of upvotes per community."""
    return sketches.upvote_quantiles(ForumData(spark, data_dir).posts())


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent links (heavy hitters) in the topic, with estimated counts."""
    return sketches.frequent_links(ForumData(spark, data_dir).messages())


def approx_stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored ids and return whether each id in the topic may be stored."""
    data = ForumData(spark, data_dir)
    bloom_filter = sketches.IdBloomFilter(spark, new_folder(spark))
    bloom_filter.build(data.posts())
    return bloom_filter.screen(get_valid_messages(data.messages()))
