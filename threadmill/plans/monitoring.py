"""Monitoring queries for polls, high-water marks, the topic and the posts table."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.reports import communities, consumers, polling, scores, table, topic
from threadmill.sources.datasets import ForumData


def message_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day by load outcome: rejected, already stored, duplicate or inserted."""
    data = ForumData(spark, data_dir)
    return topic.outcome_counts(data.messages(), data.posts())


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that were published more than once with different content."""
    return topic.conflicts(ForumData(spark, data_dir).messages())


def reconcile_source_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known id is present in the sightings, the topic and the table."""
    data = ForumData(spark, data_dir)
    return topic.reconcile(data.sightings(), data.messages(), data.posts())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic, which may indicate message loss."""
    return topic.offset_gaps(ForumData(spark, data_dir).messages())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag per topic partition, in messages and in time."""
    data = ForumData(spark, data_dir)
    return consumers.lag(data.messages(), data.commits())


def unusual_posting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily post counts to each community's baseline to detect spikes and partial loads."""
    return communities.unusual_days(ForumData(spark, data_dir).posts())


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the messages to detect schema drift."""
    return topic.schema_census(ForumData(spark, data_dir).messages())


def publish_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of creation-to-publish latency per community."""
    return topic.publish_delays(ForumData(spark, data_dir).messages())


def posts_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and lengths for each column of the posts table."""
    return table.column_profile(ForumData(spark, data_dir).posts())


def stale_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each community's stored scores lag behind the latest sightings."""
    data = ForumData(spark, data_dir)
    return table.stale_counts(data.posts(), data.sightings())


def mark_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-water marks that are missing, have regressed or are ahead of every post."""
    data = ForumData(spark, data_dir)
    return polling.mark_status(data.marks(), data.feeds(), data.sightings())


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a feed returned no listing."""
    data = ForumData(spark, data_dir)
    return polling.missed_days(data.sightings(), data.feeds())


def unfollowed_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed communities that have no feed, with any case-insensitive feed match."""
    data = ForumData(spark, data_dir)
    return polling.unfollowed(data.sightings(), data.feeds())


def late_posts_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that daily runs drop because they first appear at or below the high-water mark."""
    data = ForumData(spark, data_dir)
    return polling.late_posts(data.sightings(), data.feeds())


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posts recovered against message volume for several lookback windows."""
    data = ForumData(spark, data_dir)
    return polling.lookback_costs(data.sightings(), data.feeds())


def fetch_limit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each community's posts covered at several fetch limits."""
    return polling.limit_coverage(ForumData(spark, data_dir).sightings())


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure turnover in each feed's listing between consecutive runs."""
    data = ForumData(spark, data_dir)
    return polling.turnover(data.sightings(), data.feeds())


def score_growth_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each community's posts approach their peak score."""
    return scores.growth_by_age(ForumData(spark, data_dir).sightings())
