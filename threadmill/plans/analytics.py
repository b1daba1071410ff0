"""Analytics queries on communities, authors, links and headlines."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.reports import authors, communities, headlines, links
from threadmill.sources.datasets import ForumData
from threadmill.sources.folders import save_table
from threadmill.sources.scratch import new_folder


def community_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a daily summary of posts, authors and engagement per community."""
    summary = communities.daily_activity(ForumData(spark, data_dir).posts())
    return save_table(summary, new_folder(spark)).read()


def top_posts_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most upvoted posts per community and week."""
    return communities.weekly_digest(ForumData(spark, data_dir).posts())


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and median upvotes by community and hour of day, with totals."""
    return communities.hour_profile(ForumData(spark, data_dir).posts())


def community_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's ten most similar communities by author overlap."""
    return communities.author_overlap(ForumData(spark, data_dir).posts())


def community_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by inbound links from posts in other communities."""
    return communities.link_rank(ForumData(spark, data_dir).posts())


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty authors by upvotes in each community."""
    return authors.leaderboard(ForumData(spark, data_dir).posts())


def author_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly author retention, with cohorts defined by the week of the first post."""
    return authors.retention(ForumData(spark, data_dir).posts())


def link_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of authors who post the same external links."""
    return authors.sharing_groups(ForumData(spark, data_dir).posts())


def extract_body_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the latest version of each post's body."""
    return links.body_links(ForumData(spark, data_dir).sightings())


def source_host_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach and post engagement statistics for each linked host."""
    return links.host_stats(ForumData(spark, data_dir).posts())


def reposted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose link appeared in an earlier post."""
    return links.reposts(ForumData(spark, data_dir).posts())


def crosspost_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's crosspost chain to the original source link."""
    return links.crossposts(ForumData(spark, data_dir).posts())


def trending_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty fastest-growing title terms for each week."""
    return headlines.trending_terms(ForumData(spark, data_dir).posts())
