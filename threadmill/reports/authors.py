"""Author activity, retention and link-sharing reports. All exclude deleted authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    zeroifnull,
)

from threadmill.functions.links import FORUM_URL, is_external_link
from threadmill.functions.text import has_named_author
from threadmill.functions.times import utc_week
from threadmill.operators.graphs import connected_components
from threadmill.operators.groups import top_n
from threadmill.operators.joins import lookup


def leaderboard(posts: DataFrame, size: int = 20) -> DataFrame:
    """Return the top authors by total upvotes in each community."""
    totals = (
        posts.filter(isnotnull("subreddit") & has_named_author())
        .groupBy("subreddit", "author")
        .agg(
            count("*").alias("posts"),
            zeroifnull(F.sum("upvotes")).alias("total_upvotes"),
            F.min("created_utc").alias("first_post"),
            F.max("created_utc").alias("last_post"),
        )
    )
    top_authors = top_n(
        totals, ["subreddit"], [desc("total_upvotes"), "author"], size, "author_rank"
    )
    return top_authors.select("subreddit", "author", "author_rank", *totals.columns[2:])


def retention(posts: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by the week of the first post."""
    active_weeks = (
        posts.filter(isnotnull("created_utc") & has_named_author())
        .select("author", utc_week("created_utc").alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in the first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("author"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_authors") / col("cohort_size"))
    )


def sharing_groups(posts: DataFrame, forum_url: str = FORUM_URL) -> DataFrame:
    """Group authors into connected components based on shared external links.

    Each author of a link is connected only to that link's alphabetically first author. This gives
    the same components as connecting every pair of authors, with just one edge per post.
    """
    authored_posts = posts.filter(has_named_author())
    shares = authored_posts.filter(is_external_link(col("source_url"), forum_url))
    shares = shares.select("source_url", col("author").alias("b"))
    representatives = (
        shares.groupBy("source_url")
        .agg(F.min("b").alias("a"), count("*").alias("posts"))
        .filter(col("posts") > 1)
    )
    components = connected_components(lookup(shares, representatives, ["source_url"]))

    component_sizes = components.groupBy("component").agg(
        (count("*") + 1).alias("group_size")
    )
    roots = component_sizes.withColumn("node", col("component"))
    memberships = lookup(components, component_sizes, ["component"]).unionByName(roots)
    return (
        authored_posts.select("author")
        .distinct()
        .join(memberships.withColumnRenamed("node", "author"), "author", "left")
        .select(
            "author",
            coalesce("component", "author").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
