"""Reports on post score history, growth and ranking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    rint,
    struct,
    unix_micros,
    when,
)

from threadmill.functions.times import HOUR, MICROS_PER_SECOND
from threadmill.operators.joins import HotKeys, lookup, measure
from threadmill.operators.listings import RANKED_COLUMNS, by_hotness, get_feed_limits
from threadmill.operators.posts import SIGHTING_KEY, get_latest_sightings
from threadmill.operators.sequences import (
    OrderedGroups,
    least,
    apply_over_groups,
    rank_in_groups,
    total,
)

AGE_STEP_HOURS = 6
MAX_AGE_HOURS = 168

_COUNT_COLUMNS = ("score", "num_comments")


def score_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's score and comment count.

    Consecutive sightings with the same values form one version. A version is valid from its first
    sighting until the next version starts, so a point-in-time lookup matches exactly one row. The
    current version has a null ``valid_to``.
    """
    deduplicated = sightings.select(*SIGHTING_KEY, *_COUNT_COLUMNS).distinct()
    return apply_over_groups(
        deduplicated,
        HotKeys.find(sightings, ["id"]),
        ["fetched_at"],
        _build_version_history,
    )


def _build_version_history(seen: DataFrame, by_post: OrderedGroups) -> DataFrame:
    counts = struct(*_COUNT_COLUMNS)
    seen = by_post.following(
        seen, next=least(struct("fetched_at", counts.alias("counts")))
    )
    is_version_end = ~counts.eqNullSafe(col("next.counts"))
    seen = seen.withColumn(
        "valid_to", when(is_version_end, col("next.fetched_at"))
    ).drop("next")
    seen = by_post.preceding(seen, ended=total(isnotnull("valid_to").cast("int")))
    return seen.groupBy(
        "id", (col("ended") + 1).cast("int").alias("version"), *_COUNT_COLUMNS
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        count("*").alias("sightings"),
    )


def growth_by_age(sightings: DataFrame) -> DataFrame:
    """Compute the mean ratio of score to the post's peak score, per community and age bucket."""
    age_micros = unix_micros("fetched_at") - rint(
        col("created_utc") * MICROS_PER_SECOND
    )
    age_bucket = floor(age_micros / (AGE_STEP_HOURS * HOUR * MICROS_PER_SECOND))
    age_hours = F.least(age_bucket * AGE_STEP_HOURS, lit(MAX_AGE_HOURS)).cast("int")
    post_window = Window.partitionBy("id")
    # Pre-aggregate by age bucket so window partitions stay small, even for frequently seen posts.
    return (
        sightings.filter(
            isnotnull("score") & (col("created_utc") > 0) & (age_micros >= 0)
        )
        .select(*SIGHTING_KEY, "subreddit", "score", age_hours.alias("age_hours"))
        .distinct()
        .groupBy("id", "subreddit", "age_hours")
        .agg(
            count("*").alias("seen"),
            F.sum("score").alias("sum"),
            F.max("score").alias("best"),
        )
        .withColumns(
            {
                "peak": F.max("best").over(post_window),
                "all_seen": F.sum("seen").over(post_window),
            }
        )
        .filter((col("peak") > 0) & (col("all_seen") > 1))
        .groupBy("subreddit", "age_hours")
        .agg(
            F.sum("seen").alias("sightings"),
            (F.sum(col("sum") / col("peak")) / F.sum("seen")).alias("mean_share"),
        )
    )


def hot_order(sightings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rank all posts in each followed community by hot score, flagging those within the fetch limit."""
    latest = get_latest_sightings(sightings, *RANKED_COLUMNS).withColumn(
        "hot_score", by_hotness()
    )
    limits = get_feed_limits(feeds)
    followed = lookup(
        latest, limits, ["subreddit"], table_bytes=measure(limits, "subreddit")
    )
    skewed_keys = HotKeys.find(sightings, ["subreddit"])
    ranked = rank_in_groups(
        followed, skewed_keys, [desc_nulls_last("hot_score"), "id"], "hot_rank"
    )
    within_limit = (col("hot_rank") <= col("fetch_limit")).alias("within_limit")
    return ranked.select(
        "subreddit", "hot_rank", "id", "score", "created_utc", "hot_score", within_limit
    )
