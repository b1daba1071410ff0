"""Extract diagnostics: how polling, fetch limits and watermarks affect post coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    struct,
    unix_date,
    unix_micros,
    when,
)

from threadmill.functions.times import DAY, HOUR, utc_date
from threadmill.operators.groups import first_per_key
from threadmill.operators.listings import (
    build_daily_listings,
    get_daily_sightings,
    rank_sightings,
)
from threadmill.operators.marks import is_new, with_daily_marks

LOOKBACKS = (0, HOUR, 6 * HOUR, DAY, 3 * DAY)
CANDIDATE_LIMITS = (10, 25, 100, 1000)


def late_posts(sightings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return posts that daily runs drop because they were first listed at or below the watermark."""
    columns = ["id", "subreddit", "run_date", "created_utc", "mark"]
    entries = _get_dated_listing_entries(sightings, feeds).select(columns)
    return (
        first_per_key(
            entries, ["id"], ["run_date"], bool_or(is_new()).alias("published")
        )
        .filter(~col("published"))
        .select(*columns, (col("mark") - col("created_utc")).alias("seconds_behind"))
    )


def lookback_costs(
    sightings: DataFrame, feeds: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Count the messages sent and posts dropped by daily runs, per community and lookback."""
    message_counts = (
        struct(
            lit(seconds).alias("lookback_seconds"),
            count_if(is_new(seconds)).alias("sent"),
        )
        for seconds in lookbacks
    )
    return (
        _get_dated_listing_entries(sightings, feeds)
        .groupBy("subreddit", "id")
        .agg(array(*message_counts).alias("settings"))
        .select("subreddit", inline("settings"))
        .groupBy("subreddit", "lookback_seconds")
        .agg(
            F.sum("sent").alias("messages"),
            count_if(col("sent") > 0).alias("posts_published"),
            count_if(col("sent") == 0).alias("posts_lost"),
        )
    )


def _get_dated_listing_entries(sightings: DataFrame, feeds: DataFrame) -> DataFrame:
    return with_daily_marks(
        build_daily_listings(sightings, feeds).filter(isnotnull("created_utc"))
    )


def limit_coverage(
    sightings: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Compute the share of each community's posts that daily listings cover at each fetch limit."""
    daily_sightings = get_daily_sightings(sightings)
    post_counts = daily_sightings.groupBy("subreddit").agg(
        count_distinct("id").alias("posts_seen")
    )
    coverage_counts = (
        struct(
            lit(limit).alias("candidate_limit"),
            count_if(col("best_rank") <= limit).alias("posts_reached"),
        )
        for limit in limits
    )
    return (
        rank_sightings(daily_sightings, ["run_date"], max(limits))
        .groupBy("subreddit", "id")
        .agg(F.min("listing_rank").alias("best_rank"))
        .groupBy("subreddit")
        .agg(array(*coverage_counts).alias("limits"))
        .join(post_counts, "subreddit")
        .select("subreddit", "posts_seen", inline("limits"))
        .select("subreddit", "candidate_limit", "posts_seen", "posts_reached")
        .withColumn("coverage", col("posts_reached") / col("posts_seen"))
    )


def turnover(sightings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count posts that entered, stayed in or left each listing since the feed's previous one."""
    date_window = Window.partitionBy("subreddit").orderBy(unix_date("run_date"))
    prior_dates_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    post_window = Window.partitionBy("subreddit", "id").orderBy("run_date")
    # Pre-aggregate by each post's previous listing date to keep per-community windows small.
    listing_counts = (
        build_daily_listings(sightings, feeds)
        .withColumn("last_listed", lag("run_date").over(post_window))
        .groupBy("subreddit", "run_date", "last_listed")
        .count()
        .withColumn("previous_date", F.max("run_date").over(prior_dates_window))
    )
    retained = when(col("last_listed") == col("previous_date"), col("count")).otherwise(
        0
    )
    keys = ["subreddit", "run_date", "previous_date"]
    return (
        listing_counts.groupBy(keys)
        .agg(F.sum("count").alias("size"), F.sum(retained).alias("stayed"))
        .select(
            *keys,
            (col("size") - col("stayed")).alias("entered"),
            "stayed",
            (lag("size", default=0).over(date_window) - col("stayed")).alias(
                "departed"
            ),
        )
    )


def missed_days(sightings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Find date ranges within the overall polling period in which a feed returned no posts."""
    day = utc_date("fetched_at").alias("day")
    bounds = struct(
        (utc_date(F.min("fetched_at")) - 1).alias("before"),
        (utc_date(F.max("fetched_at")) + 1).alias("after"),
    )
    date_window = Window.partitionBy("subreddit").orderBy("day")
    polled_days = (
        sightings.select("subreddit", day)
        .distinct()
        .join(feeds, "subreddit", "left_semi")
        .withColumns(
            {
                "previous": lag("day").over(date_window),
                "next": lead("day").over(date_window),
            }
        )
        .withColumn("period", sightings.select(bounds).scalar())
    )

    def build_gap(start: Column, end: Column) -> Column:
        return struct((start + 1).alias("first_missed"), (end - 1).alias("last_missed"))

    preceding_gap = build_gap(coalesce("previous", "period.before"), col("day"))
    trailing_gap = when(isnull("next"), build_gap(col("day"), col("period.after")))
    return (
        polled_days.select("subreddit", inline(array(preceding_gap, trailing_gap)))
        .withColumn("missed_days", datediff("last_missed", "first_missed") + 1)
        .filter(col("missed_days") > 0)
    )


def mark_status(marks: DataFrame, feeds: DataFrame, sightings: DataFrame) -> DataFrame:
    """Compare each community's watermark with its newest sighted post and count regressions.

    A regression is a watermark saved after a higher one. A watermark that is ``ahead`` of every
    sighting silently blocks ingestion for the community.
    """
    # Window partitions stay small: one watermark per community and run, regardless of post volume.
    prior_saves_window = (
        Window.partitionBy("subreddit")
        .orderBy(unix_micros("saved_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    watermark_stats = (
        marks.distinct()
        .withColumn(
            "fell",
            col("last_processed") < F.max("last_processed").over(prior_saves_window),
        )
        .groupBy("subreddit")
        .agg(
            F.max("last_processed").alias("mark"), count_if("fell").alias("regressions")
        )
    )
    max_event_times = sightings.groupBy("subreddit").agg(
        F.max("created_utc").alias("newest_seen")
    )
    watermark = col("mark")
    newest_seen = col("newest_seen")
    status = (
        when(watermark.isNull(), "no_mark")
        .when(newest_seen.isNull(), "no_posts")
        .when(watermark > newest_seen, "ahead")
        .when(watermark == newest_seen, "current")
        .otherwise("behind")
    )
    return (
        watermark_stats.join(
            feeds.select("subreddit", lit(True).alias("followed")), "subreddit", "full"
        )
        .join(max_event_times, "subreddit", "left")
        .select(
            "subreddit",
            "followed",
            watermark,
            "regressions",
            newest_seen,
            status.alias("status"),
        )
        .fillna({"followed": False, "regressions": 0})
    )


def unfollowed(sightings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return communities with sightings but no matching feed, whose posts are never published.

    Matching is exact. ``similar_feed`` names a feed that differs only in case, a likely typo.
    """
    lowercase_name = lower("subreddit")
    normalized_feeds = feeds.groupBy(lowercase_name.alias("folded")).agg(
        F.min("subreddit").alias("similar_feed")
    )
    return (
        sightings.groupBy("subreddit")
        .agg(
            count_distinct("id").alias("posts"), F.max("fetched_at").alias("last_seen")
        )
        .join(feeds, "subreddit", "left_anti")
        .join(normalized_feeds, lowercase_name == col("folded"), "left")
        .drop("folded")
    )
