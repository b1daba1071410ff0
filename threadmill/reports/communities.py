"""Reports on community activity and relationships between communities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count_distinct,
    date_from_unix_date,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from threadmill.functions.rows import evaluate_once
from threadmill.functions.text import has_named_author
from threadmill.functions.times import utc_date, utc_hour, utc_week
from threadmill.operators.graphs import page_rank
from threadmill.operators.groups import top_n
from threadmill.operators.joins import lookup
from threadmill.operators.overlap import NamedSets
from threadmill.operators.quantiles import (
    nearest_rank,
    upper_middle,
    get_order_statistics,
)
from threadmill.sources.scratch import Frozen, keeping_only_result

ALL_COMMUNITIES = "*"
ALL_HOURS = -1


def filter_known_community_and_time(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null community and creation time."""
    return posts.filter(isnotnull("subreddit") & isnotnull("created_utc"))


def daily_activity(posts: DataFrame) -> DataFrame:
    """Aggregate activity per community and UTC date, including a rolling 7-day post count."""
    window_7d = (
        Window.partitionBy("subreddit")
        .orderBy(unix_date("created_date"))
        .rangeBetween(-6, 0)
    )
    return (
        filter_known_community_and_time(posts)
        .groupBy("subreddit", utc_date("created_utc").alias("created_date"))
        .agg(
            F.count("*").alias("posts"),
            count_distinct(when(has_named_author(), col("author"))).alias("authors"),
            zeroifnull(F.sum("upvotes")).alias("total_upvotes"),
            zeroifnull(F.sum("num_comments")).alias("total_comments"),
        )
        .withColumn("posts_7d", F.sum("posts").over(window_7d))
    )


def unusual_days(
    posts: DataFrame, history_days: int = 14, deviations: float = 3
) -> DataFrame:
    """Detect anomalies in each community's daily post count against ``usual``, its trailing median.

    A day is a ``spike`` or ``drop`` if it differs by more than ``deviations`` times the median
    absolute deviation (``spread``, treated as at least 1). Days without posts count as 0. Days are
    evaluated once the community has a full history window, through the last day with any post.
    Days where both the count and the median are 0 are omitted.
    """
    day = unix_date(utc_date("created_utc")).alias("day")
    counts = Frozen(
        filter_known_community_and_time(posts).groupBy("subreddit", day).count(),
        last_day=F.max("day"),
    )
    # Explode each count to the days whose window includes it, so long gaps produce no rows.
    day_offset = col("later")
    daily_history = (
        counts.rows.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("subreddit"))
        )
        .withColumn("later", explode(sequence(lit(0), lit(history_days))))
        .withColumn("day", col("day") + day_offset)
        .filter(
            col("day").between(
                col("first_day") + history_days, counts.metrics["last_day"]
            )
        )
        .groupBy("subreddit", date_from_unix_date("day").alias("created_date"))
        .agg(
            F.sum(when(day_offset == 0, col("count")).otherwise(0)).alias("posts"),
            collect_list(when(day_offset > 0, col("count"))).alias("history"),
        )
    )
    zero_padding = array_repeat(lit(0), history_days - F.size("history"))
    abs_deviations = transform("history", lambda count: F.abs(count - col("usual")))
    delta = col("posts") - col("usual")
    threshold = deviations * greatest("spread", lit(1))
    status = (
        when(delta > threshold, "spike")
        .when(-delta > threshold, "drop")
        .otherwise("normal")
    )
    return (
        daily_history.withColumn("history", concat("history", zero_padding))
        .withColumn("usual", _median(col("history"), history_days))
        .filter("posts > 0 OR usual > 0")
        .withColumn("spread", _median(abs_deviations, history_days))
        .select(
            "subreddit",
            "created_date",
            "posts",
            "usual",
            "spread",
            status.alias("status"),
        )
    )


def _median(values: Column, length: int) -> Column:
    return evaluate_once(
        sort_array(values), lambda x: (x[(length - 1) // 2] + x[length // 2]) / 2
    )


def weekly_digest(posts: DataFrame, size: int = 10) -> DataFrame:
    """Return the top posts by upvotes for each community and week."""
    week_start = utc_week("created_utc").alias("week_start")
    detail_cols = ["id", "text", "upvotes", "source_url"]
    weekly = filter_known_community_and_time(posts).select(
        "subreddit", week_start, *detail_cols
    )
    order_by = [desc_nulls_last("upvotes"), "id"]
    top_posts = top_n(weekly, ["subreddit", "week_start"], order_by, size, "week_rank")
    return top_posts.select("subreddit", "week_start", "week_rank", *detail_cols)


def hour_profile(posts: DataFrame) -> DataFrame:
    """Compute post counts and exact median upvotes over a cube of community and UTC hour."""
    community = col("subreddit")
    hour = col("utc_hour")
    grains = {
        "community_hour": (community, hour),
        "community": (community, lit(ALL_HOURS)),
        "hour": (lit(ALL_COMMUNITIES), hour),
        "all": (lit(ALL_COMMUNITIES), lit(ALL_HOURS)),
    }
    grouping_sets = (
        struct(
            lit(grain).alias("grain"),
            community_key.alias("subreddit"),
            hour_key.alias("utc_hour"),
        )
        for grain, (community_key, hour_key) in grains.items()
    )
    # Pre-aggregate so that distinct scores, rather than posts, are exploded to all four grains.
    base_keys = (
        community,
        utc_hour("created_utc").alias("utc_hour"),
        col("upvotes").alias("value"),
    )
    score_counts = filter_known_community_and_time(posts).groupBy(*base_keys).count()
    scores = score_counts.select(inline(array(*grouping_sets)), "value", "count")
    keys = ["grain", "subreddit", "utc_hour"]
    positions = {"lower": nearest_rank(50), "upper": upper_middle}
    order_stats = get_order_statistics(
        scores, keys, F.sum("weight").alias("posts"), copies="count", **positions
    )
    median = (col("lower").cast("double") + col("upper")) / 2
    return order_stats.select(*keys, "posts", median.alias("median_upvotes"))


def build_author_sets(posts: DataFrame) -> NamedSets:
    """Build the set of named authors for each community."""
    authored_posts = posts.filter(isnotnull("subreddit") & has_named_author())
    return NamedSets(authored_posts.selectExpr("subreddit AS name", "author AS member"))


@keeping_only_result
def author_overlap(posts: DataFrame, neighbours: int = 10) -> DataFrame:
    """Return each community's nearest neighbours by proportion of shared authors."""
    nearest = build_author_sets(posts).nearest(neighbours).drop("size")
    column_mapping = {
        "name": "subreddit",
        "rank": "neighbour_rank",
        "shared": "shared_authors",
    }
    return nearest.withColumnsRenamed(column_mapping)


def count_citations(posts: DataFrame) -> DataFrame:
    """Count citations from each ``source`` community to each ``target`` as an edge ``weight``."""

    def count_posts_by_link(link_col: str, community_alias: str) -> DataFrame:
        return (
            posts.filter(isnotnull("subreddit") & isnotnull(link_col))
            .groupBy(
                col(link_col).alias("link"), col("subreddit").alias(community_alias)
            )
            .agg(F.count("*").alias(f"{community_alias}_posts"))
        )

    # Pre-aggregate so that a heavily cited post joins to only one row per citing community.
    return (
        lookup(
            count_posts_by_link("source_url", "source"),
            count_posts_by_link("url", "target"),
            ["link"],
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum(col("source_posts") * col("target_posts")).alias("weight"))
    )


@keeping_only_result
def link_rank(posts: DataFrame) -> DataFrame:
    """Compute each community's citation counts and PageRank in the citation graph."""
    edges = Frozen(count_citations(posts)).rows
    node_weights = (
        edges.selectExpr("source AS node", "0L AS in_weight", "weight AS out_weight")
        .union(edges.selectExpr("target", "weight", "0L"))
        .union(posts.filter(isnotnull("subreddit")).selectExpr("subreddit", "0L", "0L"))
    )
    totals = (F.sum(name).alias(name) for name in ("in_weight", "out_weight"))
    nodes = Frozen(node_weights.groupBy("node").agg(*totals)).rows
    return nodes.join(page_rank(nodes, edges), "node").selectExpr(
        "node AS subreddit",
        "in_weight AS citations_in",
        "out_weight AS citations_out",
        "rank AS link_rank",
    )
