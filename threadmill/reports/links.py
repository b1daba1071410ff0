"""Reports on post links, source hosts, reposts and crossposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from threadmill.functions.links import extract_links, extract_host
from threadmill.functions.times import whole_seconds_between
from threadmill.operators.graphs import find_roots
from threadmill.operators.joins import (
    HotKeys,
    estimate_broadcast_bytes,
    broadcast_if_small,
    lookup,
    prefilter,
)
from threadmill.operators.posts import get_latest_sightings
from threadmill.operators.sequences import (
    OrderedGroups,
    greatest,
    least,
    apply_over_groups,
    total,
)
from threadmill.sources.scratch import Frozen


def body_links(sightings: DataFrame) -> DataFrame:
    """Return the links in each post's latest body, extracted first to avoid shuffling bodies."""
    with_links = sightings.withColumn("links", extract_links("selftext"))
    return (
        get_latest_sightings(with_links, "subreddit", "links")
        .select("id", "subreddit", posexplode("links").alias("position", "link"))
        .select("id", (col("position") + 1).alias("link_no"), "subreddit", "link")
    )


def host_stats(posts: DataFrame) -> DataFrame:
    """Compute post, link and community counts, mean upvotes and post share per source host."""
    hosts = (
        posts.groupBy(extract_host("source_url").alias("host"))
        .agg(
            count("*").alias("posts"),
            count_distinct("source_url").alias("links"),
            count_distinct("subreddit").alias("communities"),
            avg("upvotes").alias("mean_upvotes"),
        )
        .filter(isnotnull("host"))
    )
    materialized = Frozen(hosts, posts=F.sum("posts"))
    return materialized.rows.withColumn(
        "post_share", col("posts") / lit(materialized.metrics["posts"])
    )


def reposts(posts: DataFrame) -> DataFrame:
    """Return posts that reuse a link, with the original post and time since the previous one."""
    link = col("source_url")
    order_by = ["created_utc", "id"]
    citing = posts.filter(
        isnotnull("created_utc") & (link != "") & ~link.eqNullSafe(col("url"))
    )
    citing = citing.select("source_url", *order_by)
    return apply_over_groups(
        citing, HotKeys.find(citing, ["source_url"]), order_by, _find_reposts
    )


def _find_reposts(citing: DataFrame, by_link: OrderedGroups) -> DataFrame:
    sort_key = struct(*by_link.order)
    sequenced = by_link.preceding(
        citing,
        repost_no=total(lit(1)),
        original=least(sort_key),
        previous=greatest(sort_key),
    )
    seconds_since_previous = whole_seconds_between(
        "previous.created_utc", "created_utc"
    )
    return sequenced.filter(col("repost_no") > 0).select(
        "id",
        "source_url",
        "repost_no",
        col("original.id").alias("original_id"),
        col("previous.id").alias("previous_id"),
        seconds_since_previous.alias("seconds_since_previous"),
    )


def crossposts(posts: DataFrame) -> DataFrame:
    """Resolve each post's parent (the post it links to) and the root of its crosspost chain.

    The root's link is the original source. Posts in a cycle, or leading into one, have no root.
    """
    link = col("source_url")
    citing = posts.filter(link.isNotNull() & ~link.eqNullSafe(col("url")))
    ids_by_url = posts.groupBy(col("url").alias("source_url")).agg(
        F.min("id").alias("parent")
    )
    edges = lookup(
        citing.select(col("id").alias("node"), link), ids_by_url, ["source_url"]
    )
    parents = Frozen(
        edges.drop("source_url"), bytes=estimate_broadcast_bytes("node", "parent")
    )
    roots, root_bytes = find_roots(parents.rows, parents.metrics["bytes"])

    sources = posts.select(col("id").alias("root"), link.alias("root_source_url"))
    root_sources = lookup(
        roots, prefilter(sources, roots.select("root"), root_bytes), ["root"]
    )
    is_root = isnull("parent")
    return (
        posts.select(col("id").alias("node"), link)
        .join(
            broadcast_if_small(parents.rows, parents.metrics["bytes"]), "node", "left"
        )
        .join(root_sources, "node", "left")
        .select(
            col("node").alias("id"),
            col("parent").alias("parent_id"),
            when(is_root, col("node")).otherwise(col("root")).alias("root_id"),
            when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
            when(is_root, link)
            .otherwise(col("root_source_url"))
            .alias("root_source_url"),
        )
    )
