"""Approximate reports built on mergeable sketches, for metrics too costly to compute exactly."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from threadmill.functions.text import has_named_author
from threadmill.functions.times import utc_date
from threadmill.operators import bloom
from threadmill.operators.joins import salt_count
from threadmill.operators.messages import get_valid_messages
from threadmill.reports.communities import filter_known_community_and_time
from threadmill.schemas import LONG, schema_of
from threadmill.sources.folders import VersionedFolder

# 2**13 registers give a standard error of 1.2 percent in at most 8 KB.
_AUTHOR_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``authors`` for each community and UTC date."""
    return (
        filter_known_community_and_time(posts)
        .filter(has_named_author())
        .groupBy("subreddit", utc_date("created_utc").alias("created_date"))
        .agg(
            count("*").alias("posts"),
            # Hash first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("author"), _AUTHOR_SKETCH_BITS).alias("authors"),
        )
    )


def estimate_trailing_authors(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct authors for each day and for the trailing window ending on that day."""
    date_window = Window.partitionBy("subreddit").orderBy(unix_date("created_date"))
    merged_sketch = hll_union_agg("authors").over(date_window.rangeBetween(1 - days, 0))
    return sketches.select(
        "subreddit",
        "created_date",
        "posts",
        hll_sketch_estimate("authors").alias("authors_1d"),
        hll_sketch_estimate(merged_sketch).alias(f"authors_{days}d"),
    )


def estimate_authors_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct authors per community over an inclusive date range."""
    return (
        sketches.filter(col("created_date").between(start_date, end_date))
        .groupBy("subreddit")
        .agg(hll_sketch_estimate(hll_union_agg("authors")).alias("authors"))
    )


def upvote_quantiles(posts: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of upvotes per community."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "upvotes", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        posts.filter(isnotnull("subreddit") & isnotnull("upvotes"))
        .groupBy("subreddit")
        .agg(
            count("*").alias("posts"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def frequent_links(messages: DataFrame, share: float = 0.002) -> DataFrame:
    """Estimate counts for links found in more than ``share`` of the messages that have a link.

    The frequent-items sketch is sized to overcount by less than ``share / 4``, so a threshold of
    ``0.75 * share`` keeps every such link and none below ``share / 2``. Each task builds one
    sketch, and the sketches are merged in two stages.
    """
    max_items_tracked = ceil(12 / share)
    top_k = ceil(2 / share)
    links = get_valid_messages(messages, ["source_url"]).filter(isnotnull("source_url"))
    salt = pmod(spark_partition_id(), salt_count(links))
    return (
        links.select("source_url", salt.alias("slice"))
        .groupBy("slice")
        .agg(
            expr(f"approx_top_k_accumulate(source_url, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
        # Group by a constant because a global approx_top_k_combine fails on empty input.
        .groupBy(lit("all").alias("slices"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= 0.75 * share * col("total"))
        .selectExpr("item AS source_url", "count AS messages")
    )


class IdBloomFilter:
    """A persisted Bloom filter using 2.5 bytes per id. An id not in it is definitely new."""

    def __init__(self, spark: SparkSession, path: str):
        columns = dict.fromkeys(("block_count", "block", *bloom.WORDS), LONG)
        self.saved = VersionedFolder(spark, path, schema_of(**columns))

    def build(self, ids: DataFrame, capacity: int | None = None) -> None:
        """Build the filter from the ``id`` column. Set ``capacity`` to leave room for more ids."""
        block_count = bloom.required_block_count(
            ids.count() if capacity is None else capacity
        )
        # An empty sentinel block that no id maps to records the size even if there are no ids yet.
        sentinel = ids.sparkSession.range(-1, 0, numPartitions=1).toDF("block")
        blocks = bloom.summarise(ids.select("id"), block_count)
        self._save(blocks.unionByName(sentinel, allowMissingColumns=True), block_count)

    def add(self, ids: DataFrame) -> None:
        """Merge newly stored ids into the filter without rescanning the existing ones."""
        blocks, block_count = self._load()
        new_blocks = bloom.summarise(ids.select("id"), block_count)
        self._save(bloom.merge(blocks.unionByName(new_blocks)), block_count)

    def screen(self, ids: DataFrame) -> DataFrame:
        """Return each distinct ``id`` with a ``maybe_stored`` membership flag."""
        flagged_ids = bloom.screen(ids.select("id").distinct(), ["id"], *self._load())
        return flagged_ids.withColumnRenamed("maybe_known", "maybe_stored")

    def _load(self) -> tuple[DataFrame, int]:
        saved = self.saved.read()
        return saved.drop("block_count"), saved.first()["block_count"]

    def _save(self, blocks: DataFrame, block_count: int) -> None:
        self.saved.replace(blocks.withColumn("block_count", lit(block_count)))
