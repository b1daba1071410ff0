"""Consumer lag based on committed topic offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    when,
    zeroifnull,
)

from threadmill.functions.times import whole_seconds_between
from threadmill.operators.groups import last_per_key
from threadmill.operators.joins import lookup, measure


def lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag in messages and seconds for each consumer and topic partition.

    The latest commit is used even if an earlier one had a higher offset. Without a commit, all
    messages are pending. ``out_of_range`` flags a commit before the first retained message or
    beyond the end offset.

    Committed offsets split each partition into ranges. Messages are aggregated per range during
    the scan, so individual messages are never shuffled or joined to consumers.
    """
    keys = ["consumer", "msg_partition"]
    latest_commits = last_per_key(commits, keys, ["committed_at", "commit_id"])
    latest_commits = latest_commits.select(*keys, "committed_offset")
    offset_ranges = _find_pending_ranges(messages, latest_commits)
    # Safe to collect: one row per topic partition.
    known_partitions = (
        messages.select("msg_partition")
        .union(commits.select("msg_partition"))
        .distinct()
    )
    partition_ids = lit([row.msg_partition for row in known_partitions.collect()]).cast(
        "array<int>"
    )
    consumers = latest_commits.select("consumer").distinct()
    consumer_partitions = consumers.withColumn("msg_partition", explode(partition_ids))

    committed = col("committed_offset")
    is_pending = committed.isNull() | (col("first_offset") >= committed)
    end_offset = F.max("last_offset") + 1
    oldest_pending = F.min(when(is_pending, col("oldest")))
    is_out_of_range = (committed < F.min("first_offset")) | (committed > end_offset)
    lag_seconds = whole_seconds_between(oldest_pending, F.max("newest"))
    return (
        consumer_partitions.join(latest_commits, keys, "left")
        .join(offset_ranges, "msg_partition", "left")
        .groupBy(*keys, committed)
        .agg(
            end_offset.alias("end_offset"),
            zeroifnull(F.sum(when(is_pending, col("messages")))).alias(
                "messages_behind"
            ),
            oldest_pending.alias("oldest_pending"),
            zeroifnull(lag_seconds).alias("seconds_behind"),
            coalesce(is_out_of_range, lit(False)).alias("out_of_range"),
        )
    )


def _find_pending_ranges(messages: DataFrame, latest_commits: DataFrame) -> DataFrame:
    """Aggregate each partition's messages into offset ranges pending for the same consumers."""
    boundaries = latest_commits.groupBy("msg_partition").agg(
        collect_set("committed_offset").alias("cuts")
    )
    offsets = messages.select("msg_partition", "msg_offset", "msg_timestamp")
    range_index = size(F.filter("cuts", lambda boundary: boundary <= col("msg_offset")))
    return (
        lookup(
            offsets,
            boundaries,
            ["msg_partition"],
            "left",
            measure(latest_commits, "consumer"),
        )
        .groupBy("msg_partition", range_index.alias("cuts_passed"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("msg_timestamp").alias("oldest"),
            F.max("msg_timestamp").alias("newest"),
        )
    )
