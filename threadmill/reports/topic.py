"""Data quality reports for the topic's retained messages: contents, gaps and load outcomes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from threadmill.functions.json_objects import json_type, parse_object_entries
from threadmill.functions.times import DAY, MICROS_PER_SECOND, micros_between, utc_date
from threadmill.operators.messages import (
    ARRIVAL_ORDER,
    get_first_messages,
    group_by_offset_block,
    message_text,
    parse_messages,
    get_valid_messages,
)
from threadmill.operators.posts import SIGHTING_KEY
from threadmill.operators.quantiles import nearest_rank, get_order_statistics
from threadmill.operators.rules import is_accepted
from threadmill.operators.sequences import greatest
from threadmill.schemas import POST_COLUMNS


def outcome_counts(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Count load outcomes per send date: rejected, already stored, duplicate or inserted."""
    # Pre-aggregate to one row per id and day. All rejected messages share a null id.
    daily_counts = (
        parse_messages(messages, ())
        .groupBy(
            when(is_accepted(), col("id")).alias("id"),
            utc_date("msg_timestamp").alias("msg_date"),
        )
        .count()
        .join(posts.select("id", lit(True).alias("stored")), "id", "left")
        .withColumn("first_date", F.min("msg_date").over(Window.partitionBy("id")))
    )
    is_new = isnotnull("id") & isnull("stored")
    inserted_count = count_if(is_new & (col("msg_date") == col("first_date")))

    def count_messages_if(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return daily_counts.groupBy("msg_date").agg(
        F.sum("count").alias("messages"),
        count_messages_if(isnull("id")).alias("rejected"),
        count_messages_if(col("stored")).alias("already_stored"),
        (count_messages_if(is_new) - inserted_count).alias("repeated"),
        inserted_count.alias("inserted"),
    )


def conflicts(messages: DataFrame) -> DataFrame:
    """Find posts sent in multiple versions. A load keeps only the first version."""
    arrival = struct(*ARRIVAL_ORDER, "upvotes")
    versions = (
        get_valid_messages(messages, POST_COLUMNS)
        .groupBy(*POST_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
    )
    first, last = F.min("first"), F.max("last")
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            first["upvotes"].alias("first_upvotes"),
            last["upvotes"].alias("last_upvotes"),
            first["msg_timestamp"].alias("first_sent"),
            last["msg_timestamp"].alias("last_sent"),
        )
        .filter(col("versions") > 1)
    )


def reconcile(sightings: DataFrame, messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Reconcile the listings, topic and table to report each post's pipeline status."""
    stage_dfs = (
        sightings.select(SIGHTING_KEY).distinct(),
        get_valid_messages(messages).select("id", lit(True).alias("sent")),
        posts.select("id", lit(True).alias("stored")),
    )
    stored = col("is_stored")
    sent = col("messages") > 0
    status = (
        when(stored & sent, "loaded").when(stored, "stored_only").when(sent, "pending")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs)
        .groupBy("id")
        .agg(
            count("fetched_at").alias("sightings"),
            count("sent").alias("messages"),
            (count("stored") > 0).alias("is_stored"),
        )
        .withColumn("status", status.otherwise("unpublished"))
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive retained messages in each partition."""
    previous = greatest(struct("msg_offset", "msg_timestamp"))
    lagged_df = group_by_offset_block().preceding(
        messages.select(*ARRIVAL_ORDER), previous=previous
    )
    previous_offset = col("previous.msg_offset")
    current_offset = col("msg_offset")
    return lagged_df.filter(current_offset - previous_offset > 1).select(
        "msg_partition",
        (previous_offset + 1).alias("gap_start"),
        (current_offset - 1).alias("gap_end"),
        (current_offset - previous_offset - 1).alias("missing"),
        col("previous.msg_timestamp").alias("time_before"),
        col("msg_timestamp").alias("time_after"),
    )


def schema_census(messages: DataFrame) -> DataFrame:
    """Profile the JSON fields and types producers send, flagging fields present in the table."""
    entries = posexplode(parse_object_entries(message_text())).alias(
        "position", "field_name", "value"
    )
    value_type = json_type(col("value"), message_text(), col("position"))
    return (
        messages.select("*", entries)
        .groupBy("field_name", value_type.alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_sent"),
            F.max("msg_timestamp").alias("last_sent"),
        )
        .withColumn("in_table", col("field_name").isin(*POST_COLUMNS))
    )


def publish_delays(messages: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per community, from post creation to first message."""
    delays = (
        get_first_messages(messages, ["subreddit", "created_utc"])
        .filter(isnotnull("subreddit") & isnotnull("created_utc"))
        .withColumn("value", micros_between("created_utc", "msg_timestamp"))
    )
    exceeds_one_day = col("value") > DAY * MICROS_PER_SECOND
    stats_micros = get_order_statistics(
        delays,
        ["subreddit"],
        F.sum("weight").alias("posts"),
        F.max("value").alias("max"),
        F.sum(when(exceeds_one_day, col("weight")).otherwise(0)).alias("over_one_day"),
        p50=nearest_rank(50),
        p95=nearest_rank(95),
    )
    seconds_columns = (
        (col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
        for name in ("p50", "p95", "max")
    )
    return stats_micros.select("subreddit", "posts", *seconds_columns, "over_one_day")
