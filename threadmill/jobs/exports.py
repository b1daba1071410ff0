"""Export, republish and compaction jobs for the posts table and the topic."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, StructField, StructType

from threadmill.functions.times import utc_date, format_utc
from threadmill.operators.groups import first_per_key
from threadmill.operators.messages import ARRIVAL_ORDER, encode_posts, parse_messages
from threadmill.operators.rules import is_accepted
from threadmill.schemas import ENVELOPE_SCHEMA, POSTS_SCHEMA, STRING
from threadmill.sources.folders import AppendOnlyFolder, VersionedFolder
from threadmill.sources.tables import ParquetPostsTable
from threadmill.sources.topics import FileTopic, Topic

log = logging.getLogger(__name__)

EXPORT_SCHEMA = StructType(
    [
        *POSTS_SCHEMA,
        StructField("created_date", DateType()),
        StructField("date_text", STRING),
    ]
)


def export_by_date(posts: DataFrame, path: str) -> VersionedFolder:
    """Overwrite the export at ``path`` with the posts, partitioned by UTC creation date."""
    dated_posts = posts.withColumns(
        {
            "created_date": utc_date("created_utc"),
            "date_text": format_utc("created_utc"),
        }
    )
    export = VersionedFolder(posts.sparkSession, path, EXPORT_SCHEMA)
    # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
    export.replace(
        dated_posts.hint("rebalance", "created_date"), partition_by=["created_date"]
    )
    return export


def republish(posts: DataFrame, topic: Topic) -> int:
    """Publish every post to the topic, so a new consumer can catch up on data past retention."""
    observation = Observation()
    topic.publish(
        encode_posts(posts).observe(observation, count("*").alias("messages"))
    )
    published_count = observation.get["messages"]
    log.info("Republished %d posts", published_count)
    return published_count


def compact_table(table: ParquetPostsTable) -> None:
    """Compact the table into a new version with a few large files, sorted by creation time.

    Every load adds small files. Sorting lets time-range scans skip files outside the range.
    """
    sort_columns = ("created_utc", "id")
    table.replace(
        table.read()
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def compact_topic(messages: DataFrame, target: FileTopic) -> DataFrame:
    """Deduplicate into a new topic, keeping each post's first valid message, as a load would.

    Returns the retained messages unchanged, each with its ``id`` and its number of valid duplicates
    in ``copies_dropped``. Both are stored alongside the envelope and ignored by topic readers.
    """
    target.create()
    if not target.read().isEmpty():
        raise FileExistsError(f"The topic at {target.path} already holds messages")
    valid = (
        parse_messages(messages, ())
        .filter(is_accepted())
        .select("id", *ENVELOPE_SCHEMA.names)
    )
    deduplicated = first_per_key(
        valid, ["id"], ARRIVAL_ORDER, (count("*") - 1).alias("copies_dropped")
    )
    output_folder = AppendOnlyFolder(target.spark, target.path, deduplicated.schema)
    log.info("Kept %d messages", output_folder.append(deduplicated))
    return output_folder.read()
