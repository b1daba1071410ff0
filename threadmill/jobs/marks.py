"""Watermark maintenance jobs: import watermarks, drop future-dated ones and rebuild them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from threadmill.functions.times import DAY, to_epoch_seconds
from threadmill.operators.marks import with_marks
from threadmill.operators.messages import parse_messages
from threadmill.schemas import DOUBLE, schema_of
from threadmill.sources.files import STRICT_READ
from threadmill.sources.marks import MarkLog
from threadmill.sources.scratch import Frozen

log = logging.getLogger(__name__)


def import_watermark(path: str, community: str, watermark_log: MarkLog) -> int:
    """Take over a mark from a JSON file such as ``{"last_processed": 1740000000.0}``.

    An extract that followed one community can then be replaced without publishing anything twice.
    A file without that key saves nothing, and invalid JSON fails. Returns the number saved.
    """
    reader = watermark_log.spark.read.schema(schema_of(last_processed=DOUBLE)).options(
        **STRICT_READ
    )
    imported = reader.json(path, multiLine=True, mode="FAILFAST").dropna()
    return watermark_log.append(
        imported.withColumns(
            {"subreddit": lit(community), "saved_at": current_timestamp()}
        )
    )


def drop_future_watermarks(
    watermarks: DataFrame, target: MarkLog, tolerance_seconds: int = DAY
) -> int:
    """Copy the watermarks to a new log, excluding those that were future-dated when saved.

    The maximum watermark applies, so one future-dated post blocks its community until that time,
    and no later write can lower it. In the new log the community falls back to its highest valid
    watermark. While that post is still listed, the extract needs ``max_lead_seconds``, or it saves
    the same watermark again. Returns the number of watermarks retained.
    """
    if target.exists():
        raise FileExistsError(f"There are marks at {target.path} already")
    lead_seconds = zeroifnull("last_processed") - unix_seconds("saved_at")
    retained_count = target.append(watermarks.filter(lead_seconds <= tolerance_seconds))
    log.info("Kept %d marks", retained_count)
    return retained_count


def rebuild_watermarks(
    messages: DataFrame, posts: DataFrame, watermark_log: MarkLog
) -> DataFrame:
    """Rebuild each community's watermark from the latest creation time in the topic and the table.

    Posts without text are published too, so any message with an id counts, unless its creation time
    is after its message timestamp. Both stores are read in full before any write, and only
    watermarks that advance are saved. Returns each ``subreddit`` for which a watermark was found,
    with its source in ``taken_from``.
    """
    published = parse_messages(messages, ["subreddit", "created_utc"])
    published = published.filter(
        isnotnull("id") & (col("created_utc") <= col("msg_timestamp"))
    )
    creation_times = published.selectExpr(
        "subreddit", "created_utc", "created_utc AS in_topic"
    ).unionByName(posts.select("subreddit", "created_utc"), allowMissingColumns=True)
    max_created_utc = F.max("created_utc")
    rebuilt = Frozen(
        creation_times.filter(isnotnull("subreddit") & (unix_micros("created_utc") > 0))
        .groupBy("subreddit")
        .agg(
            to_epoch_seconds(max_created_utc).cast("double").alias("last_processed"),
            when(F.max("in_topic") == max_created_utc, "topic")
            .otherwise("table")
            .alias("taken_from"),
        )
    ).rows
    updates = with_marks(rebuilt, watermark_log.read()).filter("last_processed > mark")
    log.info(
        "Saved %d marks",
        watermark_log.append(updates.withColumn("saved_at", current_timestamp())),
    )
    return rebuilt.select("subreddit", "taken_from")
