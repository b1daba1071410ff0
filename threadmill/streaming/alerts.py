"""Repost alerts for incoming posts whose source URL appears in an earlier stored post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from threadmill.operators.groups import first_per_key
from threadmill.operators.joins import estimate_broadcast_bytes, lookup, prefilter
from threadmill.operators.messages import get_valid_messages
from threadmill.schemas import INT, LONG, STRING, TIMESTAMP, schema_of
from threadmill.sources.folders import BatchLog
from threadmill.sources.scratch import Frozen
from threadmill.streaming.runner import process_available_batches

_ALERTS_SCHEMA = schema_of(
    msg_partition=INT,
    msg_offset=LONG,
    id=STRING,
    source_url=STRING,
    original_id=STRING,
    original_created=TIMESTAMP,
)


class RepostAlerts:
    """Joins the stream to the earliest stored post for each URL and writes each alert exactly once.

    A plain stream-static join would shuffle the whole table for every micro-batch. Instead, the
    table is filtered by the batch's URLs during the scan, and skewed URLs are salted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._alerts = BatchLog(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        self._progress = f"{folder}/progress"

    def run(self, messages_df: DataFrame, posts_df: DataFrame) -> None:
        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            with Frozen(
                batch_df, link_bytes=estimate_broadcast_bytes("source_url")
            ) as batch:
                self._alerts.record(batch_id, lambda: _find_reposts(batch, posts_df))

        incoming_df = _filter_posts_with_links(
            get_valid_messages(messages_df, ["source_url", "created_utc"])
        )
        process_available_batches(incoming_df, self._progress, write_alerts)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _filter_posts_with_links(posts_df: DataFrame) -> DataFrame:
    return posts_df.filter((col("source_url") != "") & isnotnull("created_utc"))


def _find_reposts(batch: Frozen, posts_df: DataFrame) -> DataFrame:
    join_keys = ["source_url"]
    stored_df = _filter_posts_with_links(posts_df).selectExpr(
        *join_keys, "id AS original_id", "created_utc AS original_created"
    )
    candidates_df = prefilter(
        stored_df, batch.rows.select(join_keys), batch.metrics["link_bytes"]
    )
    originals_df = first_per_key(
        candidates_df, join_keys, ["original_created", "original_id"]
    )
    matched_df = lookup(batch.rows, originals_df, join_keys)
    return matched_df.filter("original_id != id AND original_created < created_utc")
