"""Load messages from the topic into the posts table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from threadmill.jobs.load import (
    LoadReport,
    validate_messages,
    load_validated,
    build_load_metrics,
)
from threadmill.operators.messages import ARRIVAL_ORDER
from threadmill.sources.folders import StagingLog
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.tables import PostsTable
from threadmill.sources.topics import Topic
from threadmill.streaming.runner import process_available_batches


def load_topic(
    topic: Topic,
    table: PostsTable,
    quarantine: Quarantine,
    checkpoint_dir: str,
    on_written: Callable[[LoadReport], None] | None = None,
) -> LoadReport:
    """Insert new posts from the messages received since the last checkpoint, then stop.

    Micro-batches are only parsed and staged. Once the topic is drained, all staged messages are
    loaded together, so batch size limits do not affect which version of a post is stored.

    Posts are deduplicated against the ids already in the table, so late messages are accepted and
    neither retries nor replays from a new checkpoint create duplicates. ``on_written`` is called
    after the table and quarantine writes, before the staged batches are marked as loaded.
    """
    # Fail fast on a missing or incompatible table, even if there are no new messages.
    table.require()
    validated_df = validate_messages(topic.read_stream(), quarantine)
    staging_log = StagingLog(
        validated_df.sparkSession, f"{checkpoint_dir}/staged", validated_df.schema
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_log.record(batch_id, lambda: batch_df)

    process_available_batches(validated_df, checkpoint_dir, stage_batch)
    report = LoadReport()
    pending_batches = staging_log.waiting()
    if pending_batches:
        staged_df = staging_log.read(pending_batches)
        metrics = staged_df.agg(
            *(expr.alias(name) for name, expr in build_load_metrics().items())
        ).first()
        report = load_validated(
            staged_df, metrics.asDict(), ARRIVAL_ORDER, table, quarantine
        )
        if on_written is not None:
            on_written(report)
    staging_log.settle(pending_batches)
    return report
