"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from threadmill.sources.scratch import releasing


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from the checkpoint, process all available data, commit progress and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its id, at least once per batch.

    Any scratch data that the callback materializes is removed when it returns.
    """

    def process_and_release(batch_df: DataFrame, batch_id: int) -> None:
        with releasing():
            process_batch(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.foreachBatch(process_and_release), checkpoint_dir
    )
