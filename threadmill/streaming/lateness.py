"""Measures message lateness relative to the latest timestamp seen in each partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    whole_seconds_between,
)
from threadmill.operators.messages import group_by_offset_block
from threadmill.operators.sequences import greatest
from threadmill.schemas import INT, LONG, TIMESTAMP, schema_of
from threadmill.sources.folders import BatchLog
from threadmill.streaming.runner import process_available_batches

_POSITION_FIELDS = {
    "msg_partition": INT,
    "msg_offset": LONG,
    "msg_timestamp": TIMESTAMP,
}
_LATE_MESSAGES_SCHEMA = schema_of(
    **_POSITION_FIELDS, newest_before=TIMESTAMP, seconds_late=LONG
)


class LateMessages:
    """Detects messages that lag their partition's running max timestamp by more than the tolerance.

    Each partition must arrive in offset order. The only state is one row per partition with its
    maximum offset and timestamp, prepended to the next batch to represent all earlier messages.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance_seconds: int = 10 * MINUTE
    ):
        self._newest = BatchLog(
            spark, f"{folder}/newest", schema_of(**_POSITION_FIELDS)
        )
        self._late = BatchLog(spark, f"{folder}/late", _LATE_MESSAGES_SCHEMA)
        self._progress = f"{folder}/progress"
        self._tolerance_micros = tolerance_seconds * MICROS_PER_SECOND

    def run(self, messages_df: DataFrame) -> None:
        process_available_batches(
            messages_df.select(*_POSITION_FIELDS), self._progress, self._process
        )

    def read(self) -> DataFrame:
        return self._late.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        positions_df = batch_df.persist().unionByName(self._newest.read([batch_id - 1]))
        max_cols = (F.max(name).alias(name) for name in ("msg_offset", "msg_timestamp"))
        try:
            self._newest.record(
                batch_id, lambda: positions_df.groupBy("msg_partition").agg(*max_cols)
            )
            self._late.record(batch_id, lambda: self._find_late(positions_df))
        finally:
            batch_df.unpersist()

    def _find_late(self, positions_df: DataFrame) -> DataFrame:
        timestamp_cols = ("msg_timestamp", "newest_before")
        running_max_df = group_by_offset_block().preceding(
            positions_df, newest_before=greatest("msg_timestamp")
        )
        late_df = running_max_df.filter(
            micros_between(*timestamp_cols) > self._tolerance_micros
        )
        return late_df.withColumn(
            "seconds_late", whole_seconds_between(*timestamp_cols)
        )
