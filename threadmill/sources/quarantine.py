"""Quarantine storage for rejected records and their reject reasons, for inspection and replay."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from threadmill import schemas
from threadmill.schemas import STRING, TIMESTAMP, schema_of
from threadmill.sources.folders import AppendOnlyFolder


class Quarantine(AppendOnlyFolder):
    """Stores rejected rows. ``keys`` identify the source record, so reruns add no duplicates."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(
            spark, path, StructType([*schema, StructField("reject_reason", STRING)])
        )
        self.keys = list(keys)

    @classmethod
    def for_messages(cls, spark: SparkSession, path: str) -> Self:
        schema = StructType([*schemas.ENVELOPE_SCHEMA, StructField("id", STRING)])
        return cls(spark, path, schema, ["topic", "msg_partition", "msg_offset"])

    @classmethod
    def for_dump_lines(cls, spark: SparkSession, path: str) -> Self:
        schema = schema_of(dump_file=STRING, raw_line=STRING)
        return cls(spark, path, schema, schema.names)

    @classmethod
    def for_staged_posts(cls, spark: SparkSession, path: str) -> Self:
        schema = StructType(
            [schemas.STAGED_POSTS_SCHEMA["stage_id"], *schemas.POSTS_SCHEMA]
        )
        return cls(spark, path, schema, ["stage_id"])

    @classmethod
    def for_sightings(cls, spark: SparkSession, path: str) -> Self:
        schema = schema_of(id=STRING, fetched_at=TIMESTAMP)
        return cls(spark, path, schema, schema.names)

    def add(self, rejected_df: DataFrame) -> int:
        """Append rows that are not already quarantined and return the number written."""
        if self.exists():
            existing_keys_df = self.read().select(self.keys).distinct()
            rejected_df = rejected_df.join(existing_keys_df, self.keys, "left_anti")
        # Rejected rows are sparse across partitions, so rebalance to avoid one small file per task.
        return self.append(rejected_df.select(self.schema.names).hint("rebalance"))
