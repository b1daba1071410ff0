"""Message topics backed by Kafka, or by a Parquet folder for running without a broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from threadmill.functions.rows import row_index_in_partition
from threadmill.operators.joins import estimate_broadcast_bytes, broadcast_if_small
from threadmill.schemas import ENVELOPE_SCHEMA
from threadmill.sources import files
from threadmill.sources.folders import append_parquet
from threadmill.sources.scratch import Frozen

DEFAULT_TOPIC = "forum_posts"

# Kafka's CreateTime timestamp type, meaning the producer set the timestamp.
_CREATE_TIME_TYPE = 0

# Maps Spark's Kafka source columns to this library's column names.
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


class Topic(Protocol):
    def create(self) -> None:
        """Initialize the topic so that it can be read before any message is published."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each ``msg_value`` with its ``msg_timestamp`` and no key.

        Raises an error unless every message is persisted.
        """

    def read(self) -> DataFrame:
        """Read all retained messages with their envelope columns."""

    def read_stream(self) -> DataFrame:
        """Stream messages with their envelope columns, from the first one not yet checkpointed."""


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files with the envelope schema."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None

    def create(self) -> None:
        files.make_folder(self.spark, self.path)

    def publish(self, messages_df: DataFrame) -> None:
        """Append each Spark partition to the topic partition with the same id.

        Messages are shuffled only if there are too many partitions to broadcast their last offsets.
        """
        self.create()
        offsets_df = (
            self.read()
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("last_offset"))
        )
        indexed_df = messages_df.select(
            "msg_value",
            "msg_timestamp",
            spark_partition_id().alias("msg_partition"),
            row_index_in_partition().alias("row_in_task"),
        )
        envelope_cols = {
            "msg_offset": coalesce(col("last_offset") + 1, lit(0)) + col("row_in_task"),
            "topic": lit(self.name),
            "msg_key": lit(None).cast("binary"),
            "timestamp_type": lit(_CREATE_TIME_TYPE),
        }
        with Frozen(offsets_df, bytes=estimate_broadcast_bytes()) as last_offsets:
            lookup_df = broadcast_if_small(
                last_offsets.rows, last_offsets.metrics["bytes"]
            )
            self.append(
                indexed_df.join(lookup_df, "msg_partition", "left").withColumns(
                    envelope_cols
                )
            )

    def append(self, messages_df: DataFrame) -> int:
        """Append messages that already have envelope columns and return the number written."""
        return append_parquet(messages_df, ENVELOPE_SCHEMA, self.path)

    def read(self) -> DataFrame:
        return files.read_parquet(self.spark, ENVELOPE_SCHEMA, self.path).select(
            ENVELOPE_SCHEMA.names
        )

    def read_stream(self) -> DataFrame:
        stream_df = files.stream_parquet(
            self.spark, ENVELOPE_SCHEMA, self.path, self.files_per_batch
        )
        return stream_df.select(ENVELOPE_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector.

    ``options``, such as ``kafka.sasl.*`` or ``minPartitions``, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> None:
        """No-op: partitions and retention are managed by the cluster administrator."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages and wait for acks from all replicas. The connector sets timestamps."""
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        values_df = messages_df.select(col("msg_value").alias("value"))
        values_df.write.format("kafka").options(**options).mode("append").save()

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read)

    def read_stream(self) -> DataFrame:
        return self._subscribe(self.spark.readStream)

    def _subscribe(self, reader) -> DataFrame:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split the offset range of a hot Kafka partition across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        records_df = reader.format("kafka").options(**self._options(defaults)).load()
        return records_df.withColumnsRenamed(_KAFKA_COLUMNS).select(
            ENVELOPE_SCHEMA.names
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
