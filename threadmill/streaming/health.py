"""Topic traffic metrics for detecting stalled partitions and producers of malformed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, window, zeroifnull

from threadmill.operators.messages import parse_messages
from threadmill.schemas import INT, LONG, TIMESTAMP, schema_of
from threadmill.sources.folders import VersionedFolder, empty_table
from threadmill.streaming.runner import run_available_now

_TRAFFIC_SCHEMA = schema_of(
    msg_partition=INT,
    hour_start=TIMESTAMP,
    messages=LONG,
    value_bytes=LONG,
    rejected=LONG,
)


class TopicHealth:
    """Counts messages, bytes and rejected messages per partition and publish hour.

    The counts are kept in Spark's state store. State is one row per partition and hour regardless
    of throughput, so no watermark is needed and late messages are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedFolder(spark, f"{folder}/table", _TRAFFIC_SCHEMA)
        self._progress = f"{folder}/progress"

    def run(self, messages_df: DataFrame) -> None:
        traffic_df = (
            parse_messages(messages_df, ())
            .groupBy("msg_partition", window("msg_timestamp", "1 hour"))
            .agg(
                count("*").alias("messages"),
                F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
                count("reject_reason").alias("rejected"),
            )
            .withColumn("hour_start", col("window.start"))
        )
        writer = traffic_df.writeStream.outputMode("complete")
        run_available_now(writer.foreachBatch(self._save), self._progress)

    def read(self) -> DataFrame:
        if not self._table.version():
            return empty_table(self._table.spark, _TRAFFIC_SCHEMA)
        return self._table.read()

    def _save(self, traffic_df: DataFrame, _: int) -> None:
        self._table.replace(traffic_df)
