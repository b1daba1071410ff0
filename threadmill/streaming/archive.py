"""A date-partitioned archive of the raw topic, for replays and audits after retention expires."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright
from pyspark.sql.types import DateType, StructField, StructType

from threadmill.functions.times import utc_date
from threadmill.schemas import ENVELOPE_SCHEMA
from threadmill.sources import files
from threadmill.sources.topics import FileTopic
from threadmill.streaming.runner import run_available_now

ARCHIVE_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField("archive_date", DateType())])

# Repartition by blocks of 2**bits offsets to spread a spike on one date and partition across tasks.
_OFFSET_RUN_BITS = 17


@dataclass(frozen=True)
class TopicArchive:
    """Archives each message's payload and envelope unchanged, partitioned by UTC publish date.

    Spark's file sink logs the files of each committed micro-batch and readers see only those
    files, so a restart neither drops nor duplicates messages. The checkpoint is stored in the same
    folder because it must stay consistent with the sink's log.
    """

    spark: SparkSession
    path: str

    def run(self, messages_df: DataFrame) -> None:
        """Append all messages that previous runs have not archived, regardless of their date."""
        dated_df = messages_df.select(
            *ENVELOPE_SCHEMA.names, utc_date("msg_timestamp").alias("archive_date")
        )
        offset_block = shiftright("msg_offset", _OFFSET_RUN_BITS)
        writer = dated_df.repartition("archive_date", offset_block).writeStream.format(
            "parquet"
        )
        run_available_now(
            writer.partitionBy("archive_date").option("path", self.path), self.progress
        )

    @property
    def progress(self) -> str:
        return f"{self.path}/_progress"

    def read(self) -> DataFrame:
        return files.read_parquet(self.spark, ARCHIVE_SCHEMA, self.path)

    def as_topic(self) -> FileTopic:
        """Return the archive as a topic to load. Commands also accept its path as ``--topic``."""
        return FileTopic(self.spark, self.path)
