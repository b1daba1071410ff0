"""Persistent storage for high-water marks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from threadmill.schemas import MARKS_SCHEMA
from threadmill.sources.folders import AppendOnlyFolder


class MarkLog(AppendOnlyFolder):
    """A log of all high-water marks. Each subreddit uses its maximum, so no write can lower it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MARKS_SCHEMA)

    def advance(self, published_df: DataFrame, saved_at: Column | None = None) -> int:
        """Save each subreddit's latest published creation time if it exceeds the high-water mark.

        Entries from multiple runs produce one mark per run, as each run starts from a higher mark.
        """
        saved_at = current_timestamp() if saved_at is None else saved_at
        return self.append(
            published_df.filter(col("created_utc") > col("mark"))
            .groupBy("subreddit", "mark")
            .agg(
                F.max("created_utc").alias("last_processed"),
                F.max(saved_at).alias("saved_at"),
            )
        )
