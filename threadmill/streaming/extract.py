"""The streaming extract job, which treats each incoming poll as a separate run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.jobs.extract import DEFAULT_SETTINGS, ExtractSettings, publish_entries
from threadmill.operators.listings import build_poll_listings
from threadmill.operators.marks import is_new, with_marks, with_poll_marks
from threadmill.schemas import DOUBLE, STRING, TIMESTAMP, schema_of
from threadmill.sources.folders import BatchLog
from threadmill.sources.marks import MarkLog
from threadmill.sources.scratch import Frozen
from threadmill.sources.topics import Topic
from threadmill.streaming.runner import process_available_batches

_ENTRIES_SCHEMA = schema_of(
    id=STRING, fetched_at=TIMESTAMP, subreddit=STRING, created_utc=DOUBLE, mark=DOUBLE
)


class ContinuousExtract:
    """Publishes the new posts from each poll. Polls must arrive complete and in time order.

    Each batch records its entries in a write-ahead log before publishing, so a retry makes the
    same selection even if the high-water marks have advanced. As in the batch extract, a post is
    published twice only if the job stops between publishing it and saving the marks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        marks: MarkLog,
        settings: ExtractSettings = DEFAULT_SETTINGS,
    ):
        self._entries = BatchLog(spark, f"{folder}/entries", _ENTRIES_SCHEMA)
        self._progress = f"{folder}/progress"
        self._topic = topic
        self._marks = marks
        self._settings = settings

    def run(self, sightings_df: DataFrame, feeds_df: DataFrame) -> None:
        process_available_batches(
            sightings_df,
            self._progress,
            lambda polls_df, batch_id: self._publish(polls_df, batch_id, feeds_df),
        )

    def read(self) -> DataFrame:
        """Return the published entries, each with the high-water mark it was compared against."""
        return self._entries.read().withColumnRenamed("mark", "mark_before")

    def _publish(self, polls_df: DataFrame, batch_id: int, feeds_df: DataFrame) -> None:
        saved_marks_df = self._marks.read()
        is_above_mark = is_new(self._settings.lookback_seconds)
        if batch_id in self._entries:
            logged_df = self._entries.read([batch_id]).drop("mark")
            entries_df = with_marks(logged_df, saved_marks_df).filter(is_above_mark)
        else:
            with Frozen(
                build_poll_listings(polls_df, feeds_df, self._settings.ranking)
            ) as listings:
                marked_df = with_poll_marks(listings.rows, saved_marks_df)
                entries_df = self._entries.record(
                    batch_id, lambda: marked_df.filter(is_above_mark)
                )
        polled_at = col("fetched_at")
        publish_entries(
            entries_df, polls_df, self._topic, self._marks, self._settings, polled_at
        )
