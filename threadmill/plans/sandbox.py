"""Isolated copies of a dataset's stores for queries that write data."""

from pyspark.sql import SparkSession

from threadmill.jobs.load import LoadReport
from threadmill.sources.datasets import ForumData
from threadmill.sources.marks import MarkLog
from threadmill.sources.scratch import new_folder
from threadmill.sources.stores import Stores
from threadmill.sources.tables import ParquetPostsTable
from threadmill.sources.topics import Topic
from threadmill.streaming.load import load_topic


class Sandbox:
    """A source dataset with initially empty stores in a new shared scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = ForumData(spark, data_dir)
        self.folder = new_folder(spark)
        self.stores = Stores.in_folder(spark, self.folder)

    def copy_posts(self) -> ParquetPostsTable:
        self.stores.table.replace(self.data.posts())
        return self.stores.table

    def copy_marks(self) -> MarkLog:
        self.stores.marks.append(self.data.marks())
        return self.stores.marks

    def load(self, topic: Topic) -> LoadReport:
        return load_topic(
            topic, self.stores.table, self.stores.quarantine, self.stores.progress
        )
