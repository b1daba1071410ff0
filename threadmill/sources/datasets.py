"""Readers for the forum's input tables, stored under a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmill import schemas
from threadmill.sources import files
from threadmill.sources.topics import FileTopic


@dataclass(frozen=True)
class ForumData:
    """Read-only access to a folder with one ``<table>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def sightings(self) -> DataFrame:
        return self._read("submissions", schemas.SIGHTINGS_SCHEMA)

    def sightings_stream(self) -> DataFrame:
        return files.stream_parquet(
            self.spark, schemas.SIGHTINGS_SCHEMA, self._path("submissions")
        )

    def topic(self) -> FileTopic:
        return FileTopic(self.spark, self._path("topic_messages"))

    def messages(self) -> DataFrame:
        return self.topic().read()

    def posts(self) -> DataFrame:
        return self._read("posts", schemas.POSTS_SCHEMA)

    def feeds(self) -> DataFrame:
        return self._read("feeds", schemas.FEEDS_SCHEMA)

    def marks(self) -> DataFrame:
        return self._read("marks", schemas.MARKS_SCHEMA)

    def commits(self) -> DataFrame:
        return self._read("consumer_offsets", schemas.COMMITS_SCHEMA)

    def staged_posts(self) -> DataFrame:
        return self._read("staged_posts", schemas.STAGED_POSTS_SCHEMA)

    def dump_lines(self) -> DataFrame:
        """Read the archived lines, with the same column names as ``dumps.read_dump_files``."""
        lines = self._read("dump_lines", schemas.DUMP_LINES_SCHEMA)
        return lines.withColumnRenamed("line_id", "landing_order")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return files.read_parquet(self.spark, schema, self._path(table))
