"""The data stores that persist a deployment's state between runs."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from threadmill.sources.database import (
    DEFAULT_CONNECTIONS,
    JdbcPostsTable,
    get_credentials,
)
from threadmill.sources.marks import MarkLog
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.tables import (
    DEFAULT_BUCKETS,
    CatalogPostsTable,
    ParquetPostsTable,
    PostsTable,
)
from threadmill.sources.topics import FileTopic, KafkaTopic, Topic

# Session settings with this prefix are passed to the Kafka connector with the prefix stripped.
KAFKA_OPTION_PREFIX = "spark.threadmill.topic."


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic at ``kafka://host:port[,host:port]/name`` or ``folder[#files per batch]``."""
    if not location.startswith("kafka://"):
        folder, _, max_files = location.partition("#")
        return FileTopic(
            spark, folder, files_per_batch=int(max_files) if max_files else None
        )
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"Expected kafka://host:port/name, not {location}")
    options = {
        key.removeprefix(KAFKA_OPTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(KAFKA_OPTION_PREFIX)
    }
    return KafkaTopic(spark, servers, name, options)


def open_table(spark: SparkSession, location: str) -> PostsTable:
    """Open a table at ``jdbc:...[#name[#connections]]``, ``catalog:name[#buckets]`` or a folder."""
    uri, _, fragment = location.partition("#")
    if uri.startswith("jdbc:"):
        name, _, connection_count = fragment.partition("#")
        connections = int(connection_count or DEFAULT_CONNECTIONS)
        return JdbcPostsTable(
            spark, uri, name or "posts", get_credentials(), connections
        )
    if uri.startswith("catalog:"):
        name = uri.removeprefix("catalog:")
        return CatalogPostsTable(spark, name, int(fragment or DEFAULT_BUCKETS))
    return ParquetPostsTable(spark, location)


@dataclass(frozen=True)
class Stores:
    """The stores used by the extract and load jobs.

    The extract writes ``topic`` and ``marks``. The load reads the topic and writes the rest.
    """

    topic: Topic
    marks: MarkLog
    table: PostsTable
    quarantine: Quarantine
    progress: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        topic: str,
        marks: str,
        table: str,
        quarantine: str,
        progress: str,
    ) -> Self:
        return cls(
            open_topic(spark, topic),
            MarkLog(spark, marks),
            open_table(spark, table),
            Quarantine.for_messages(spark, quarantine),
            progress,
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Open each store in a subfolder named after its field."""
        return cls.at(spark, *(f"{folder}/{field.name}" for field in fields(cls)))
