"""The posts table interface used by the load job, with Parquet and catalog implementations."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from threadmill.operators.joins import prefilter
from threadmill.schemas import POST_COLUMNS, POSTS_SCHEMA
from threadmill.sources import files
from threadmill.sources.folders import VersionedFolder, append_parquet, empty_table

DEFAULT_BUCKETS = 1_024


class PostsTable(Protocol):
    def create(self) -> None:
        """Create the table if it does not already exist."""

    def require(self) -> None:
        """Raise an error if the table does not exist, without reading any rows."""

    def read(self) -> DataFrame:
        """Read the stored posts. A missing or unreadable table raises instead of reading empty."""

    def stored_ids(self, ids_df: DataFrame, id_bytes: int) -> DataFrame:
        """Return the stored ids found in ``ids_df``, and maybe others if it can't be broadcast."""

    def append(self, posts_df: DataFrame) -> int:
        """Append posts that are valid and not yet stored, and return the number written."""


class ParquetPostsTable(VersionedFolder):
    """A Parquet posts table. Loads append to the current version; corrections write a new one.

    Parquet does not enforce constraints, so write rows through ``jobs.load.load_posts``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, POSTS_SCHEMA)

    def create(self) -> None:
        if self.version():
            return
        if files.find(self.spark, self.path + "/{*.parquet,*=*,*/*.parquet}"):
            raise FileExistsError(
                f"{self.path} holds other data; import that into a new table"
            )
        self.replace(empty_table(self.spark, POSTS_SCHEMA))

    def require(self) -> None:
        self.location()

    def stored_schema(self) -> StructType:
        """Return the schema, including constraints, declared in the table's Parquet files."""
        return self.spark.read.parquet(self.location()).schema

    def stored_ids(self, ids_df: DataFrame, id_bytes: int) -> DataFrame:
        return prefilter(self.read().select("id"), ids_df, id_bytes)

    def append(self, posts_df: DataFrame) -> int:
        return append_parquet(posts_df, POSTS_SCHEMA, self.location())

    def appended_since(self, snapshot_df: DataFrame) -> DataFrame:
        """Return posts added to this version since the snapshot was read. Scans only new files."""
        new_files = set(self.read().inputFiles()) - set(snapshot_df.inputFiles())
        if not new_files:
            return empty_table(self.spark, POSTS_SCHEMA)
        return files.read_parquet(
            self.spark, POSTS_SCHEMA, *map(unquote, sorted(new_files))
        )


@dataclass(frozen=True)
class CatalogPostsTable:
    """A posts table in the session catalog, bucketed by id when created by this class.

    Bucketing lets a batch of any size look up existing ids without shuffling the table.
    Each load writes one file per bucket, so this is best suited to infrequent, large loads.
    """

    spark: SparkSession
    name: str
    buckets: int = DEFAULT_BUCKETS

    def create(self) -> None:
        writer = (
            empty_table(self.spark, POSTS_SCHEMA).write.format("parquet").mode("ignore")
        )
        writer.bucketBy(self.buckets, "id").sortBy("id").saveAsTable(self.name)

    def require(self) -> None:
        self.spark.catalog.getTable(self.name)

    def read(self) -> DataFrame:
        # File listings are cached per session, and a streaming query appends from its own session.
        self.spark.catalog.refreshTable(self.name)
        return (
            self.spark.read.options(**files.STRICT_READ)
            .table(self.name)
            .select(*POST_COLUMNS)
        )

    def stored_ids(self, ids_df: DataFrame, id_bytes: int) -> DataFrame:
        return prefilter(self.read().select("id"), ids_df, id_bytes)

    def append(self, posts_df: DataFrame) -> int:
        observation = Observation()
        bucketed_df = posts_df.repartition(self.buckets, "id").to(
            self.spark.table(self.name).schema
        )
        bucketed_df.observe(observation, count("*").alias("rows")).write.insertInto(
            self.name
        )
        return observation.get["rows"]
