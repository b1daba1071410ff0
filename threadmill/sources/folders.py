"""Parquet-backed table storage. Never overwrites a file or deletes files from a previous run.

Each class assumes a single writer. Concurrent readers are supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.sources import files

# Used instead of Spark's _SUCCESS file, which object store committers delete when an append starts.
_COMPLETE_MARKER = "_COMPLETE"

# Per-version manifest of the data files carried over from previous versions.
_CARRIED_MANIFEST = "_CARRIED"

# Number of consecutive batches or segments compacted into one segment at the next level.
_MERGE_FACTOR = 4


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0, numPartitions=1).select().to(schema)


def append_parquet(df: DataFrame, schema: StructType, folder: str) -> int:
    """Append the schema's columns, matched by name, and return the number of rows written."""
    observation = Observation()
    aligned_df = df.select(*schema.names).to(schema)
    aligned_df.observe(observation, F.count("*").alias("rows")).write.mode(
        "append"
    ).parquet(folder)
    return observation.get["rows"]


class AppendOnlyFolder:
    """An append-only Parquet folder. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return files.read_parquet(self.spark, self.schema, self.path)

    def append(self, df: DataFrame) -> int:
        return append_parquet(df, self.schema, self.path)


class _NumberedFolders:
    """Stores data in ``<number>/<attempt>`` subfolders, each committed by a marker file."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _complete(self, number: int | None = None) -> dict[int, str]:
        """Map each number to its committed folder. If ``number`` is given, list only that one."""
        prefix = "[0-9]*" if number is None else f"{number:08d}"
        markers = files.find(self.spark, f"{self.path}/{prefix}/*/{_COMPLETE_MARKER}")
        path_parts = (marker.split("/")[-3:-1] for marker in markers)
        return {
            int(name): f"{self.path}/{name}/{attempt}" for name, attempt in path_parts
        }

    def _write(
        self,
        number: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        carried: Sequence[str] = (),
    ) -> str:
        folder = f"{self.path}/{number:08d}/{uuid.uuid4().hex[:8]}"
        if df.schema != self.schema:
            df = df.select(*self.schema.names).to(self.schema)
        df.write.partitionBy(*partition_by).parquet(folder)
        if carried:
            files.make_marker(self.spark, f"{folder}/{_CARRIED_MANIFEST}", carried)
        files.make_marker(self.spark, f"{folder}/{_COMPLETE_MARKER}")
        return folder

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        return files.read_parquet(self.spark, self.schema, *paths)


class VersionedFolder(_NumberedFolders):
    """A table that writes each update as a new version alongside the current one.

    Readers see the latest committed version, so a failed write leaves the table unchanged.
    """

    def version(self) -> int:
        """The number of the current version, or 0 if the table does not exist."""
        return max(self._complete(), default=0)

    def location(self) -> str:
        """Return the current version's folder, a complete plain Parquet table after ``replace``."""
        versions = self._complete()
        if not versions:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return versions[max(versions)]

    def superseded(self) -> list[str]:
        """Return expirable paths: previous versions, or their files that were not carried over."""
        carried_files = set(self._carried(self.location()))
        referenced_folders = {
            f"{self.path}/{name.rpartition('/')[0]}" for name in carried_files
        }
        expirable_paths = []
        for _, folder in sorted(self._complete().items())[:-1]:
            if folder in referenced_folders:
                expirable_paths += self._paths(
                    set(self._own_files(folder)) - carried_files
                )
            else:
                expirable_paths.append(folder)
        return expirable_paths

    def read(self) -> DataFrame:
        location = self.location()
        df = self._read([location, *self._paths(self._carried(location))])
        return df.select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> None:
        """Write a full snapshot as the next version, or as the given later ``version``."""
        self._write(version or self.version() + 1, df, partition_by)

    def revise(
        self,
        keys: DataFrame,
        rewrite: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Write a new version, rewriting only the files that contain any of the keys.

        ``rewrite`` receives all rows in those files and returns their replacements, including any
        inserts. The other files are carried over unchanged, and only their key columns are read.
        The table must not be partitioned.
        """
        key_files_df = self.read().select(*keys.columns, "_metadata.file_path")
        matched_df = (
            key_files_df.join(keys, keys.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        stale_files = {
            _relative_file_path(row.file_path) for row in matched_df.collect()
        }
        location = self.location()
        carried_files = sorted(
            {*self._own_files(location), *self._carried(location)} - stale_files
        )
        rewritten_df = rewrite(self._read(self._paths(stale_files)))
        self._write(version or self.version() + 1, rewritten_df, carried=carried_files)

    def _own_files(self, folder: str) -> list[str]:
        return list(
            map(_relative_file_path, files.find(self.spark, f"{folder}/*.parquet"))
        )

    def _carried(self, folder: str) -> list[str]:
        manifest = f"{folder}/{_CARRIED_MANIFEST}"
        return (
            files.read_lines(self.spark, manifest)
            if files.exists(self.spark, manifest)
            else []
        )

    def _paths(self, relative_paths: Iterable[str]) -> list[str]:
        return [
            f"{self.path}/{relative_path}" for relative_path in sorted(relative_paths)
        ]


def _relative_file_path(path: str) -> str:
    """Return a file's path relative to the table root, which stays valid if the table is moved."""
    return "/".join(path.split("/")[-3:])


class BatchLog(_NumberedFolders):
    """Stores streaming output in one folder per micro-batch, so that retries are idempotent."""

    def __contains__(self, batch_id: int) -> bool:
        return bool(self._complete(batch_id))

    def batch_ids(self) -> list[int]:
        return sorted(self._complete())

    def batch_ids_from(self, start_id: int) -> list[int]:
        """Return consecutive committed batch ids from ``start_id`` without listing earlier ones."""
        return list(takewhile(self.__contains__, count(start_id)))

    def folders(self, batch_ids: Iterable[int]) -> list[str]:
        """Return the folders of the given batches, skipping uncommitted ones."""
        return [
            folder
            for batch_id in batch_ids
            for folder in self._complete(batch_id).values()
        ]

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all committed batches, or only those in ``batch_ids``."""
        read_all = batch_ids is None
        return self._read(
            [*self._complete().values()] if read_all else self.folders(batch_ids)
        )

    def record(self, batch_id: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and write the batch unless it is already committed, then read it back."""
        return self._read(
            self.folders([batch_id]) or [self._write(batch_id, compute())]
        )


class StagingLog(BatchLog):
    """Stages batches so that they can be consumed together, once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._written_here: list[str] = []

    def waiting(self) -> list[int]:
        markers = files.find(self.spark, f"{self.path}/_settled/*")
        last_consumed_id = int(markers[-1].rpartition("/")[2]) if markers else -1
        return self.batch_ids_from(last_consumed_id + 1)

    def settle(self, batch_ids: Sequence[int]) -> None:
        """Mark the pending batches as consumed and delete the data staged by this run."""
        if batch_ids:
            files.make_marker(self.spark, f"{self.path}/_settled/{batch_ids[-1]:08d}")
        while self._written_here:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._written_here.pop()
            )
            fs.delete(hadoop_path, True)

    def _write(self, number: int, df: DataFrame) -> str:
        self._written_here.append(super()._write(number, df))
        return self._written_here[-1]


class CompactingLog:
    """A batch log that compacts older batches into progressively larger segments.

    For n batches, a read opens at most three folders at each of log4(n) levels and looks them up
    by id. ``merge`` combines the rows of four consecutive batches or segments into one segment. It
    can aggregate them, or sort them so that later filters skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._level = lambda level: BatchLog(spark, f"{path}/level{level}", schema)
        self._merge = merge

    def record(self, batch_id: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Write the batch as ``BatchLog.record`` does, then compact any segments it completes."""
        batch_df = self._level(0).record(batch_id, compute)
        level, end = 0, batch_id + 1
        while end % _MERGE_FACTOR == 0:
            children_df = self._level(level).read(range(end - _MERGE_FACTOR, end))
            level, end = level + 1, end // _MERGE_FACTOR
            self._level(level).record(end - 1, partial(self._merge, children_df))
        return batch_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id less than ``before``."""
        batch_log = self._level(0)
        end = max(batch_log.batch_ids(), default=-1) + 1 if before is None else before
        folders, level = [], 0
        while end:
            for segment_id in range(end - end % _MERGE_FACTOR, end):
                folders += self._folders(level, segment_id)
            level, end = level + 1, end // _MERGE_FACTOR
        return batch_log._read(folders)

    def _folders(self, level: int, segment_id: int) -> list[str]:
        """Return a segment's folder, or its children's folders if compaction was interrupted."""
        folders = self._level(level).folders([segment_id])
        if folders or not level:
            return folders
        child_ids = range(segment_id * _MERGE_FACTOR, (segment_id + 1) * _MERGE_FACTOR)
        return [
            folder
            for child_id in child_ids
            for folder in self._folders(level - 1, child_id)
        ]


def save_table(df: DataFrame, path: str) -> VersionedFolder:
    """Replace the contents of the derived table at ``path`` with ``df``."""
    table = VersionedFolder(df.sparkSession, path, df.schema)
    table.replace(df)
    return table


def open_saved_table(spark: SparkSession, path: str) -> VersionedFolder | None:
    """Open a table written by ``save_table``, or return None if it has no committed version."""
    table = VersionedFolder(spark, path, StructType())
    if not table.version():
        return None
    return VersionedFolder(spark, path, spark.read.parquet(table.location()).schema)
