"""Utilities for Hadoop-compatible file systems, and strict file readers."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Corrupt or missing files must fail the job regardless of session config. Treating them as empty
# would lose messages or allow existing ids to be inserted again.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# The default maxFileAge silently skips files dated more than a week before the newest file.
_ANY_AGE = "36500d"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the Parquet files currently at the paths. Files added later are not included.

    Spark treats two reads of the same paths as the same data, so do not combine reads of one folder
    from different points in time in a single query.
    """
    return spark.read.schema(schema).options(**STRICT_READ).parquet(*paths)


def read_records(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read CSV (with a header) or JSON Lines by the path or glob extension, defaulting to Parquet.

    Records that do not match the schema fail the job. Timestamps without an offset are UTC.
    """
    reader = spark.read.schema(schema).options(
        mode="FAILFAST", timeZone="UTC", **STRICT_READ
    )
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False)
    if path.endswith((".json", ".jsonl")):
        return reader.json(path)
    return read_parquet(spark, schema, path)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder or a single file, oldest files first."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing to stream at {path}")
    if file_system.getFileStatus(hadoop_path).isFile():
        # File streams only accept folders and globs, so match the single file with a glob.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    reader = spark.readStream.schema(schema).options(maxFileAge=_ANY_AGE, **STRICT_READ)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def make_marker(spark: SparkSession, path: str, lines: Sequence[str] = ()) -> None:
    """Create a text file, empty by default. Fail if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write("\n".join(lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(glob_path) or ()
    )
