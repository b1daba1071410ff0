"""Archived listing dumps: JSON Lines files with one submission per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from threadmill.functions.rows import row_index_in_partition
from threadmill.sources.files import STRICT_READ


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files under the path, returning each ``raw_line`` with its ``dump_file``.

    ``landing_order`` sorts the lines by file path, then by position within the file.
    """
    lines = spark.read.options(recursiveFileLookup="true", **STRICT_READ).text(path)
    return lines.select(
        struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            row_index_in_partition().alias("line"),
        ).alias("landing_order"),
        col("_metadata.file_path").alias("dump_file"),
        col("value").alias("raw_line"),
    )


def write_dump_files(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` values as JSON Lines files to a new folder."""
    lines.select("raw_line").write.text(path)
