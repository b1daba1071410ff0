"""Materialize intermediate results for jobs with corpus-sized shuffles."""

from pyspark.sql import Column, DataFrame

from threadmill.sources.scratch import Frozen
from threadmill.sources.settings import session_settings

COMPACT_WRITE_CONF = {
    # Delete shuffle files as soon as the result is written. Otherwise Spark keeps them until the
    # next garbage collection, and disk usage accumulates across the steps of a job.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep Arrow batches small: each one sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def materialize(df: DataFrame, **metrics: Column) -> Frozen:
    """Write the DataFrame to the shared scratch folder and clean up its shuffle files."""
    with session_settings(df.sparkSession, COMPACT_WRITE_CONF):
        return Frozen(df, **metrics)
