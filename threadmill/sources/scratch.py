"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so losing an executor loses
nothing. Only folders made by this module are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from threadmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_to_release: ContextVar[list["Frozen"] | None] = ContextVar("to_release", default=None)


def runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/threadmill-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


class Frozen:
    """Eagerly checkpoints a DataFrame to a new shared folder, truncating its lineage.

    ``rows`` reads it back. ``count`` and the given aggregate ``metrics`` are observed during the
    write and need no extra job. When used as a context manager, the checkpoint is deleted on exit.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self._spark = df.sparkSession
        self._folder = new_folder(self._spark)
        if (checkpoints := _to_release.get()) is not None:
            checkpoints.append(self)
        observation = Observation()
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        observed_df = df.observe(observation, count("*").alias("count"), *metric_cols)
        observed_df.write.mode("append").parquet(self._folder)
        self.metrics = observation.get
        self.count: int = self.metrics.pop("count")
        self.rows = files.read_parquet(self._spark, df.schema, self._folder)

    def discard(self) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


@contextmanager
def releasing() -> Iterator[None]:
    """On exit, delete every ``Frozen`` checkpoint that this thread created inside the block."""
    checkpoints: list[Frozen] = []
    token = _to_release.set(checkpoints)
    try:
        yield
    finally:
        _to_release.reset(token)
        for checkpoint in checkpoints:
            checkpoint.discard()


def keeping_only_result[**Arguments](
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_checkpoints = _to_release.get()
        with releasing():
            result_df = compute(*args, **kwargs)
            # Register the result for cleanup in the caller's scope, if there is one.
            _to_release.set(outer_checkpoints)
            return Frozen(result_df).rows

    return wrapper
