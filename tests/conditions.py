"""Helpers for injecting faults and simulating large inputs."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import SparkSession

from threadmill.operators import joins
from threadmill.sources.settings import session_settings


class StoreUnavailableError(Exception):
    """Raised to simulate an unreachable store."""


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcasts and lowering the hot key threshold."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, no_broadcast_conf
    ):
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 2)
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        yield


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle outputs once per job to simulate losing every executor."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event, seen_jobs = Event(), set()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.005):
            if (
                new_jobs := set(spark.sparkContext.statusTracker().getActiveJobsIds())
                - seen_jobs
            ):
                seen_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnHost(
                    spark.conf.get("spark.driver.host")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def fail_next_calls(store: object, method_name: str, times: int = 1) -> None:
    """Patch a method on ``store`` to raise ``StoreUnavailableError`` on its next ``times`` calls."""
    original_method = getattr(store, method_name)
    failures = iter(range(times))

    def flaky_method(*args):
        if next(failures, None) is not None:
            raise StoreUnavailableError(method_name)
        return original_method(*args)

    vars(store)[method_name] = flaky_method


def delete_last_commit(checkpoint_dir: Path | str) -> None:
    """Delete a stream's latest commit to simulate a crash after writing but before committing."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def add_corrupt_file(folder: Path | str) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    # Intentionally invalid content with a .parquet extension.
    (Path(folder) / "damaged.parquet").write_bytes(b"not a parquet file")
