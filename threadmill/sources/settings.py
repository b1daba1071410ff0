"""Temporary session configuration overrides, scoped to one step of a job."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_settings_lock = Lock()

# For each session and config key, the stack of values overridden by active contexts, oldest first.
_previous_values: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings inside the ``with`` block and restore the previous values on exit.

    Other threads sharing the session see the overrides, so they should affect only query plans,
    never results. Overlapping blocks can exit in any order; the last restores the original values.
    """
    with _settings_lock:
        for key, value in settings.items():
            _previous_values[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                previous_value = _previous_values[spark, key].pop()
                if not _previous_values[spark, key]:
                    del _previous_values[spark, key]
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)
