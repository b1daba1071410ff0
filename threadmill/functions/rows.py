"""Schema-agnostic row helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, monotonically_increasing_id, transform


def row_index_in_partition() -> Column:
    """Return the zero-based row index per partition. Non-deterministic, so write it out before reuse."""
    # Spark documents the lower 33 bits as the record number within the partition.
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating an expensive value once even if referenced repeatedly."""
    return get(transform(array(value), expression), 0)
