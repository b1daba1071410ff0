"""Select rows within groups without shuffling an entire group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from threadmill.operators.joins import HotKeys
from threadmill.operators.sequences import Order, rank_in_groups


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key in the given order, plus any aggregates over the key's rows.

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    return _one_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key in the given order; see ``first_per_key``."""
    return _one_per_key(max_by, df, keys, order_by, aggregates)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    selected_row = agg_func(struct(*value_columns), sort_key).alias("_chosen")
    grouped = df.groupBy(*keys).agg(selected_row, *aggregates)
    return grouped.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns),
        *grouped.columns[len(keys) + 1 :],
    )


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    The ordering must have no ties. Up to the window group limit threshold, Spark limits each task
    to ``n`` rows per group before the shuffle. Above it, large groups are ranked across tasks.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
    ranked = rank_in_groups(df, HotKeys.find(df, keys), order_by, rank_column)
    return ranked.filter(col(rank_column) <= n).withColumn(
        rank_column, col(rank_column).cast("int")
    )
