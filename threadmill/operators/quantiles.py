"""Exact order statistics per group, without sorting or collecting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, isnotnull, lit, when

from threadmill.operators.joins import HotKeys
from threadmill.operators.sequences import OrderedGroups, apply_over_groups, total
from threadmill.sources.scratch import Frozen

Position = Callable[[Column], Column]


def nearest_rank(percent: int) -> Position:
    """Return a function for a percentile's rank among ``n`` values: ``ceil(percent * n / 100)``."""
    return lambda n: call_function("div", n * percent + 99, lit(100))


def upper_middle(n: Column) -> Column:
    """Return the rank of the upper median. Use ``nearest_rank(50)`` for the lower median."""
    return call_function("div", n, lit(2)) + 1


def get_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    copies: str | None = None,
    **positions: Position,
) -> DataFrame:
    """Return one row per group with the ``value`` at each given position in ascending order.

    Positions are 1-based and ignore nulls. Values are aggregated into a histogram before sorting,
    so ``aggregates`` see each distinct ``value`` once, with its row count in ``weight``.
    For pre-aggregated input, ``copies`` names the column that holds each row's frequency.
    """
    weight = F.sum(copies) if copies else count("*")
    histogram = Frozen(df.groupBy(*keys, "value").agg(weight.alias("weight"))).rows
    non_null_weight = when(isnotnull("value"), col("weight"))
    cumulative_weight = col("before") + non_null_weight
    statistic_columns = [
        F.min(when(cumulative_weight >= position(col("n")), col("value"))).alias(name)
        for name, position in positions.items()
    ]

    def compute_statistics(subset_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        cumulative_df = groups.preceding(
            groups.overall(subset_df, n=total(non_null_weight)),
            before=total(non_null_weight),
        )
        return cumulative_df.groupBy(*keys).agg(*statistic_columns, *aggregates)

    return apply_over_groups(
        histogram, HotKeys.find(histogram, keys), ["value"], compute_statistics
    )
