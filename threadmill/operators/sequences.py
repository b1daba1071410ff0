"""Running aggregates over ordered groups that may be too large for one task.

A window function processes an entire group in one task. This module splits each group into blocks
of consecutive rows, aggregates each block in its own window, and merges in the other blocks'
partial aggregates from one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct, zeroifnull

from threadmill.functions.rows import row_index_in_partition
from threadmill.operators.joins import HotKeys, shuffle_partitions
from threadmill.sources.scratch import Frozen

Order = Sequence[Column | str]


@dataclass(frozen=True)
class Fold:
    """An input column, its aggregate function, and a null-safe merge of two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.merge(self.aggregate(self.value).over(window), lit(None))


def total(value: Column | str) -> Fold:
    """Return a sum fold that yields 0 when there are no values."""
    return Fold(value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))


def least(value: Column | str) -> Fold:
    """Return a min fold. For a struct starting with the sort key, it selects the earliest row."""
    return Fold(value, F.min, F.least)


def greatest(value: Column | str) -> Fold:
    """Return a max fold. For a struct starting with the sort key, it selects the latest row."""
    return Fold(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """A window-like specification with an optional ``block`` that splits a group across tasks.

    Keys and block must be non-null, and the block must be non-decreasing in sort order. The order
    of tied rows is nondeterministic.
    """

    keys: Sequence[str]
    order: Order
    block: Column | None = None

    def preceding(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add one column per fold, aggregated over the preceding rows in the group."""
        return self._running(df, folds, backwards=False)

    def following(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Like ``preceding``, but over the following rows. ``order`` must be column names."""
        return self._running(df, folds, backwards=True)

    def overall(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add one column per fold, aggregated over the entire group."""
        group_window = Window.partitionBy(*self.keys)
        if self.block is None:
            return df.withColumns(
                {name: fold.over(group_window) for name, fold in folds.items()}
            )
        return self._with_carry(df, folds, group_window).select(*df.columns, "_carry.*")

    def _running(
        self, df: DataFrame, folds: Mapping[str, Fold], backwards: bool
    ) -> DataFrame:
        # An unbounded following frame takes quadratic time, so reverse the sort order instead.
        def build_running_window(keys: Sequence[str], order: Order) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(
                *map(desc, order) if backwards else order
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if self.block is None:
            group_window = build_running_window(self.keys, self.order)
            return df.withColumns(
                {name: fold.over(group_window) for name, fold in folds.items()}
            )
        block_window = build_running_window([*self.keys, "_block"], self.order)
        merged_columns = (
            fold.merge(fold.over(block_window), col(f"_carry.{name}")).alias(name)
            for name, fold in folds.items()
        )
        with_carry_df = self._with_carry(
            df, folds, build_running_window(self.keys, ["_block"])
        )
        return with_carry_df.select(*df.columns, *merged_columns)

    def _with_carry(
        self, df: DataFrame, folds: Mapping[str, Fold], summary_window: WindowSpec
    ) -> DataFrame:
        """Add ``_block`` and a ``_carry`` struct of the folds over a window of block summaries."""
        block_keys = [*self.keys, "_block"]
        with_block_df = df.withColumn("_block", self.block)
        summaries = with_block_df.groupBy(block_keys).agg(
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
        )
        carry = struct(
            *(
                replace(fold, value=name).over(summary_window).alias(name)
                for name, fold in folds.items()
            )
        )
        carry_df = summaries.select(*block_keys, carry.alias("_carry"))
        return with_block_df.join(carry_df, block_keys, "left")


def apply_over_groups(
    df: DataFrame,
    hot_keys: HotKeys,
    order: Order,
    compute: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to the groups of ``hot_keys.keys``, splitting only hot groups into blocks.

    Range partitioning samples the data, so block boundaries adapt to skew in the sort values.
    Spark recomputes the boundaries on each evaluation, so the blocks are materialized before use.
    """
    unsplit_groups = OrderedGroups(hot_keys.keys, order)
    if not hot_keys:
        return compute(df, unsplit_groups)
    block_count = hot_keys.block_count(shuffle_partitions(df))
    partitioned_df = df.filter(hot_keys.is_hot()).repartitionByRange(
        block_count, *hot_keys.keys, *order
    )
    blocks = Frozen(partitioned_df.withColumn("_range", spark_partition_id())).rows
    hot_results = compute(
        blocks, OrderedGroups(hot_keys.keys, order, col("_range"))
    ).drop("_range")
    return compute(df.filter(~hot_keys.is_hot()), unsplit_groups).unionByName(
        hot_results
    )


def rank_in_groups(
    df: DataFrame, hot_keys: HotKeys, order: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group of ``hot_keys.keys``, for groups of any size."""

    def add_rank(subset_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        cumulative_df = groups.preceding(subset_df, _ahead=total(lit(1)))
        return cumulative_df.select(*df.columns, (col("_ahead") + 1).alias(rank_col))

    # Materialize the input when splitting hot groups, which scans it three times.
    return apply_over_groups(
        Frozen(df).rows if hot_keys else df, hot_keys, order, add_rank
    )


def add_row_numbers(
    df: DataFrame, order: Order, **metrics: Column
) -> tuple[DataFrame, Frozen]:
    """Return the rows with a 0-based ``number`` in sort order, and their materialized source.

    The sort is distributed. Only per-partition row counts are collected, to compute the offsets.
    """
    position_columns = {"_task": spark_partition_id(), "_row": row_index_in_partition()}
    materialized = Frozen(
        df.orderBy(*order).withColumns(position_columns),
        last_task=F.max("_task"),
        **metrics,
    )
    last_partition = materialized.metrics["last_task"] or 0
    row_counts = (
        dict(materialized.rows.groupBy("_task").count().take(last_partition + 1))
        if last_partition
        else {}
    )
    offsets = accumulate(
        (row_counts.get(partition, 0) for partition in range(last_partition)), initial=0
    )
    row_number = lit(list(offsets))[col("_task")] + col("_row")
    return (
        materialized.rows.withColumn("number", row_number).drop(*position_columns),
        materialized,
    )
