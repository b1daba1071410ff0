"""Scalable join helpers: size-checked broadcasts and salting for hot keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from threadmill.operators import bloom

BROADCAST_BYTES = 64 * 2**20

# Per-row memory overhead in a broadcast hash table, excluding the row's text.
_ROW_OVERHEAD_BYTES = 48

# Keys with fewer rows than this are not worth splitting, regardless of their share of the data.
HOT_KEY_ROWS = 8_000
PROBE_FRACTION = 0.01

# Salts and blocks are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16
_BLOCKS_PER_PARTITION = 4
_MOST_SALTS = 1_024

_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def estimate_broadcast_bytes(*text_columns: str) -> Column:
    """Return an aggregate that estimates the broadcast size of rows with these text columns."""
    row_bytes = octet_length(concat_ws("", *text_columns)) + _ROW_OVERHEAD_BYTES
    return coalesce(F.sum(row_bytes), lit(0))


def measure(rows: DataFrame, *text_columns: str) -> int:
    """Compute ``estimate_broadcast_bytes`` in its own job, when no write can observe the metric."""
    return rows.agg(estimate_broadcast_bytes(*text_columns)).first()[0]


def fits_broadcast(measured_bytes: int) -> bool:
    return measured_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise use a shuffle."""
    return broadcast(rows) if fits_broadcast(measured_bytes) else rows


def prefilter(large_df: DataFrame, keys: DataFrame, measured_bytes: int) -> DataFrame:
    """Filter a large table at scan time to a superset of the rows that match ``keys``.

    Small key sets are broadcast directly, and larger ones as a Bloom filter. If that is also too
    large, the table is returned unfiltered. Callers must still do an exact join afterwards; this
    only avoids shuffling the entire stored table for each batch.
    """
    if fits_broadcast(measured_bytes):
        return large_df.join(broadcast(keys), keys.columns, "left_semi").select(
            large_df.columns
        )
    block_count = bloom.required_block_count(measured_bytes // _ROW_OVERHEAD_BYTES)
    if not fits_broadcast(block_count * (bloom.BLOCK_BYTES + _ROW_OVERHEAD_BYTES)):
        return large_df
    bloom_filter = broadcast(bloom.summarise(keys, block_count))
    probed = bloom.screen(large_df, keys.columns, bloom_filter, block_count)
    return probed.filter("maybe_known").select(large_df.columns)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_count(rows: DataFrame) -> int:
    """Return the number of salt buckets per hot key."""
    return min(_SALTS_PER_PARTITION * shuffle_partitions(rows), _MOST_SALTS)


def _salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries. The partition id spreads duplicate rows."""
    hashable_columns = [
        name for name, dtype in rows.dtypes if not _UNHASHABLE_TYPE.search(dtype)
    ]
    row_hash = F.hash(*hashable_columns).cast("long") + spark_partition_id()
    return pmod(row_hash, salt_count(rows)).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that have too many rows for a single task.

    They affect only partitioning. Every row is processed whether or not its key is detected as hot.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    estimated_rows: int = 0

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Estimate from a sample which keys have more rows than an average block.

        With n blocks, at most n keys can exceed 1/n of the rows, which bounds the number collected.
        """
        num_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(rows)
        sample = rows.select(xxhash64(*keys).alias("key")).sample(
            PROBE_FRACTION, seed=1
        )
        key_counts = (
            sample.rollup("key")
            .count()
            .filter(col("count") >= HOT_KEY_ROWS * PROBE_FRACTION)
        )
        top_counts = dict(key_counts.orderBy(desc("count")).take(num_blocks + 1))
        total = top_counts.pop(None, 0)
        hot_counts = {
            key: count
            for key, count in top_counts.items()
            if count * num_blocks > total
        }
        return cls(
            tuple(keys),
            tuple(hot_counts),
            round(sum(hot_counts.values()) / PROBE_FRACTION),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def block_count(self, num_partitions: int) -> int:
        """Return the block count for hot rows: enough for all tasks, capped to avoid tiny ones."""
        return _BLOCKS_PER_PARTITION * min(
            num_partitions, self.estimated_rows // HOT_KEY_ROWS + 1
        )

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if self else "false"
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join by salting the hot keys in ``rows`` and replicating their ``table`` rows per salt.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot keys are identified by
        hash, so the join keys must have the same types on both sides.
        """
        if not self:
            return rows.join(table, list(self.keys), how)
        is_hot = self.is_hot()
        salted = rows.withColumn("_salt", when(is_hot, _salt(rows)).otherwise(0))
        max_salt = when(is_hot, salt_count(rows) - 1).otherwise(0)
        replicated = table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` of any size that has few rows per key.

    Broadcasts the table if ``table_bytes`` is given and within the limit; otherwise salts hot keys.
    """
    if table_bytes is not None and fits_broadcast(table_bytes):
        return rows.join(broadcast(table), list(keys), how)
    return HotKeys.find(rows, keys).join(rows, table, how)
