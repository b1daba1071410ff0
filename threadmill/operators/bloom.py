"""A blocked Bloom filter stored as a DataFrame, so it need not fit in a single process.

Each row is a 256-bit block. A key sets two bits in every word of one block, so building the
filter is an aggregation and probing it is a join. At 16 keys per block, the false positive rate
is about 0.15 percent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, isnotnull, pmod, xxhash64

WORDS = ("word0", "word1", "word2", "word3")
BLOCK_BYTES = 8 * len(WORDS)

_KEYS_PER_BLOCK = 16


def required_block_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BLOCK + 1


def summarise(keys: DataFrame, block_count: int) -> DataFrame:
    """Build a filter (``block`` and its ``WORDS``), using all columns as a composite key."""
    words = (mask.alias(word) for word, mask in _bit_masks(keys.columns).items())
    return merge(keys.select(_block(keys.columns, block_count).alias("block"), *words))


def merge(blocks: DataFrame) -> DataFrame:
    """Merge the rows of several filters, which must have the same block count."""
    return blocks.groupBy("block").agg(*(bit_or(word).alias(word) for word in WORDS))


def screen(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, block_count: int
) -> DataFrame:
    """Probe the filter and add ``maybe_known``, which has no false negatives."""
    all_bits_set = isnotnull("block")
    for word, mask in _bit_masks(keys).items():
        all_bits_set &= col(word).bitwiseAND(mask) == mask
    joined = df.join(blocks, _block(keys, block_count) == col("block"), "left")
    return joined.select(*df.columns, all_bits_set.alias("maybe_known"))


def _block(keys: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(*keys), block_count)


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Build a mask per word. Each bit position uses a separate six-bit slice of a second hash."""

    def bit_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64(1, {', '.join(keys)}), {6 * index}) & 63))"

    return {
        word: expr(f"{bit_sql(2 * n)} | {bit_sql(2 * n + 1)}")
        for n, word in enumerate(WORDS)
    }
