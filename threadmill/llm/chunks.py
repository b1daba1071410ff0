"""Vectorized NumPy and Arrow helpers that process a few megabytes of text at a time within tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 * 2**20

# Fixed per-row overhead, so that empty texts also count toward the chunk size.
_ROW_BYTES = 32

# Odd, so that it has an inverse modulo 2^64. It is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with about ``size`` bytes in ``column``. Texts are never split."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = counts_to_offsets(lengths + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], size
                # Arrow's pool retains freed memory, which counts against the executor's limit.
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.concat_batches(buffer)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(
    values: np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(parent_indices, minlength=num_lists)), values
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift in (32, 29, 32):
        mixed *= np.uint64(_HASH_BASE)
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def rabin_karp(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash, modulo 2^64, of each ``values[start:stop]``.

    This is the rolling hash in closed form: each window uses the difference of two prefix sums, so
    it costs O(1) regardless of its length.
    """

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), base, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(pow(_HASH_BASE, -1, 2**64)), out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * compute_powers(_HASH_BASE)[
        stops - 1
    ]


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of several texts in one flat array, split on ASCII whitespace."""

    values: pa.Array
    text_of: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            tokens.flatten().filter(is_nonempty),
            text_indices,
            counts_to_offsets(counts),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes per token. Each distinct token is hashed once."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<u8"
        )
        token_ids = encoded.indices.to_numpy()
        return hash_halves[0::2].take(token_ids), hash_halves[1::2].take(token_ids)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that fits within one text."""
        remaining_tokens = self.offsets[1:][self.text_of] - np.arange(len(self.text_of))
        return np.flatnonzero(remaining_tokens >= width)
