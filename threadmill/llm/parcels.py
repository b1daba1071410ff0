"""Shuffle large numbers of small records in packed batches to avoid Spark's per-row overhead.

There is a record for nearly every word in the corpus, so shuffling them as rows would move several
times the size of the text. Instead, each task packs its records into one compressed payload (a
parcel) per bucket. Spark groups parcels by bucket, and each bucket is processed as one NumPy array.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from threadmill.llm.chunks import counts_to_offsets, mix_bits
from threadmill.operators.joins import shuffle_partitions

PARCELS = "bucket int, parcel binary"

# Above this many buckets, payloads would become too small, so the shuffle uses multiple hops.
_WIDEST_FAN_OUT = 512
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class BucketLayout:
    """A layout where bucket ids have ``hops`` digits in base ``fan_out``. Each hop sets one digit."""

    fan_out: int
    hops: int


def plan_buckets(min_buckets: int) -> BucketLayout:
    """Return a layout with at least ``min_buckets`` buckets and as few shuffle hops as possible."""
    hops = max(1, math.ceil(math.log(min_buckets, _WIDEST_FAN_OUT)))
    return BucketLayout(math.ceil(min_buckets ** (1 / hops)), hops)


@dataclass(frozen=True)
class ShuffleSpec:
    """Shuffle configuration for one record type.

    Records with the same ``key`` hash go to the same bucket. ``combine`` pre-aggregates them before
    each hop. As a bucket receives data from about ``fan_out`` senders, this bounds hot-key skew.
    """

    record: np.dtype
    buckets: BucketLayout
    key: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray]

    def pack(
        self, records: np.ndarray, hop: int = 0, bucket: int | None = None
    ) -> pa.Table:
        """Serialize records into ``PARCELS`` rows for one shuffle hop, the first by default."""
        records = self.combine(records)
        fan_out = self.buckets.fan_out
        keys, stride = self.key(records), fan_out**hop
        if bucket is None:
            bucket = int(keys.sum()) % fan_out**self.buckets.hops
        digits = (keys // stride % fan_out).astype(np.uint16)
        sorted_records = records.take(np.argsort(digits, kind="stable"))
        counts = np.bincount(digits)
        used_digits = np.flatnonzero(counts)
        offsets = counts_to_offsets(counts)
        # Transpose the records into byte planes, so that ids and positions compress well.
        byte_planes = sorted_records.view(np.uint8).reshape(-1, self.record.itemsize).T
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(byte_planes[:, offsets[n] : offsets[n + 1]].tobytes())
            for n in used_digits
        ]
        targets = bucket + (used_digits - bucket // stride % fan_out) * stride
        return pa.table(
            {
                "bucket": pa.array(targets, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, table: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        batches = [
            np.frombuffer(decompress(payload), np.uint8)
            .reshape(self.record.itemsize, -1)
            .T.copy()
            for payload in table["parcel"].to_pylist()
        ]
        return np.concatenate(batches).view(self.record).ravel()


def shuffle_and_apply(
    packed_df: DataFrame,
    spec: ShuffleSpec,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Group packed records by bucket and apply ``func`` to each, producing rows with ``schema``."""
    num_buckets = spec.buckets.fan_out**spec.buckets.hops
    num_partitions = max(
        min(num_buckets, shuffle_partitions(packed_df)),
        num_buckets // _BUCKETS_PER_TASK,
    )

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def make_repack_fn(hop: int) -> Callable:
        return lambda key, table: spec.pack(spec.unpack(table), hop, key[0].as_py())

    for hop in range(1, spec.buckets.hops):
        packed_df = group_by_bucket(packed_df).applyInArrow(
            make_repack_fn(hop), PARCELS
        )
    return group_by_bucket(packed_df).applyInArrow(
        lambda table: func(spec.unpack(table)), schema
    )


def make_records(dtype: np.dtype, count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Create a structured array with the given field values. Other fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def by_document(records: np.ndarray) -> np.ndarray:
    return mix_bits(records["doc"] ^ records["variant"])


def sort_records(records: np.ndarray, *fields: str) -> np.ndarray:
    return records.take(np.lexsort([records[name] for name in reversed(fields)]))


def is_group_start(records: np.ndarray, *fields: str) -> np.ndarray:
    """Return a mask of records that differ from the previous record in any of ``fields``."""
    mask = np.arange(len(records)) == 0
    for name in fields:
        mask[1:] |= records[name][1:] != records[name][:-1]
    return mask


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that occur more than once.

    Most values are unique, so callers can exclude them from a multi-key sort.
    """
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    dup_idx = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[dup_idx]] = mask[order[dup_idx + 1]] = True
    return mask
