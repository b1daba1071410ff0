"""Exact, skew-tolerant nearest-neighbour search over sets by Jaccard similarity.

A self-join on the member key would produce n * n rows for a member of n sets. Instead, members that
belong to the same sets are grouped into one profile, and only short profiles are exploded into
pairs. Each long profile stays a single row, and these rows are broadcast if their total size
allows. Sets are partitioned into tiles, and only a long profile's id is shuffled to each tile it
overlaps. One task adds the profiles to a tile's intersection counts and emits only the top
neighbours of each set. Sets that appear in no long profile are processed entirely in the JVM.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from threadmill.operators.groups import top_n
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    broadcast_if_small,
    lookup,
    shuffle_partitions,
)
from threadmill.operators.sequences import add_row_numbers
from threadmill.sources.scratch import Frozen

# Maximum number of sets in a short profile. This threshold does not affect the result.
SHORT_PROFILE = 256

# Target size of a task's in-memory count matrix, in cells (64 MB).
TILE_CELLS = 2**23
_FEWEST_TILES = 8

_ENTRY_BYTES = 32

_COUNTS = "number int, size bigint, other int, other_size bigint, shared bigint"


class NamedSets:
    """Named sets built from ``name`` and ``member`` rows. Duplicate rows are dropped."""

    def __init__(self, memberships: DataFrame):
        self.memberships = Frozen(memberships.select("name", "member").distinct()).rows
        sizes = self.memberships.groupBy("name").agg(F.count("*").alias("size"))
        numbered_df, materialized = add_row_numbers(
            sizes, ["name"], bytes=estimate_broadcast_bytes("name")
        )
        self._numbered = numbered_df.withColumn("number", col("number").cast("int"))
        self.count = materialized.count
        self.name_bytes = materialized.metrics["bytes"]

    def sizes(self) -> DataFrame:
        return self._numbered.select("name", "size")

    def nearest(self, k: int) -> DataFrame:
        """Return each set's ``k`` nearest neighbours with ``rank``, ``shared`` and ``jaccard``.

        ``shared`` is the intersection size. Ties are broken by ascending name, and disjoint sets
        are excluded.
        """
        profiles = Frozen(
            self._profiles().withColumn("profile", monotonically_increasing_id()),
            long_bytes=F.sum(when(_is_long_profile(), F.size("sets") * _ENTRY_BYTES)),
        )
        pair_counts = _count_shared_members(profiles.rows.filter(~_is_long_profile()))
        if profiles.metrics["long_bytes"]:
            pair_counts = self._add_long_profiles(pair_counts, profiles, k)
        scored_df = pair_counts.withColumn(
            "jaccard", expr("shared / (size + other_size - shared)")
        )
        neighbours = top_n(scored_df, ["number"], [desc("jaccard"), "other"], k, "rank")
        for id_col, name_col in (("number", "name"), ("other", "neighbour")):
            names = self._numbered.select(
                col("number").alias(id_col), col("name").alias(name_col)
            )
            neighbours = lookup(
                neighbours, names, [id_col], table_bytes=self.name_bytes
            )
        return neighbours.select(
            "name", "size", "neighbour", "rank", "shared", "jaccard"
        )

    def _profiles(self) -> DataFrame:
        """Count the ``members`` that belong to each exact combination of two or more sets.

        A profile has at most one entry per set, regardless of how many input rows a member has.
        """
        return (
            lookup(
                self.memberships, self._numbered, ["name"], table_bytes=self.name_bytes
            )
            .groupBy("member")
            .agg(sort_array(collect_list(struct("number", "size"))).alias("sets"))
            .filter(F.size("sets") > 1)
            .groupBy("sets")
            .agg(F.count("*").alias("members"))
        )

    def _add_long_profiles(
        self, pair_counts: DataFrame, profiles: Frozen, k: int
    ) -> DataFrame:
        """Add long profiles to the counts, retaining at least each set's top ``k`` neighbours."""
        num_partitions = shuffle_partitions(pair_counts)
        num_tiles = min(
            max(ceil(self.count**2 / TILE_CELLS), _FEWEST_TILES), self.count
        )
        long_profiles = profiles.rows.filter(_is_long_profile())
        affected_sets = long_profiles.select(
            explode("sets.number").alias("number")
        ).distinct()

        def filter_counts(join_type: str) -> DataFrame:
            return lookup(
                pair_counts, affected_sets, ["number"], join_type, self.name_bytes
            )

        tile_ids = array_distinct(
            transform("sets.number", lambda set_id: set_id % num_tiles)
        )
        profile_refs = long_profiles.select("profile", explode(tile_ids).alias("tile"))
        updated_counts = (
            filter_counts("left_semi")
            .withColumn("tile", col("number") % num_tiles)
            # A placeholder join key that matches no profile and avoids skew in a shuffle join.
            .withColumn("profile", -1 - col("number").cast("long"))
            .unionByName(profile_refs, allowMissingColumns=True)
            # Use a fixed partition count: tiles are small in bytes but expensive to compute.
            .repartition(num_partitions, "tile")
            .join(
                broadcast_if_small(long_profiles, profiles.metrics["long_bytes"]),
                "profile",
                "left",
            )
            .groupBy("tile")
            .applyInArrow(_make_tile_search(self.count, num_tiles, k), _COUNTS)
        )
        return filter_counts("left_anti").unionByName(updated_counts)


def _is_long_profile() -> Column:
    return F.size("sets") > SHORT_PROFILE


def _count_shared_members(short_profiles: DataFrame) -> DataFrame:
    return (
        short_profiles.select("*", inline("sets"))
        .select(
            "number", "size", "members", inline("sets").alias("other", "other_size")
        )
        .filter(col("number") != col("other"))
        .groupBy("number", "size", "other", "other_size")
        .agg(F.sum("members").alias("shared"))
    )


def _make_tile_search(num_sets: int, num_tiles: int, k: int):
    def find_top_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = ["number", "size", "other", "other_size", "shared"]
        overlap_matrix = np.zeros((ceil(num_sets / num_tiles), num_sets), np.int64)
        sizes = np.zeros(num_sets, np.int64)
        for batch in batches:
            tile_id = batch["tile"][0].as_py()
            set_id, size, other_id, other_size, count = (
                batch[name].drop_null().to_numpy() for name in columns
            )
            sizes[set_id], sizes[other_id] = size, other_size
            overlap_matrix[set_id // num_tiles, other_id] += count
            profiles = batch["sets"].drop_null(), batch["members"].drop_null()
            for sets, member_count in zip(*profiles, strict=True):
                set_ids, set_sizes = (
                    field.to_numpy() for field in sets.values.flatten()
                )
                sizes[set_ids] = set_sizes
                row_indices = set_ids[set_ids % num_tiles == tile_id] // num_tiles
                overlap_matrix[np.ix_(row_indices, set_ids)] += member_count.as_py()

        top_pairs = []
        for set_id, row in zip(
            range(tile_id, num_sets, num_tiles), overlap_matrix, strict=False
        ):
            row[set_id] = 0
            candidates = np.flatnonzero(row)
            jaccard = row[candidates] / (
                sizes[set_id] + sizes[candidates] - row[candidates]
            )
            if len(candidates) > k:
                top_k_mask = jaccard >= np.partition(jaccard, -k)[-k]
                candidates, jaccard = candidates[top_k_mask], jaccard[top_k_mask]
            top_pairs += [
                (set_id, other_id)
                for other_id in candidates[np.argsort(-jaccard, kind="stable")[:k]]
            ]
        set_id, other_id = np.array(top_pairs, np.int32).reshape(-1, 2).T
        count = overlap_matrix[set_id // num_tiles, other_id]
        yield pa.record_batch(
            [set_id, sizes[set_id], other_id, sizes[other_id], count], columns
        )

    return find_top_neighbours
