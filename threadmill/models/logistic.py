"""Logistic regression on any number of features (``traits``), with weights sharded across tasks.

Examples are partitioned into blocks, and features into shards. In each pass, every shard sends
every block the weights of that block's features and receives their gradient. Steps are chosen by
L-BFGS, which needs only the dot products among the latest points and gradients. Those few dozen
numbers are all that a pass returns to the driver.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, pmod, xxhash64

from threadmill.operators.joins import estimate_broadcast_bytes
from threadmill.sources.scratch import Frozen
from threadmill.sources.settings import session_settings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate per-task sizes. More data produces more blocks and shards, not larger ones.
_USES_PER_BLOCK = 2**22
_TRAITS_PER_SHARD = 2**18
_BLOCKS_PER_SHARD = 4
# Blocks shrink to use idle cores, down to the smallest size that justifies the task overhead.
_FEWEST_USES = 2**20

# A shard's history has two rows per iteration, the point and its gradient, newest first.
_REMEMBERED_STEPS = 3
_HISTORY_ROWS = 2 * (_REMEMBERED_STEPS + 1)

# Armijo condition: backtrack until a step achieves this fraction of the expected loss decrease.
_SUFFICIENT_GAIN = 1e-4
# A decrease below this fraction of the loss is within rounding error.
_SMALLEST_GAIN = 1e-14

# Each pass is materialized when it ends, so its shuffle files can be cleaned up.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_PARCELS = "block int, shard int, arrays binary"
_SHARDS = "shard int, arrays binary"
_TRAITS = "traits array<string>"
_PROGRESS = "loss double, intercept double, products array<double>"


def fit_sharded(
    examples: Frozen, traits: int, l2_penalty: float, tolerance: float
) -> tuple[Frozen, float]:
    """Fit the model and return a table of ``trait`` and ``weight``, along with the intercept.

    Minimizes the total log loss plus ``l2_penalty`` times half the sum of squared weights. Each
    example has an ``id``, distinct ``traits`` and a ``label`` of 0 or 1. ``examples.metrics`` must
    hold the mean label as ``rate`` and the total number of feature occurrences as ``uses``. The
    ``traits`` argument is the approximate number of distinct features.
    """
    spark = examples.rows.sparkSession
    nonzero_count = examples.metrics["uses"]
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(nonzero_count / _FEWEST_USES)
    )
    block_count = max(parallelism, math.ceil(nonzero_count / _USES_PER_BLOCK))
    shard_count = math.ceil(
        max(block_count / _BLOCKS_PER_SHARD, traits / _TRAITS_PER_SHARD)
    )
    trainer = _ShardedTrainer(
        examples.count, examples.metrics["rate"], l2_penalty, block_count, shard_count
    )
    with (
        session_settings(spark, _DROP_SHUFFLES),
        trainer.packed(examples.rows) as packed,
        trainer.opened(packed.rows.filter(isnotnull("shard"))) as initial_shards,
    ):
        # Partition once so each pass shuffles only weights and gradients, not examples.
        blocks = packed.rows.filter(isnull("shard")).select("block", "arrays")
        blocks = blocks.repartitionById(block_count, "block").persist()
        try:
            best = trainer.minimised(blocks, initial_shards.rows, tolerance)
        finally:
            blocks.unpersist()
        with best:
            return (
                trainer.named(initial_shards.rows, best.rows),
                best.metrics["intercept"],
            )


@dataclass(frozen=True)
class _ShardedTrainer:
    """Spark jobs and task functions for fitting one model to ``count`` examples.

    A shard's arrays hold its feature counts, the feature indices in the order the blocks list
    them, the split points between those lists, and its L-BFGS history. Its last parameter is a
    component of the intercept.
    """

    count: int
    rate: float
    shrinkage: float
    blocks: int
    shards: int

    def packed(self, examples: DataFrame) -> Frozen:
        """Pack each block into one data row (null ``shard``) and one feature list per shard."""
        block = pmod(xxhash64("id"), self.blocks).cast("int")
        grouped = self._by_block(examples.withColumn("block", block))
        return Frozen(
            grouped.applyInArrow(
                lambda rows: self._pack(rows), f"{_PARCELS}, {_TRAITS}"
            )
        )

    def opened(self, feature_lists: DataFrame) -> Frozen:
        """Initialize each shard with its ``traits`` and zero weights."""
        grouped = self._by_shard(feature_lists)
        return Frozen(
            grouped.applyInArrow(lambda rows: self._open(rows), f"{_SHARDS}, {_TRAITS}")
        )

    def minimised(
        self, blocks: DataFrame, start: DataFrame, tolerance: float
    ) -> Frozen:
        """Run L-BFGS and return the optimized shards.

        Stops once the relative loss decrease over the steps in the history is within ``tolerance``.
        """
        current_point = np.eye(_HISTORY_ROWS)[0]
        best = self._moved(blocks, start, current_point)
        losses = [math.inf] * _REMEMBERED_STEPS + [best.metrics["loss"]]
        step_size = 1.0
        while losses[0] - losses[-1] > tolerance * losses[-1]:
            products = np.reshape(
                best.metrics["products"], (_HISTORY_ROWS, _HISTORY_ROWS)
            )
            step = step_size * _lbfgs_direction(products)
            expected_decrease = -step @ products[1]
            if expected_decrease <= _SMALLEST_GAIN * losses[-1]:
                break
            candidate = self._moved(blocks, best.rows, current_point + step)
            if (
                losses[-1] - candidate.metrics["loss"]
                < _SUFFICIENT_GAIN * expected_decrease
            ):
                candidate.discard()
                step_size /= 3
            else:
                best.discard()
                best = candidate
                losses = [*losses[1:], candidate.metrics["loss"]]
                step_size = 1.0
        return best

    def named(self, start: DataFrame, shards: DataFrame) -> Frozen:
        def build_weight_table(feature_names: pa.Table, shard: pa.Table) -> pa.Table:
            counts, _, _, history = _deserialize_arrays(shard["arrays"][0])
            weights, _ = self._weights(counts, history[0])
            return pa.table(
                {"trait": feature_names["traits"][0].values, "weight": weights[:-1]}
            )

        feature_names = self._by_shard(start.select("shard", "traits"))
        cogrouped = feature_names.cogroup(
            self._by_shard(shards.select("shard", "arrays"))
        )
        weights = cogrouped.applyInArrow(
            build_weight_table, "trait string, weight double"
        )
        return Frozen(weights, bytes=estimate_broadcast_bytes("trait"))

    def _moved(
        self, blocks: DataFrame, shards: DataFrame, coeffs: np.ndarray
    ) -> Frozen:
        """Run one pass at the linear combination of history rows given by ``coeffs``."""
        shards = shards.select("shard", "arrays")
        weights = shards.mapInArrow(
            lambda batches: self._send(batches, coeffs), _PARCELS
        )
        blocks_with_weights = blocks.groupBy("block").cogroup(self._by_block(weights))
        gradients = blocks_with_weights.applyInArrow(
            lambda block, messages: _compute_gradients(block, messages), _PARCELS
        )
        shards_with_gradients = self._by_shard(shards).cogroup(
            self._by_shard(gradients)
        )
        updated = shards_with_gradients.applyInArrow(
            lambda shard, messages: self._record(shard, messages, coeffs),
            f"{_SHARDS}, {_PROGRESS}",
        )
        sums = ", ".join(f"sum(products[{i}])" for i in range(_HISTORY_ROWS**2))
        products = expr(f"array({sums})")
        return Frozen(
            updated, loss=F.sum("loss"), intercept=F.sum("intercept"), products=products
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.blocks, "block").groupBy("block")

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.shards, "shard").groupBy("shard")

    def _pack(self, examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("id")
        features = examples["traits"].combine_chunks()
        encoded = features.flatten().dictionary_encode()
        feature_names = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        shard_ids = np.fromiter(map(crc32, feature_names), np.int64) % self.shards
        order = np.argsort(shard_ids, kind="stable")
        splits = np.searchsorted(shard_ids[order], np.arange(1, self.shards))
        indices = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        sizes = features.value_lengths().fill_null(0).to_numpy()
        block = _serialize_arrays(
            examples["label"].to_numpy().astype(bool), sizes, indices, splits
        )
        messages = _build_messages(
            [examples["block"][0].as_py()] * (self.shards + 1),
            [None, *range(self.shards)],
            [block, *map(_serialize_arrays, np.split(np.bincount(indices), splits))],
        )
        feature_lists = pa.ListArray.from_arrays(
            [0, 0, *splits, len(order)], encoded.dictionary.take(order)
        )
        return messages.append_column("traits", feature_lists)

    def _open(self, feature_lists: pa.Table) -> pa.Table:
        feature_lists = feature_lists.sort_by("block")
        features = feature_lists["traits"].combine_chunks()
        encoded = features.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        lengths = np.zeros(self.blocks, np.int64)
        lengths[feature_lists["block"].to_numpy()] = features.value_lengths().to_numpy()
        counts = np.bincount(
            indices,
            np.concatenate(
                [_deserialize_arrays(part)[0] for part in feature_lists["arrays"]]
            ),
        )
        history = np.zeros((_HISTORY_ROWS, len(counts) + 1), np.float32)
        arrays = _serialize_arrays(counts, indices, lengths.cumsum()[:-1], history)
        feature_names = pa.ListArray.from_arrays([0, len(counts)], encoded.dictionary)
        return pa.table(
            {
                "shard": feature_lists["shard"][:1],
                "arrays": [arrays],
                "traits": feature_names,
            }
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], coeffs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, arrays in zip(
                batch["shard"].to_pylist(), batch["arrays"], strict=True
            ):
                counts, indices, splits, history = _deserialize_arrays(arrays)
                weights, intercept = self._weights(
                    counts, (coeffs @ history).astype(history.dtype)
                )
                payloads = [
                    _serialize_arrays(part, intercept)
                    for part in np.split(weights[indices], splits)
                ]
                yield from _build_messages(
                    range(self.blocks), [shard] * self.blocks, payloads
                ).to_batches()

    def _record(
        self, shard: pa.Table, messages: pa.Table, coeffs: np.ndarray
    ) -> pa.Table:
        counts, indices, splits, history = _deserialize_arrays(shard["arrays"][0])
        point = (coeffs @ history).astype(history.dtype)
        weights, intercept = self._weights(counts, point)
        block_gradients, totals = zip(
            *map(_deserialize_arrays, messages.sort_by("block")["arrays"]), strict=True
        )
        loss, error = np.sum(totals, axis=0)
        means, scales = self._units(counts)
        l2_gradient = self.shrinkage * np.append(weights[:-1], 0)
        gradient = (
            np.bincount(indices, np.concatenate(block_gradients), len(weights))
            - means * error
            + l2_gradient
        )
        history = np.vstack(
            [point, scales * gradient, history[:-2]], dtype=history.dtype
        )
        history_f64 = history.astype(float)
        return pa.table(
            {
                "shard": shard["shard"],
                "arrays": [_serialize_arrays(counts, indices, splits, history)],
                "loss": [loss / self.shards + l2_gradient @ weights / 2],
                "intercept": [intercept],
                "products": [(history_f64 @ history_f64.T).ravel()],
            }
        )

    def _units(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature means and the scale factors that convert a point to weights.

        Centering the features and equalizing their curvature (preconditioning) leaves the optimum
        unchanged and saves most passes.
        """
        means = counts / self.count
        label_variance = self.rate * (1 - self.rate)
        curvatures = counts * (1 - means) * label_variance + self.shrinkage
        scales = (
            np.append(curvatures, self.shards * self.count * label_variance) ** -0.5
        )
        return np.append(means, -1), scales

    def _weights(
        self, counts: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return a shard's weights at ``point`` and its contribution to the intercept."""
        means, scales = self._units(counts)
        weights = scales * point
        return (
            weights,
            math.log(self.rate / (1 - self.rate)) / self.shards - means @ weights,
        )


def _compute_gradients(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Return a message per shard with its features' gradient and the block's loss and error sum."""
    if not block.num_rows:
        return _build_messages([], [], [])
    labels, sizes, indices, splits = _deserialize_arrays(block["arrays"][0])
    shard_weights, intercepts = zip(
        *map(_deserialize_arrays, messages.sort_by("shard")["arrays"]), strict=True
    )
    row_indices = np.repeat(np.arange(len(labels)), sizes)
    log_odds = np.bincount(
        row_indices, np.concatenate(shard_weights)[indices], len(labels)
    ) + sum(intercepts)
    errors = np.exp(-np.logaddexp(0, -log_odds)) - labels
    totals = np.array(
        [np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(), errors.sum()]
    )
    payloads = [
        _serialize_arrays(part, totals)
        for part in np.split(np.bincount(indices, errors[row_indices]), splits)
    ]
    return _build_messages(
        [block["block"][0].as_py()] * len(payloads), range(len(payloads)), payloads
    )


def _lbfgs_direction(products: np.ndarray) -> np.ndarray:
    """Return the L-BFGS direction as coefficients of the history rows, given their dot products."""
    basis = np.eye(_HISTORY_ROWS)
    deltas = (basis[:-2] - basis[2:]).reshape(_REMEMBERED_STEPS, 2, _HISTORY_ROWS)
    corrections = [
        (s, y, curvature) for s, y in deltas if (curvature := s @ products @ y) > 0
    ]
    direction, alphas = -basis[1], []
    for s, y, curvature in corrections:
        alphas.append(s @ products @ direction / curvature)
        direction -= alphas[-1] * y
    if corrections:
        _, y, curvature = corrections[0]
        direction *= curvature / (y @ products @ y)
    for s, y, curvature in reversed(corrections):
        direction += (alphas.pop() - y @ products @ direction / curvature) * s
    return direction


def _build_messages(
    blocks: Iterable[int], shards: Iterable[int | None], arrays: list[bytes]
) -> pa.Table:
    id_columns = {
        "block": pa.array(blocks, pa.int32()),
        "shard": pa.array(shards, pa.int32()),
    }
    return pa.table({**id_columns, "arrays": pa.array(arrays, pa.binary())})


def _serialize_arrays(*arrays: np.ndarray | float) -> bytes:
    """Serialize arrays into one binary value to avoid per-element overhead in Spark."""
    stream = BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def _deserialize_arrays(value: pa.BinaryScalar) -> list[np.ndarray]:
    content = value.as_py()
    stream, arrays = BytesIO(content), []
    while stream.tell() < len(content):
        arrays.append(np.load(stream))
    return arrays
