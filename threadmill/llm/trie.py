"""Trie-based similarity join of two blocks of ordered, weighted sets within a single task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Probes are batched to keep each symbol-by-probe table within this many cells.
_TABLE_CELLS = 2**22


@dataclass
class _Node:
    """A radix trie node for sets sharing a prefix. Unbranched paths collapse into one ``edge``."""

    edge: np.ndarray
    smallest_size: int
    heaviest_path: int
    children: dict = field(default_factory=dict)
    ending_here: list = field(default_factory=list)


@dataclass(frozen=True)
class SetBlock:
    """Sets stored as ascending arrays of symbol ids, each representing ``weights[symbol]`` n-grams.

    A set's size also includes the n-grams unique to it, which have no symbol.
    """

    sets: Sequence[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray

    def join(
        self,
        build_ids: np.ndarray,
        probe_ids: np.ndarray,
        percent: int,
        owned_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each build-side set with the probes whose Jaccard similarity is at least ``percent``.

        Self-matches are excluded. A pair is emitted only if its first shared symbol is marked in
        ``owned_mask``.
        """
        root = _Node(np.empty(0, int), 0, 0)
        for set_id in build_ids:
            self._insert(root, set_id)
        batch_size = max(1, _TABLE_CELLS // len(self.weights))
        for start in range(0, len(probe_ids), batch_size):
            yield from self._traverse(
                root, probe_ids[start : start + batch_size], percent, owned_mask
            )

    def _insert(self, node: _Node, set_id: int) -> None:
        suffix = self.sets[set_id]
        size = int(self.sizes[set_id])
        weight = int(self.weights[suffix].sum())
        while len(suffix):
            child = node.children.setdefault(suffix[0], _Node(suffix, size, weight))
            prefix_length = _common_prefix_length(child.edge, suffix)
            if prefix_length < len(child.edge):
                branch = _Node(
                    child.edge[:prefix_length], child.smallest_size, child.heaviest_path
                )
                child.edge = child.edge[prefix_length:]
                branch.children[child.edge[0]] = child
                child = node.children[suffix[0]] = branch
            child.smallest_size = min(child.smallest_size, size)
            child.heaviest_path = max(child.heaviest_path, weight)
            node, suffix = child, suffix[prefix_length:]
        node.ending_here.append(set_id)

    def _traverse(
        self, root: _Node, probe_ids: np.ndarray, percent: int, owned_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie once for all probes, reusing each prefix's overlap across its subtree.

        A probe is pruned from a subtree if it could not meet the threshold against the smallest
        set there, even if the shorter of the two remaining suffixes matched in full.
        """
        probe_weights = np.zeros((len(self.weights), len(probe_ids)), np.int32)
        for column, probe_id in enumerate(probe_ids):
            probe_weights[self.sets[probe_id], column] = self.weights[
                self.sets[probe_id]
            ]
        suffix_weights = probe_weights.sum(
            axis=0, dtype=np.int32
        ) - probe_weights.cumsum(axis=0, dtype=np.int32)
        probe_sizes = self.sizes[probe_ids]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + percent) * overlap >= percent * (probe_sizes[active] + size)

        all_probes = np.arange(len(probe_ids))
        zero_overlap = np.zeros(len(probe_ids), np.int64)
        stack = [
            (child, 0, all_probes, zero_overlap) for child in root.children.values()
        ]
        while stack:
            node, depth, active, parent_overlap = stack.pop()
            shared = probe_weights.take(node.edge, axis=0).take(active, axis=1)
            overlap, depth = (
                parent_overlap + shared.sum(axis=0),
                depth + self.weights[node.edge].sum(),
            )
            max_remaining = np.minimum(
                node.heaviest_path - depth, suffix_weights[node.edge[-1], active]
            )
            is_candidate = meets_threshold(
                overlap + max_remaining, active, node.smallest_size
            )
            is_first_overlap = is_candidate & (parent_overlap == 0) & (overlap > 0)
            is_candidate[is_first_overlap] = owned_mask[
                node.edge[(shared[:, is_first_overlap] > 0).argmax(axis=0)]
            ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            for set_id in node.ending_here:
                matches = probe_ids[
                    active[meets_threshold(overlap, active, self.sizes[set_id])]
                ]
                if len(matches := matches[matches != set_id]):
                    yield set_id, matches
            if len(active):
                stack += [
                    (child, depth, active, overlap) for child in node.children.values()
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
