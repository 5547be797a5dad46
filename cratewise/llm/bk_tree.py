"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cratewise.llm.arrays import concat_ranges

EDGES_PER_NODE = 65
VISITS_PER_BATCH = 1 << 16


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKForest:
    """One BK-tree for each of the sorted ``buckets``, stored in flat arrays with the roots first.

    Each edge is labelled with the Hamming distance from the parent to every node in that subtree. Node ``i`` stores
    ``values[i]`` and has ``slots[i] = parent * EDGES_PER_NODE + edge``; roots have negative slots. Slots are sorted,
    so a node's children for any range of edges are contiguous.
    """

    buckets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build a forest by inserting each fingerprint into its bucket's tree. Requires at least one fingerprint."""
        unique_buckets, target_slots = np.unique(buckets, return_inverse=True)
        target_slots = target_slots - len(unique_buckets)
        slots = []
        values = []
        num_nodes = 0
        while len(fingerprints):
            level_slots, first_indices, parents = np.unique(
                target_slots, return_index=True, return_inverse=True
            )
            slots.append(level_slots)
            values.append(fingerprints[first_indices])
            edges = hamming(fingerprints, values[-1][parents])
            target_slots = ((num_nodes + parents) * EDGES_PER_NODE + edges)[edges > 0]
            fingerprints = fingerprints[edges > 0]
            num_nodes += len(level_slots)
        return cls(unique_buckets, np.concatenate(slots), np.concatenate(values))

    def within(
        self, buckets: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe index, node index) for all nodes in a probe's bucket within ``radius`` bits of it.

        By the triangle inequality, only edges within ``radius`` of a probe's distance to a node can lead to a match.
        """
        probe_indices = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(probe_indices, np.searchsorted(self.buckets, buckets[probe_indices]))]
        while stack:
            probe_indices, nodes = stack.pop()
            distances = hamming(probes[probe_indices], self.values[nodes])
            yield probe_indices[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                self.slots, nodes * EDGES_PER_NODE + np.maximum(distances - radius, 1)
            )
            stops = np.searchsorted(
                self.slots,
                nodes * EDGES_PER_NODE
                + np.minimum(distances + radius + 1, EDGES_PER_NODE),
            )
            probe_indices = np.repeat(probe_indices, stops - starts)
            nodes = concat_ranges(starts, stops - starts)
            for start in range(0, len(nodes), VISITS_PER_BATCH):
                stack.append(
                    (
                        probe_indices[start : start + VISITS_PER_BATCH],
                        nodes[start : start + VISITS_PER_BATCH],
                    )
                )
