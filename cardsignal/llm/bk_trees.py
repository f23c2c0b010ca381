"""Burkhard-Keller trees (1973) over 64-bit fingerprints, stored together in flat arrays.

A node has at most one child per Hamming distance, and the child's entire subtree is at that
distance from the node. By the triangle inequality, a search only needs to follow edges whose
distance differs from the probe's distance to the node by at most the radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardsignal.llm.arrays import concat_ranges

# An edge is encoded as a single integer: parent * NUM_DISTANCES + distance.
NUM_DISTANCES = 65
PROBE_BATCH_SIZE = 1024


class Forest(NamedTuple):
    """One BK-tree for each of the sorted ``keys``. Nodes are stored in level order, roots first."""

    keys: np.ndarray
    edges: (
        np.ndarray
    )  # incoming edge of each non-root node; level order keeps these sorted
    fingerprints: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray
    ) -> "Forest":
        """Build a forest by inserting each fingerprint and its id into the tree for its key."""
        levels, nodes, n_nodes = [], [], 0
        pending, branches = np.arange(len(keys)), keys
        while len(pending):
            level, first_idx, branch_idx = np.unique(
                branches, return_index=True, return_inverse=True
            )
            levels.append(level)
            nodes.append(pending[first_idx])
            distance = hamming(
                fingerprints[pending], fingerprints[nodes[-1][branch_idx]]
            )
            branches = np.delete(
                (n_nodes + branch_idx) * NUM_DISTANCES + distance, first_idx
            )
            pending = np.delete(pending, first_idx)
            n_nodes = n_nodes + len(first_idx)
        roots, edges = np.split(np.concatenate(levels), [len(levels[0])])
        order = np.concatenate(nodes)
        return cls(roots, edges, fingerprints[order], ids[order])

    def search(
        self, keys: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search the tree for each probe's key, yielding batches of (probe indices, match ids)."""
        searchable_idx = np.flatnonzero(np.isin(keys, self.keys))
        for start in range(0, len(searchable_idx), PROBE_BATCH_SIZE):
            probe_idx = searchable_idx[start : start + PROBE_BATCH_SIZE]
            nodes = np.searchsorted(self.keys, keys[probe_idx])
            matches = []
            while len(probe_idx):
                distance = hamming(probes[probe_idx], self.fingerprints[nodes])
                is_match = distance <= radius
                matches.append([probe_idx[is_match], self.ids[nodes[is_match]]])
                low = nodes * NUM_DISTANCES + np.maximum(distance - radius, 0)
                high = nodes * NUM_DISTANCES + np.minimum(
                    distance + radius + 1, NUM_DISTANCES
                )
                edge_start, edge_stop = np.searchsorted(self.edges, [low, high])
                probe_idx = np.repeat(probe_idx, edge_stop - edge_start)
                nodes = len(self.keys) + concat_ranges(
                    edge_start, edge_stop - edge_start
                )
            yield tuple(np.hstack(matches))


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)
