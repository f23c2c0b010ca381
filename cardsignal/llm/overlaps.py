"""Vectorized intersection sizes for batches of sorted set pairs."""

import numpy as np

from cardsignal.llm.arrays import bounds_to_segment_ids, concat_ranges

SUFFIX_FILTER_DEPTH = 2


class SortedSets:
    """Sorted sets in one flat array, delimited by ``bounds``. Pairs refer to sets by index."""

    def __init__(self, elements: np.ndarray, bounds: np.ndarray):
        self._bounds = bounds
        self._distinct, ranks = np.unique(elements, return_inverse=True)
        # Offset each set into a disjoint key range so that one binary search covers all sets.
        self._line = len(self._distinct) + 1
        self._keys = np.append(
            bounds_to_segment_ids(bounds) * self._line + ranks, np.iinfo(np.int64).max
        )

    def overlap_bounds(
        self,
        left: np.ndarray,
        right: np.ndarray,
        matched: np.ndarray,
        depth: int = SUFFIX_FILTER_DEPTH,
    ) -> np.ndarray:
        """Return an upper bound on each pair's intersection size, using a few binary searches.

        The suffixes starting at the ``matched`` element are split recursively, ``depth`` times, at
        the right suffix's median. The overlap of two slices is at most the smaller one's size.
        """
        rank = np.searchsorted(self._distinct, matched)
        starts = [
            np.searchsorted(self._keys, set_ids * self._line + rank)
            for set_ids in (left, right)
        ]
        prefix_bound = np.minimum(
            starts[0] - self._bounds[left], starts[1] - self._bounds[right]
        )
        suffixes = (starts[0], self._bounds[left + 1]), (
            starts[1],
            self._bounds[right + 1],
        )
        return prefix_bound + self._bound(left, *suffixes, depth)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair of sets."""
        sizes = np.diff(self._bounds)[right]
        pair_ids = np.repeat(np.arange(len(right)), sizes)
        probes = (
            self._keys[concat_ranges(self._bounds[right], sizes)]
            + (left - right)[pair_ids] * self._line
        )
        is_shared = self._keys[np.searchsorted(self._keys, probes)] == probes
        return np.bincount(pair_ids[is_shared], minlength=len(right))

    def _bound(
        self, left: np.ndarray, left_span: tuple, right_span: tuple, depth: int
    ) -> np.ndarray:
        """Bound the overlap of ``left_span`` and ``right_span``, each a (starts, stops) tuple."""
        min_size = np.minimum(
            left_span[1] - left_span[0], right_span[1] - right_span[0]
        )
        if not depth:
            return min_size
        middle = (right_span[0] + right_span[1]) // 2
        probes = left * self._line + self._keys[middle] % self._line
        split = np.clip(np.searchsorted(self._keys, probes), *left_span)
        found = (min_size > 0) & (self._keys[split] == probes)
        upper_start = np.minimum(middle + 1, right_span[1])
        lower_half = self._bound(
            left, (left_span[0], split), (right_span[0], middle), depth - 1
        )
        upper_half = self._bound(
            left, (split + found, left_span[1]), (upper_start, right_span[1]), depth - 1
        )
        return lower_half + found + upper_half
