"""Per-shard suffix arrays: construction, binary search, and LCP arrays from the BWT.

Texts are arrays of small non-negative integers and are treated as cyclic, so all suffixes have
the same length. Callers must prevent matches from crossing document boundaries.
"""

import numpy as np

from cardsignal.llm.arrays import bounds_to_segment_ids, find_run_bounds


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling (Manber and Myers, 1993), packing as many ranks as fit in a 64-bit key.
    """
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_length))
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -step * prefix_length)
        suffix_array = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        tie_bounds = find_run_bounds(keys[suffix_array])
        if len(tie_bounds) > len(text):
            return suffix_array
        ranks[suffix_array] = bounds_to_segment_ids(tie_bounds)


def lower_bound_rows(
    text: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    symbols: np.ndarray,
) -> np.ndarray:
    """Return the first row in each range whose symbol at ``depth`` is >= its target in ``symbols``.

    Rows in a range must share their first ``depth`` symbols. The binary search is vectorized over
    all ranges.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = (
            text.take(suffix_array[middle] + depth, mode="wrap") < symbols[active]
        )
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each row's longest common prefix (LCP) with the previous row, capped at ``limit``.

    ``bwt`` is the Burrows-Wheeler transform of suffixes sorted to a depth of ``limit``; the text
    itself is not needed. Rows with a given prefix form an interval, and backward extension by each
    symbol gives the intervals of the prefixes one symbol longer. In breadth-first order, the first
    interval to end just before a row belongs to the shortest prefix that the row does not share
    with its predecessor. LCP values are therefore assigned in increasing order, intervals that
    assign none are pruned, and the search stops at ``limit`` (Beller, Gog, Ohlebusch,
    Schnattinger, 2013).
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0

    # The rows of all queued intervals and each row's interval id, starting from the empty prefix.
    rows = np.arange(size)
    interval_ids = np.zeros(size, np.int32)
    for lcp_value in range(limit):
        symbols = bwt[rows]
        by_symbol = np.argsort(symbols, kind="stable")
        bounds = find_run_bounds(symbols[by_symbol], interval_ids[by_symbol])
        rows = lf_mapping[rows][by_symbol]
        interval_ends = rows[bounds[1:] - 1] + 1
        is_unset = lcp[interval_ends] == limit
        lcp[interval_ends[is_unset]] = lcp_value
        sizes = np.diff(bounds)
        rows = rows[np.repeat(is_unset, sizes)]
        interval_ids = np.repeat(
            np.arange(is_unset.sum(), dtype=np.int32), sizes[is_unset]
        )
    return lcp[:size]
