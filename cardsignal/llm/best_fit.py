"""Best-fit decreasing bin packing, computed from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The
algorithm therefore processes whole runs at a time and produces the same packing as placing chunks
one by one. Time and memory depend only on the capacity, not on the number of chunks.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns ``count`` equal-length chunks, from ``first_rank`` on, to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Runs of consecutive sequences, indexed by remaining capacity.

    Each node of a segment tree over the capacities stores the largest remaining capacity of any run
    in its subtree, so one root-to-leaf traversal finds the best fit (Ding et al., 2024).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit run for ``length`` as ``(free_space, run)``, or None if no run fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, run

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan a best-fit decreasing packing of ``counts[length]`` chunks of each length.

    Each length adds at most three runs, and a sequence holds at most ``sqrt(2 * capacity)``
    distinct lengths, so the plan size is bounded regardless of the counts.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    sequences = OpenSequences(capacity)
    n_opened = 0
    plan = []
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_pending := counts[length] - n_placed:
            if best_fit := sequences.take_tightest(length):
                free_space, run = best_fit
            else:
                free_space = capacity
                run = range(n_opened, n_opened - (-n_pending // (capacity // length)))
                n_opened = run.stop
            per_sequence = free_space // length
            count = min(n_pending, per_sequence * len(run))
            plan.append(
                Placement(
                    length,
                    n_placed,
                    count,
                    run.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += count
            n_filled, remainder = divmod(count, per_sequence)
            n_used = n_filled + (remainder > 0)
            sequences.add(free_space - per_sequence * length, run[:n_filled])
            sequences.add(free_space - remainder * length, run[n_filled:n_used])
            sequences.add(free_space, run[n_used:])
    return plan
