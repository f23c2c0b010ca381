"""Minimal finite-state acceptors and their composition with a single-edit transducer.

The transducer has two states, both of which copy symbols. A substitution or an insertion moves it
from the initial state to the accepting state. A deletion is an insertion with the strings swapped.
Edits occur only at the first position where two strings differ, so each pair has a unique path.
"""

from typing import NamedTuple

import numpy as np

from cardsignal.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
)

FINAL_STATE = 0
LABEL_BITS = 21


class Acceptor:
    """A minimal acceptor for several string sets, with one initial state per set.

    Each row of ``symbols`` is a string, and ``set_bounds`` holds the offset of each set. Strings
    within a set must be distinct, sorted and of the length given in ``lengths``. States that accept
    the same suffixes are merged in order of height (Revuz, 1992). Each arc stores the number of
    strings it skips, so the sum along a path is the string's index within its set (Lucchesi and
    Kowaltowski, 1993).
    """

    def __init__(
        self, symbols: np.ndarray, set_bounds: np.ndarray, lengths: np.ndarray
    ):
        set_ids = bounds_to_segment_ids(set_bounds)
        common_prefix_len = np.append(0, (symbols[1:] != symbols[:-1]).argmax(axis=1))
        common_prefix_len[set_bounds[:-1]] = -1
        self.initial = np.empty(len(lengths), np.int64)
        arcs = []
        degrees = [np.zeros(1, np.int64)]
        n_states = 1
        # For each trie node at the previous height: the row of its first string, and its state.
        rows = np.arange(len(symbols))
        children = np.full(len(symbols), FINAL_STATE)
        while len(rows):
            depth = lengths[set_ids[rows]] - len(degrees)
            outgoing = np.column_stack([symbols[rows, depth], children])
            node_bounds = np.append(
                np.flatnonzero(common_prefix_len[rows] < depth), len(rows)
            )
            state = (
                to_binary_array(outgoing, node_bounds)
                .dictionary_encode()
                .indices.to_numpy()
            )
            unique_nodes = np.unique(state, return_index=True)[1]
            degrees.append(np.diff(node_bounds)[unique_nodes])
            arc_idx = concat_ranges(node_bounds[unique_nodes], degrees[-1])
            skipped = rows[arc_idx] - np.repeat(
                rows[node_bounds[unique_nodes]], degrees[-1]
            )
            arcs.append(np.column_stack([outgoing[arc_idx], skipped]))
            rows = rows[node_bounds[:-1]]
            children = state + n_states
            is_root = depth[node_bounds[:-1]] == 0
            self.initial[set_ids[rows[is_root]]] = children[is_root]
            rows = rows[~is_root]
            children = children[~is_root]
            n_states = n_states + len(unique_nodes)
        self.labels, self.targets, self.skipped = np.concatenate(arcs).T.copy()
        self.heights = np.repeat(np.arange(len(degrees)), list(map(len, degrees)))
        self.bounds = sizes_to_bounds(np.concatenate(degrees))
        self._keys = bounds_to_segment_ids(self.bounds) << LABEL_BITS | self.labels

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``states`` and the arc id of every outgoing arc."""
        degrees = self.bounds[states + 1] - self.bounds[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            self.bounds[states], degrees
        )

    def follow(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``states`` that have an arc with their label, and those arc ids."""
        lookup_keys = states << LABEL_BITS | labels
        arcs = np.minimum(np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1)
        found = np.flatnonzero(self._keys[arcs] == lookup_keys)
        return found, arcs[found]


class _CompositionLayer(NamedTuple):
    """The composition states at one input position, and their outgoing arcs."""

    accepts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray  # state indices in the next layer
    skipped: (
        np.ndarray
    )  # per arc, the number of strings skipped on the left and on the right


def find_one_edit_pairs(
    acceptor: Acceptor, left_sets: np.ndarray, right_sets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the string pairs at edit distance 1 within each (left set, right set) pair.

    Each right set must be the left set itself or contain strings that are one symbol longer. For
    each match, return the index of its set pair and the indices of both strings within their sets.
    """
    layers = _compose(
        acceptor, acceptor.initial[left_sets], acceptor.initial[right_sets]
    )
    # Enumerate paths backwards from the accepting states, so dead-end states cost nothing.
    origins = np.empty(0, np.int64)
    indices = np.empty((0, 2), np.int64)
    bounds = sizes_to_bounds([])
    for layer in reversed(layers):
        n_paths = np.diff(bounds)[layer.targets]
        accepting = np.flatnonzero(layer.accepts)
        extended = indices[
            concat_ranges(bounds[layer.targets], n_paths)
        ] + layer.skipped.repeat(n_paths, 0)
        origins = np.append(layer.sources.repeat(n_paths), accepting)
        order = np.argsort(origins)
        origins = origins[order]
        indices = np.pad(extended, [(0, len(accepting)), (0, 0)])[order]
        bounds = sizes_to_bounds(np.bincount(origins, minlength=len(layer.accepts)))
    return origins, indices


def _compose(
    acceptor: Acceptor, left: np.ndarray, right: np.ndarray
) -> list[_CompositionLayer]:
    """Build the reachable (left, right, edited) states layer by layer, expanding each only once."""
    layers = []
    edited = np.zeros(len(left), bool)
    n_states = len(acceptor.heights)
    while len(left):
        transitions = _copy_transitions(
            acceptor, left, right, edited
        ), *_edit_transitions(acceptor, left, right, edited)
        sources, left_arcs, right_targets, skipped, is_edited = map(
            np.concatenate, zip(*transitions, strict=True)
        )
        triples = (
            acceptor.targets[left_arcs] * n_states + right_targets
        ) * 2 + is_edited
        triples, targets = np.unique(triples, return_inverse=True)
        both_skipped = np.column_stack([acceptor.skipped[left_arcs], skipped])
        layers.append(
            _CompositionLayer(
                edited & (left == FINAL_STATE), sources, targets, both_skipped
            )
        )
        (left, right), edited = np.divmod(triples // 2, n_states), triples % 2 == 1
    return layers


class _Transitions(NamedTuple):
    """Composition arcs: the arc read on the left, and the state and skip count on the right."""

    sources: np.ndarray
    read: np.ndarray
    reached: np.ndarray
    skipped: np.ndarray
    is_edited: np.ndarray


def _copy_transitions(
    acceptor: Acceptor, left: np.ndarray, right: np.ndarray, edited: np.ndarray
) -> _Transitions:
    sources, left_arcs = acceptor.arcs_from(left)
    matched, right_arcs = acceptor.follow(right[sources], acceptor.labels[left_arcs])
    right_targets = acceptor.targets[right_arcs]
    skipped = acceptor.skipped[right_arcs]
    return _Transitions(
        sources[matched],
        left_arcs[matched],
        right_targets,
        skipped,
        edited[sources[matched]],
    )


def _edit_transitions(
    acceptor: Acceptor, left: np.ndarray, right: np.ndarray, edited: np.ndarray
) -> tuple[_Transitions, _Transitions]:
    """Return substitutions by a greater symbol, and insertions combined with the following copy."""
    labels = acceptor.labels
    targets = acceptor.targets
    skipped = acceptor.skipped
    unedited = np.flatnonzero(~edited)
    left_idx, left_arcs = acceptor.arcs_from(left[unedited])
    right_idx, right_arcs = acceptor.arcs_from(right[unedited[left_idx]])
    sources, left_arcs = unedited[left_idx[right_idx]], left_arcs[right_idx]
    is_longer = (acceptor.heights[right] > acceptor.heights[left])[sources]

    def build_transitions(
        idx: np.ndarray, last_arcs: np.ndarray, skipped_before: np.ndarray | int
    ) -> _Transitions:
        is_edited = np.ones(len(idx), bool)
        return _Transitions(
            sources[idx],
            left_arcs[idx],
            targets[last_arcs],
            skipped_before + skipped[last_arcs],
            is_edited,
        )

    substituted = np.flatnonzero(~is_longer & (labels[left_arcs] < labels[right_arcs]))
    inserted = np.flatnonzero(is_longer & (labels[left_arcs] != labels[right_arcs]))
    matched, copy_arcs = acceptor.follow(
        targets[right_arcs[inserted]], labels[left_arcs[inserted]]
    )
    inserted = inserted[matched]
    substitutions = build_transitions(substituted, right_arcs[substituted], 0)
    return substitutions, build_transitions(
        inserted, copy_arcs, skipped[right_arcs[inserted]]
    )
