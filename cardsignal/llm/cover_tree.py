"""Cover trees over integer vectors, and dual-tree maximum inner product search.

The search follows Curtin and Ram (2014): both the queries and the data are indexed as trees, and a
node pair is pruned as soon as no point under the data node can improve the results of any query
under the query node.
"""

from typing import NamedTuple

import numpy as np

from cardsignal.llm.arrays import sizes_to_bounds, concat_ranges

SCALE_BASE = 1.3
LEAF_SIZE = 32
MAX_CHILDREN = 16
MAX_DEPTH = 32

NO_SCORE = np.iinfo(np.int64).min
MAX_EXACT_DOUBLE = 2.0**52
MAX_EXACT_LONG = 2.0**62


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays, with points in leaf order. Node 0 is the root."""

    ids: np.ndarray
    points: (
        np.ndarray
    )  # doubles, or the original integers if doubles would lose precision
    centres: np.ndarray
    radius: np.ndarray  # distance from the centre to the node's farthest point
    reach: np.ndarray  # maximum norm of the node's points
    first: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def rows(self, node: int) -> slice:
        return slice(self.first[node], self.first[node] + self.size[node])


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Build a cover tree over a non-empty set of vectors.

    A node's first child inherits its centre, and child centres are separated by more than the
    node's radius divided by ``SCALE_BASE``. In high dimensions such a net would include nearly all
    points, so the number of children is capped and every radius is measured rather than assumed.
    """
    points = vectors.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    exact_points = (
        points if np.abs(points).max(initial=0) <= MAX_EXACT_DOUBLE else vectors
    )
    order = np.arange(len(points))
    queue, nodes = [(0, 0, len(points), 0)], []
    for centre, start, size, depth in queue:
        members = order[start : start + size].copy()
        distances = np.linalg.norm(points[members] - points[centre], axis=1)
        radius, first_child = distances.max(), len(queue)
        if size > LEAF_SIZE and radius > 0 and depth < MAX_DEPTH:
            new_centres, nearest = _select_child_centres(
                points[members], distances, radius / SCALE_BASE
            )
            order[start : start + size] = members[np.argsort(nearest, kind="stable")]
            child_sizes = np.bincount(nearest)
            child_starts = start + sizes_to_bounds(child_sizes)[:-1]
            children = zip(
                [centre, *members[new_centres]], child_starts, child_sizes, strict=True
            )
            queue += [(*child, depth + 1) for child in children]
        max_norm = norms[members].max()
        n_children = len(queue) - first_child
        nodes.append(
            (points[centre], radius, max_norm, start, size, first_child, n_children)
        )
    return CoverTree(
        ids[order], exact_points[order], *map(np.array, zip(*nodes, strict=True))
    )


def _select_child_centres(
    points: np.ndarray, distances: np.ndarray, scale: float
) -> tuple[list[int], np.ndarray]:
    """Return additional centres more than ``scale`` apart, and each point's nearest centre.

    ``distances`` holds each point's distance to the parent's centre, which is centre 0.
    """
    centres = []
    nearest = np.zeros(len(points), np.intp)
    for child_index in range(1, min(MAX_CHILDREN, 2 * len(points) // LEAF_SIZE)):
        uncovered = int(np.argmax(distances > scale))
        if distances[uncovered] <= scale:
            break
        new_distances = np.linalg.norm(points - points[uncovered], axis=1)
        nearest[new_distances < distances] = child_index
        distances = np.minimum(distances, new_distances)
        centres.append(uncovered)
    return centres, nearest


class DualTreeSearch:
    """Maintains the top ``k`` points for each query across successive data trees."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.found = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0

    def visit(self, data: CoverTree) -> None:
        self._descend(0, data, np.zeros(1, np.intp))

    def _descend(self, query_node: int, data: CoverTree, nodes: np.ndarray) -> None:
        """Traverse both trees, expanding the node with the larger radius in each unpruned pair."""
        if not self.queries.n_children[query_node]:
            return self._finish(query_node, data, nodes)
        while True:
            nodes = self._promising(query_node, data, nodes)
            should_expand = (data.n_children[nodes] > 0) & (
                data.radius[nodes] > self.queries.radius[query_node]
            )
            if not should_expand.any():
                break
            nodes = np.concatenate(
                [nodes[~should_expand], data.children(nodes[should_expand])]
            )
        if len(nodes):
            for child in self.queries.children(np.array([query_node])):
                self._descend(child, data, nodes)

    def _finish(self, query_node: int, data: CoverTree, nodes: np.ndarray) -> None:
        """Search the data nodes best-first for a query leaf, so early scores prune the rest."""
        batch_size = 4
        while len(nodes := self._promising(query_node, data, nodes)):
            best_nodes = nodes[:batch_size]
            leaves = best_nodes[data.n_children[best_nodes] == 0]
            if len(leaves):
                self._score(
                    query_node,
                    data,
                    concat_ranges(data.first[leaves], data.size[leaves]),
                )
                batch_size *= 4
            nodes = np.concatenate(
                [nodes[len(best_nodes) :], data.children(best_nodes)]
            )

    def _promising(
        self, query_node: int, data: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the nodes whose bound reaches the query node's lowest kth score, best first."""
        query_centre = self.queries.centres[query_node]
        query_radius = self.queries.radius[query_node]
        centres = data.centres[nodes]
        radii = data.radius[nodes]
        n_dims = min(len(query_centre), centres.shape[1])
        radius_bound = (
            centres[:, :n_dims] @ query_centre[:n_dims] + query_radius * radii
        )
        radius_bound += query_radius * np.linalg.norm(
            centres, axis=1
        ) + radii * np.linalg.norm(query_centre)
        norm_bound = self.queries.reach[query_node] * data.reach[nodes]
        # The margin covers rounding error. Keep nodes that can only tie, as a smaller id would win.
        upper_bound = np.minimum(radius_bound, norm_bound) + 1e-9 * norm_bound
        is_candidate = (
            upper_bound >= self.scores[self.queries.rows(query_node), -1].min()
        )
        return nodes[is_candidate][np.argsort(-radius_bound[is_candidate])]

    def _score(self, query_node: int, data: CoverTree, data_rows: np.ndarray) -> None:
        query_rows = self.queries.rows(query_node)
        n_dims = min(self.queries.points.shape[1], data.points.shape[1])
        left, right = (
            self.queries.points[query_rows, :n_dims],
            data.points[data_rows, :n_dims],
        )
        if (
            norm_bound := self.queries.reach[query_node] * data.reach[0]
        ) > MAX_EXACT_DOUBLE:
            int_dtype = np.int64 if norm_bound <= MAX_EXACT_LONG else object
            left, right = (
                matrix.astype(np.int64).astype(int_dtype) for matrix in (left, right)
            )
        ids = data.ids[data_rows]
        is_not_self = ids != self.queries.ids[query_rows, None]
        scores = ((left @ right.T) * is_not_self).astype(np.int64)
        self.pairs_scored += scores.size

        is_candidate = is_not_self & (scores >= self.scores[query_rows, -1:])
        query_idx, point_idx = np.nonzero(is_candidate)
        scores = np.concatenate(
            [self.scores[query_rows].ravel(), scores[query_idx, point_idx]]
        )
        ids = np.concatenate([self.found[query_rows].ravel(), ids[point_idx]])
        query_idx = np.concatenate([np.repeat(np.arange(len(left)), self.k), query_idx])
        ranked = np.lexsort((ids, ~scores, query_idx))
        top_k = ranked[
            sizes_to_bounds(np.bincount(query_idx))[:-1, None] + np.arange(self.k)
        ]
        self.scores[query_rows], self.found[query_rows] = scores[top_k], ids[top_k]
