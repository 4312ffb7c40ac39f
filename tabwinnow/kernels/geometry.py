"""Nearest-neighbour search over the points of a single task.

Points are stored as matrix columns and indexed in id order, so ties go to the lower index. Distances are
squared and accumulated one coordinate at a time, so results are bitwise identical across tasks.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np

PAIRS_PER_BLOCK = 1 << 16

# Conservative upper bound on the relative rounding error of any sum of squares or dot product in this module.
ROUNDING_TOLERANCE = 1e-10

# Sentinel index for a missing neighbour, whose distance is infinite.
NO_NEIGHBOUR = -1


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared distances from each query to all points, or to its own row of points.

    Distances that overflow are clamped to the largest double.
    """
    with np.errstate(over="ignore"):
        total = sum(
            np.square(query_coord[:, None] - point_coord)
            for query_coord, point_coord in zip(queries, points)
        )
    return np.minimum(total, np.finfo(float).max)


def _pop_smallest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` smallest scores per row and their indices, breaking ties by index. Mutates ``scores``."""
    rows = np.arange(len(scores))
    values = np.empty((len(rows), count))
    indices = np.empty((len(rows), count), int)
    for rank in range(count):
        indices[:, rank] = min_idx = scores.argmin(axis=1)
        values[:, rank], scores[rows, min_idx] = scores[rows, min_idx], np.inf
    return values, indices


def _approximate_distances(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each block of queries with its distances, estimated by matrix product, and their rounding error bounds."""
    centroid = points.mean(axis=1, keepdims=True)
    queries = queries - centroid
    points = points - centroid
    query_norms = np.square(queries).sum(axis=0)
    point_norms = np.square(points).sum(axis=0)
    left = np.vstack([queries, query_norms, np.ones_like(query_norms)]).T
    right = np.vstack([-2 * points, np.ones_like(point_norms), point_norms])
    error_bounds = (
        ROUNDING_TOLERANCE * (query_norms + point_norms.max()) + np.finfo(float).tiny
    )
    block_size = max(1, PAIRS_PER_BLOCK // len(point_norms))
    for start in range(0, len(query_norms), block_size):
        block = slice(start, start + block_size)
        yield block, left[block] @ right, error_bounds[block]


def may_have_neighbours_within(
    queries: np.ndarray, points: np.ndarray, sq_radii: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for queries guaranteed to have no point within their search radius."""
    may_match = np.empty(len(sq_radii), bool)
    with np.errstate(over="ignore", invalid="ignore"):
        for block, approx_distances, error_bounds in _approximate_distances(
            queries, points
        ):
            may_match[block] = ~(
                approx_distances.min(axis=1) - error_bounds > sq_radii[block]
            )
    return may_match


def _nearest_indices(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of each query's ``k`` nearest points. Requires more than ``k`` points.

    Approximate distances are much cheaper than exact ones, so exact distances are computed only for queries
    where rounding error could swap the k-th neighbour and the next nearest point.
    """
    indices = np.empty((queries.shape[1], k), int)
    with np.errstate(over="ignore", invalid="ignore"):
        for block, approx_distances, error_bounds in _approximate_distances(
            queries, points
        ):
            scores, candidates = _pop_smallest(approx_distances, k + 1)
            indices[block] = candidates[:, :k]
            ambiguous = block.start + np.flatnonzero(
                ~(scores[:, k] - scores[:, k - 1] > error_bounds)
            )
            if len(ambiguous):
                indices[ambiguous] = _pop_smallest(
                    squared_distances(queries[:, ambiguous], points), k
                )[1]
    return indices


def find_nearest(
    queries: np.ndarray, points: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and ``indices`` of each query's ``k`` nearest points. ``indices`` must be ascending."""
    distances = np.full((queries.shape[1], k), np.inf)
    neighbours = np.full((queries.shape[1], k), NO_NEIGHBOUR)
    if len(indices) > k:
        columns = np.sort(_nearest_indices(queries, points, k), axis=1)
    else:
        columns = np.tile(np.arange(len(indices)), (queries.shape[1], 1))
    num_found = columns.shape[1]
    distances[:, :num_found], order = _pop_smallest(
        squared_distances(queries, points.take(columns, axis=1)), num_found
    )
    neighbours[:, :num_found] = indices[np.take_along_axis(columns, order, axis=1)]
    return distances, neighbours


def merge_nearest(first: tuple, second: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Merge two disjoint neighbour lists, keeping the k nearest per query, where k is the width of ``first``."""
    distances = np.hstack([first[0], second[0]])
    neighbours = np.hstack([first[1], second[1]])
    order = np.lexsort((neighbours, distances))[:, : first[0].shape[1]]
    rows = np.arange(len(order))[:, None]
    return distances[rows, order], neighbours[rows, order]


class KdTree:
    """A k-d tree that splits at the median until each leaf has at most ``leaf_size`` points or only duplicates.

    Each node has a bounding box from ``low`` to ``high``. Points below its ``threshold`` on its ``axis`` go
    to child ``left`` and the rest to ``left + 1``. A leaf's ``left`` points to the leaf itself.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: dict[int, np.ndarray] = {}
        queue = deque([np.arange(points.shape[1])])
        nodes = []
        while queue:
            indices = queue.popleft()
            node_points = points.take(indices, axis=1)
            low = node_points.min(axis=1)
            high = node_points.max(axis=1)
            if len(indices) <= leaf_size or (low == high).all():
                self.leaves[len(nodes)] = indices
                nodes.append((low, high, 0, np.inf, len(nodes)))
                continue
            with np.errstate(over="ignore", invalid="ignore"):
                axis = np.where(low < high, node_points.var(axis=1), -1).argmax()
            median = np.partition(node_points[axis], len(indices) // 2)[
                len(indices) // 2
            ]
            threshold = max(median, np.nextafter(low[axis], np.inf))
            nodes.append((low, high, axis, threshold, len(nodes) + len(queue) + 1))
            queue += [
                indices[node_points[axis] < threshold],
                indices[node_points[axis] >= threshold],
            ]
        self.low, self.high, self.axis, self.threshold, self.left = map(
            np.array, zip(*nodes)
        )

    def keep_only_cells(self) -> "KdTree":
        """Drop the point indices and expand each node's bounding box to the full region defined by the splits."""
        self.leaves.clear()
        self.low[0], self.high[0] = -np.inf, np.inf
        for node, left in enumerate(self.left):
            if left != node:
                self.low[left : left + 2], self.high[left : left + 2] = (
                    self.low[node],
                    self.high[node],
                )
                self.high[left, self.axis[node]] = self.low[
                    left + 1, self.axis[node]
                ] = self.threshold[node]
        return self

    def refit_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Set the bounding boxes of the given leaves, then refit each internal node to enclose its children."""
        self.low[leaves], self.high[leaves] = low, high
        for node, left in reversed(list(enumerate(self.left))):
            if left != node:
                self.low[node] = self.low[left : left + 2].min(axis=0)
                self.high[node] = self.high[left : left + 2].max(axis=0)

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that each query falls into."""
        nodes = np.zeros(queries.shape[1], int)
        query_idx = np.arange(queries.shape[1])
        while (self.left[nodes] != nodes).any():
            nodes = self.left[nodes] + (
                queries[self.axis[nodes], query_idx] >= self.threshold[nodes]
            )
        return nodes

    def by_reach(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose search radius overlaps its bounding box.

        The caller may shrink ``sq_radii`` in place during iteration.
        """
        stack = [(0, np.arange(queries.shape[1]))]
        while stack:
            node, query_idx = stack.pop()
            query_idx = query_idx[
                self._reaches(
                    queries.take(query_idx, axis=1), [node], sq_radii[query_idx]
                )
            ]
            if len(query_idx) and self.left[node] == node:
                yield node, query_idx
            elif len(query_idx):
                stack += [
                    (self.left[node], query_idx),
                    (self.left[node] + 1, query_idx),
                ]

    def within_reach(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the leaves whose bounding boxes overlap each query's search radius, using breadth-first traversal.

        Returns the leaf count per query and a flat array of those leaves, ordered by query.
        """
        query_idx = np.arange(len(sq_radii))
        nodes = np.zeros(len(sq_radii), int)
        leaf_hits = []
        while len(query_idx):
            in_range = self._reaches(
                queries.take(query_idx, axis=1), nodes, sq_radii[query_idx]
            )
            at_leaf = self.left[nodes] == nodes
            leaf_hits.append((query_idx[in_range & at_leaf], nodes[in_range & at_leaf]))
            descend = in_range & ~at_leaf
            query_idx = query_idx[descend].repeat(2)
            nodes = (self.left[nodes[descend], None] + [0, 1]).ravel()
        query_idx, leaves = map(np.concatenate, zip(*leaf_hits))
        return np.bincount(query_idx, minlength=len(sq_radii)), leaves[
            np.argsort(query_idx, kind="stable")
        ].astype(np.int32)

    def _reaches(
        self, queries: np.ndarray, nodes: np.ndarray | list[int], sq_radii: np.ndarray
    ) -> np.ndarray:
        with np.errstate(over="ignore"):
            deltas = queries - np.minimum(
                np.maximum(queries, self.low[nodes].T), self.high[nodes].T
            )
            box_distances = np.minimum(
                np.square(deltas).sum(axis=0), np.finfo(float).max
            )
        return box_distances * (1 - ROUNDING_TOLERANCE) <= sq_radii
