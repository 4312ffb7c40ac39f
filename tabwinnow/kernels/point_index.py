"""Nearest-neighbour index over an Arrow table of labelled points."""

import numpy as np
import pyarrow as pa

from tabwinnow.kernels.geometry import (
    NO_NEIGHBOUR,
    KdTree,
    may_have_neighbours_within,
    merge_nearest,
    find_nearest,
)

LEAF_SIZE = 2048
NEIGHBOUR = pa.struct(
    {"squared_distance": pa.float64(), "point_id": pa.int64(), "label": pa.float64()}
)


def to_coordinate_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one column per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def to_list_array(lengths: np.ndarray, items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), items
    )


class PointIndex:
    """A k-d tree index over a non-empty table with ``point_id``, ``label`` and ``features`` columns.

    With ``slack`` above 0 the search is approximate: it prunes leaves that cannot improve the k-th neighbour distance
    by a factor of ``1 + slack``. Results then depend on the set of points, but not on ordering or on other queries.
    """

    def __init__(self, table: pa.Table, slack: float = 0.0):
        table = table.sort_by("point_id")
        self.slack = slack
        self.ids = table["point_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        points = to_coordinate_matrix(table["features"])
        self.tree = KdTree(points, LEAF_SIZE)
        self.leaf_points = {
            leaf: points.take(indices, axis=1)
            for leaf, indices in self.tree.leaves.items()
        }

    def search(self, vectors: pa.Array, sq_radii: pa.Array, k: int) -> pa.ListArray:
        """Return each vector's ``k`` nearest points within its squared search radius in ``sq_radii``."""
        queries = to_coordinate_matrix(vectors)
        max_distances = sq_radii.to_numpy()
        distances = np.full((len(max_distances), k), np.inf)
        neighbours = np.full((len(max_distances), k), NO_NEIGHBOUR)
        prune_bounds = max_distances.copy()
        query_leaves = self.tree.homes(queries)

        def get_leaf_points(leaf: int) -> tuple[np.ndarray, np.ndarray]:
            # An oversized leaf contains only duplicates of one vector, so only the first k can be selected.
            end = k if len(self.tree.leaves[leaf]) > LEAF_SIZE else None
            return self.leaf_points[leaf][:, :end], self.tree.leaves[leaf][:end]

        def update_neighbours(query_idx: np.ndarray, nearest: tuple) -> None:
            distances[query_idx], neighbours[query_idx] = nearest
            prune_bounds[query_idx] = np.minimum(
                prune_bounds[query_idx], nearest[0][:, -1] / (1 + self.slack) ** 2
            )

        for leaf in np.unique(query_leaves):
            query_idx = np.flatnonzero(query_leaves == leaf)
            update_neighbours(
                query_idx,
                find_nearest(
                    queries.take(query_idx, axis=1), *get_leaf_points(leaf), k
                ),
            )
        for leaf, query_idx in self.tree.by_reach(queries, prune_bounds):
            points, indices = get_leaf_points(leaf)
            query_idx = query_idx[query_leaves[query_idx] != leaf]
            upper_bounds = np.minimum(
                max_distances[query_idx], distances[query_idx, -1]
            )
            query_idx = query_idx[
                may_have_neighbours_within(
                    queries.take(query_idx, axis=1), points, upper_bounds
                )
            ]
            if len(query_idx):
                nearest = find_nearest(
                    queries.take(query_idx, axis=1), points, indices, k
                )
                update_neighbours(
                    query_idx,
                    merge_nearest(
                        (distances[query_idx], neighbours[query_idx]), nearest
                    ),
                )

        is_valid = (neighbours != NO_NEIGHBOUR) & (distances <= max_distances[:, None])
        fields = [
            distances[is_valid],
            self.ids[neighbours[is_valid]],
            self.labels[neighbours[is_valid]],
        ]
        return to_list_array(
            is_valid.sum(axis=1),
            pa.StructArray.from_arrays(fields, fields=list(NEIGHBOUR)),
        )


def index_and_search(
    points: pa.Table, vectors: pa.Array, sq_radii: pa.Array, k: int, slack: float
) -> pa.ListArray:
    """Build an index over ``points`` and query it with ``vectors``. Either input may be empty."""
    if not (len(points) and len(vectors)):
        return to_list_array(np.zeros(len(vectors), int), pa.array([], NEIGHBOUR))
    return PointIndex(points, slack).search(vectors, sq_radii, k)
