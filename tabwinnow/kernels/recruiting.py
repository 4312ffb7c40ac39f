"""Per-task candidate selection for one pass of condensed nearest neighbour."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tabwinnow.kernels.buckets import majority_vote
from tabwinnow.kernels.geometry import ROUNDING_TOLERANCE
from tabwinnow.kernels.point_index import PointIndex, to_coordinate_matrix

# Differences below this can underflow when squared.
UNDERFLOW = 1e-150


def nearest_prototypes(
    points: pa.Table, indexes: Iterable[PointIndex], k: int
) -> list[np.ndarray]:
    """Return the distances, ids and labels of each point's ``k`` nearest prototypes across any number of indexes."""
    nearest = [np.empty((len(points), 0), dtype) for dtype in (float, int, float)]
    for index in indexes:
        results = (
            index.search(points["features"], pa.repeat(np.inf, len(points)), k)
            .flatten()
            .flatten()
        )
        merged = [
            np.hstack([old, new.to_numpy().reshape(len(points), -1)])
            for old, new in zip(nearest, results)
        ]
        order = np.lexsort((merged[1], merged[0]))[:, :k]
        nearest = [np.take_along_axis(field, order, axis=1) for field in merged]
    return nearest


def select_candidates(
    points: pa.Table, distances: np.ndarray, ids: np.ndarray, labels: np.ndarray
) -> pa.Table:
    """Select the nearest misclassified point assigned to each prototype, excluding duplicates of the prototype."""
    predicted = majority_vote(
        labels.ravel(), np.arange(labels.size).reshape(labels.shape)
    )
    assigned = points.append_column("owner", [ids[:, 0]]).append_column(
        "distance", [distances[:, 0]]
    )
    return nearest_per_owner(
        assigned.filter(
            (predicted != points["label"].to_numpy()) & (distances[:, 0] > 0)
        )
    )


def nearest_per_owner(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by(
        [("distance", "ascending"), ("point_id", "ascending")]
    )
    return candidates.take(
        np.unique(candidates["owner"].to_numpy(), return_index=True)[1]
    )


def nominate(
    prototypes: PointIndex, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`select_candidates` to all of a task's batches and yield the nearest candidate per prototype."""
    accumulated = []
    for points in map(pa.table, batches):
        candidates = select_candidates(
            points, *nearest_prototypes(points, [prototypes], k)
        )
        accumulated = [nearest_per_owner(pa.concat_tables([*accumulated, candidates]))]
    for table in accumulated:
        yield from table.to_batches()


def search_bounding_box(
    points: pa.Table, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corners of a box containing every point's ``k`` nearest prototypes in this and all later passes."""
    bounded = (distances.shape[1] == k) & (distances[:, -1] < np.finfo(float).max)
    radii = np.where(
        bounded,
        np.sqrt(distances[:, -1]) * (1 + ROUNDING_TOLERANCE) + UNDERFLOW,
        np.inf,
    )
    vectors = to_coordinate_matrix(points["features"])
    return np.nextafter((vectors - radii).min(axis=1), -np.inf), np.nextafter(
        (vectors + radii).max(axis=1), np.inf
    )
