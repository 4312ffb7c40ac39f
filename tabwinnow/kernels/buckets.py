"""Prototype selection within one bucket of points. See :mod:`tabwinnow.kernels.geometry` for the array layout."""

from collections.abc import Iterator

import numpy as np

from tabwinnow.kernels.geometry import (
    NO_NEIGHBOUR,
    merge_nearest,
    find_nearest,
    squared_distances,
)


def find_nearest_in_subset(
    queries: np.ndarray, points: np.ndarray, subset_indices: np.ndarray, k: int
) -> tuple:
    return find_nearest(queries, points.take(subset_indices, axis=1), subset_indices, k)


def majority_vote(labels: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return the most frequent label per row of neighbours, or NaN if it has none. Ties go to the smaller label."""
    votes = np.where(neighbours == NO_NEIGHBOUR, np.nan, labels[neighbours])
    vote_counts = (votes[:, :, None] == votes[:, None, :]).sum(axis=2)
    return np.fmin.reduce(
        np.where(vote_counts == vote_counts.max(axis=1, keepdims=True), votes, np.nan),
        axis=1,
    )


def climb(
    points: np.ndarray, labels: np.ndarray, size: int, k: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Run random-mutation hill climbing over subsets of ``size`` points.

    Yields the selection mask, the predicted labels and the proposed swap: once for the random initial subset,
    then after each proposal, indefinitely.
    """

    def find_nearest_excluding_self(query_idx: np.ndarray, mask: np.ndarray):
        distances, indices = find_nearest_in_subset(
            points.take(query_idx, axis=1), points, np.flatnonzero(mask), k + 1
        )
        non_self = np.argsort(indices == query_idx[:, None], axis=1, kind="stable")[
            :, :k
        ]
        return np.take_along_axis(distances, non_self, axis=1), np.take_along_axis(
            indices, non_self, axis=1
        )

    selected = rng.permutation(len(labels)) < size
    distances, neighbours = find_nearest_excluding_self(
        np.arange(len(labels)), selected
    )
    predicted = majority_vote(labels, neighbours)
    swap = []
    while True:
        yield selected, predicted, swap
        if selected.all():
            continue
        removed, added = swap = [
            rng.choice(np.flatnonzero(mask)) for mask in (selected, ~selected)
        ]
        proposal = selected.copy()
        proposal[swap] = False, True
        # A prediction can only change for points that lose or gain a neighbour.
        added_dist = squared_distances(points[:, [added]], points)[0]
        kth_dist = distances[:, -1]
        gains_neighbour = (added_dist < kth_dist) | (
            (added_dist == kth_dist) & (added < neighbours[:, -1])
        )
        affected = np.flatnonzero(gains_neighbour | (neighbours == removed).any(axis=1))
        new_distances, new_neighbours = find_nearest_excluding_self(affected, proposal)
        new_predicted = majority_vote(labels, new_neighbours)
        if (new_predicted == labels[affected]).sum() > (
            predicted[affected] == labels[affected]
        ).sum():
            selected = proposal
            distances[affected], neighbours[affected], predicted[affected] = (
                new_distances,
                new_neighbours,
                new_predicted,
            )


def condense(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Run fast condensed nearest neighbour (FCNN). Return the pass that selected each point, or ``NO_NEIGHBOUR``."""
    added_in_pass = np.full(len(labels), NO_NEIGHBOUR, np.int32)
    for label in np.unique(labels):
        class_idx = np.flatnonzero(labels == label)
        _, seed_idx = find_nearest_in_subset(
            points[:, class_idx].mean(axis=1, keepdims=True), points, class_idx, 1
        )
        added_in_pass[seed_idx] = 0
    distances, prototypes = find_nearest_in_subset(
        points, points, np.flatnonzero(added_in_pass == 0), k
    )
    while True:
        misclassified = np.flatnonzero(
            (majority_vote(labels, prototypes) != labels) & (distances[:, 0] > 0)
        )
        if not len(misclassified):
            return added_in_pass
        misclassified = misclassified[
            np.argsort(distances[misclassified, 0], kind="stable")
        ]
        added = np.sort(
            misclassified[np.unique(prototypes[misclassified, 0], return_index=True)[1]]
        )
        added_in_pass[added] = added_in_pass.max() + 1
        distances, prototypes = merge_nearest(
            (distances, prototypes), find_nearest_in_subset(points, points, added, k)
        )
