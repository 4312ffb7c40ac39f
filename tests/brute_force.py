"""Brute-force reference implementations of the point algorithms, using a full distance matrix."""

import math
from collections import Counter

import numpy as np


def filter_valid_points(
    rows: list[dict], dimensions: int, require_label: bool = True
) -> list[dict]:
    def is_finite(value) -> bool:
        return value is not None and math.isfinite(value)

    valid_rows = (
        row
        for row in rows
        if len(row["features"] or []) == dimensions
        and all(map(is_finite, row["features"]))
    )
    return sorted(
        (row for row in valid_rows if is_finite(row["label"]) or not require_label),
        key=lambda row: row["point_id"],
    )


def squared_distances(query_points: list[dict], points: list[dict]) -> np.ndarray:
    left, right = (
        np.array([row["features"] for row in rows]).T for rows in (query_points, points)
    )
    return sum((a[:, None] - b) ** 2 for a, b in zip(left, right))


def find_nearest_neighbours(distances: np.ndarray, candidates, k: int) -> list[int]:
    candidates = np.array(sorted(candidates), int)
    return candidates[np.argsort(distances[candidates], kind="stable")[:k]].tolist()


def majority_vote(points: list[dict], neighbours: list[int]) -> float | None:
    label_counts = Counter(points[index]["label"] for index in neighbours)
    return min(
        label_counts, key=lambda label: (-label_counts[label], label), default=None
    )


def classify(query_points: list[dict], points: list[dict], k: int) -> list[tuple]:
    results = []
    for query_point, distances in zip(
        query_points, squared_distances(query_points, points)
    ):
        neighbours = find_nearest_neighbours(distances, range(len(points)), k)
        ids = [points[index]["point_id"] for index in neighbours]
        results.append(
            (
                query_point["point_id"],
                ids,
                math.sqrt(distances[neighbours[-1]]),
                majority_vote(points, neighbours),
            )
        )
    return results


def condense(points: list[dict], k: int) -> dict[int, int]:
    """Return a mapping from each prototype's ID to the pass in which it was added."""
    distances, prototype_passes = squared_distances(points, points), {}
    for label in {point["label"] for point in points}:
        class_indices = [
            index for index, point in enumerate(points) if point["label"] == label
        ]
        centroid = np.mean(
            [points[index]["features"] for index in class_indices], axis=0
        )
        prototype_passes[
            find_nearest_neighbours(
                squared_distances([{"features": centroid}], points)[0], class_indices, 1
            )[0]
        ] = 0
    while True:
        misclassified = {}
        for index, point in enumerate(points):
            neighbours = find_nearest_neighbours(distances[index], prototype_passes, k)
            if (
                majority_vote(points, neighbours) != point["label"]
                and distances[index, neighbours[0]] > 0
            ):
                misclassified.setdefault(neighbours[0], []).append(index)
        if not misclassified:
            return {
                points[index]["point_id"]: pass_number
                for index, pass_number in prototype_passes.items()
            }
        pass_number = max(prototype_passes.values()) + 1
        prototype_passes |= {
            find_nearest_neighbours(distances[prototype], indices, 1)[0]: pass_number
            for prototype, indices in misclassified.items()
        }


def replay_hill_climbing(points: list[dict], iterations: int, k: int) -> list[tuple]:
    """Replay the swaps in ``tried`` from ``in_start``, and return each point's selection flag and predicted label."""
    distances = squared_distances(points, points)

    def predict(selected: set) -> list:
        return [
            majority_vote(
                points, find_nearest_neighbours(distances[index], selected - {index}, k)
            )
            for index in range(len(points))
        ]

    def count_correct(predictions: list) -> int:
        return sum(
            point["label"] == predicted for point, predicted in zip(points, predictions)
        )

    selected = {index for index, point in enumerate(points) if point["in_start"]}
    predictions = predict(selected)
    for iteration in range(1, iterations + 1):
        swap_pair = {
            index for index, point in enumerate(points) if iteration in point["tried"]
        }
        assert (len(swap_pair), len(swap_pair & selected)) == (
            (2, 1) if len(selected) < len(points) else (0, 0)
        )
        if count_correct(
            new_predictions := predict(selected ^ swap_pair)
        ) > count_correct(predictions):
            selected, predictions = selected ^ swap_pair, new_predictions
    return [
        (index in selected, predicted) for index, predicted in enumerate(predictions)
    ]
