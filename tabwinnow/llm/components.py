"""Connected components for in-memory adjacency matrices and distributed edge lists."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        np.minimum.at(new_labels, labels, new_labels)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    The two columns of ``edges`` are the endpoints. In each iteration, every node takes its smallest lower neighbour
    as its parent. The edge to the parent is rewired to the grandparent, and every other edge to the parents of both
    endpoints, until only stars remain. Each iteration halves path lengths, and adjacency lists are never collected.
    """
    edges, num_changed = checkpoint_with_metrics(
        _orient_edges(edges.toDF("a", "b")).distinct(), "count(*)"
    )
    while num_changed:
        parents = checkpoint(edges.groupBy("high").agg(F.min("low")))
        edges_with_parents = edges.join(
            parents.toDF("high", "above_high"), "high"
        ).join(parents.toDF("low", "above_low"), "low", "left")
        rewired_edges = edges_with_parents.selectExpr(
            "IF(low = above_high, high, above_high) AS a",
            "coalesce(above_low, low) AS b",
            "low != above_high OR above_low IS NOT NULL AS moved",
        )
        distinct_edges = (
            _orient_edges(rewired_edges)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, num_changed = checkpoint_with_metrics(distinct_edges, "count_if(moved)")
    return edges.selectExpr("high AS node", "low AS root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .withColumns({"high": F.greatest("a", "b"), "low": F.least("a", "b")})
        .drop("a", "b")
    )
