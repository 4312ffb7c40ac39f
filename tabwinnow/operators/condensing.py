"""Fast condensed nearest neighbour (Angiulli, 2007) over a full table of points.

Each label starts with one prototype: its point nearest the label's centroid. In every pass, each point is assigned
to its nearest prototype and classified by a vote of the ``k`` nearest. For each prototype, the nearest misclassified
point assigned to it that is not its duplicate then becomes a new prototype. When a pass adds none, the prototypes
classify every point correctly, except for such duplicates.

Passes never rewrite the points. Prototypes are broadcast while they fit within the broadcast limit. After that, the
points are partitioned by region, and each region receives only the prototypes inside its search bounding box.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow import limits
from tabwinnow.functions import sql
from tabwinnow.kernels import recruiting
from tabwinnow.kernels.point_index import PointIndex, to_coordinate_matrix
from tabwinnow.operators.columns import union_all
from tabwinnow.operators.lookup import ENTRY_BYTES, Lookup, apply_lookups
from tabwinnow.operators.neighbours import recall_by_label
from tabwinnow.operators.points import POINT_COLUMNS, point_bytes
from tabwinnow.operators.regions import Regions
from tabwinnow.session import overriding
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

NOMINEE_SCHEMA = "point_id bigint, label double, features array<double>, owner bigint, distance double"

# A checkpoint preserves its output partitioning only when adaptive query execution is disabled.
KEEP_PARTITIONING = {"spark.sql.adaptive.enabled": "false"}


def condense(points: DataFrame, dimensions: int, k: int = 1) -> DataFrame:
    """Return the prototypes with ``added_round``: 0 for initial prototypes, otherwise the 1-based pass number."""
    if k < 1:
        raise ValueError("at least one neighbour has to vote")
    spark = points.sparkSession
    max_broadcast_rows = limits.BROADCAST_BYTES.of(spark) // point_bytes(dimensions)
    points, num_points = checkpoint_with_metrics(
        points.selectExpr(POINT_COLUMNS), "count(*)"
    )
    seeds, num_labels = _nearest_to_centroids(points, dimensions)
    if num_labels > max_broadcast_rows:
        return _run_regional_passes(
            points,
            num_points,
            checkpoint(seeds.selectExpr("*", "0 AS added_round")),
            1,
            dimensions,
            k,
        )
    passes = _run_broadcast_passes(points, seeds.toArrow(), max_broadcast_rows, k)
    added_rounds = np.repeat(
        np.arange(len(passes), dtype=np.int32), [len(added) for added in passes]
    )
    prototypes = spark.createDataFrame(
        _concat_passes(passes).append_column("added_round", [added_rounds])
    ).coalesce(1)
    return (
        _run_regional_passes(points, num_points, prototypes, len(passes), dimensions, k)
        if len(passes[-1])
        else prototypes
    )


def _concat_passes(passes: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(
        [added.select(POINT_COLUMNS) for added in passes], promote_options="permissive"
    )


def _run_broadcast_passes(
    points: DataFrame, start: pa.Table, max_broadcast_rows: int, k: int
) -> list[pa.Table]:
    """Return the prototypes added per pass, stopping when a pass adds none or the total exceeds the broadcast limit."""
    num_tasks = points.rdd.getNumPartitions()
    passes = [start]
    while (
        len(passes[-1])
        and len(prototypes := _concat_passes(passes)) <= max_broadcast_rows
    ):
        candidates = points.mapInArrow(
            partial(recruiting.nominate, PointIndex(prototypes), k), NOMINEE_SCHEMA
        )
        # Each task emits up to one candidate per prototype. If there are few, reduce on the driver to avoid a shuffle.
        candidates = (
            candidates
            if num_tasks * len(prototypes) <= max_broadcast_rows
            else _nearest_per_owner(candidates)
        )
        passes.append(recruiting.nearest_per_owner(candidates.toArrow()))
    return passes


def _run_regional_passes(
    points: DataFrame,
    num_points: int,
    prototypes: DataFrame,
    next_pass: int,
    dimensions: int,
    k: int,
) -> DataFrame:
    """Run the remaining passes by region. The only state between passes is the prototypes and one box per region."""
    spark = points.sparkSession
    region_size = max(1, limits.TASK_BYTES.of(spark) // point_bytes(dimensions))
    regions = Regions(points, num_points, region_size, dimensions)
    num_slices = math.ceil(regions.overfull)
    num_tasks = max(
        min(spark.sparkContext.defaultParallelism, len(regions.tree.left)),
        points.rdd.getNumPartitions(),
    )
    assigned_points = points.withColumn("region", regions.home()).selectExpr(
        "*", f"pmod(hash(point_id), {num_slices}) AS slice"
    )
    with overriding(spark, KEEP_PARTITIONING):
        partitioned_points = checkpoint(
            assigned_points.selectExpr("*", "false AS is_prototype").repartition(
                num_tasks, "region", "slice"
            )
        )

    # From here on, each region's box is its search bounding box, which is initially unbounded.
    regions.tree.low[:], regions.tree.high[:] = -np.inf, np.inf
    low = sql.array(f"min(low[{axis}])" for axis in range(dimensions))
    high = sql.array(f"max(high[{axis}])" for axis in range(dimensions))
    while True:
        replicas = prototypes.select(
            *POINT_COLUMNS, F.explode_outer(regions.within("0D")).alias("region")
        )
        replicas = replicas.selectExpr(
            "*",
            f"explode(sequence(0, {num_slices - 1})) AS slice",
            "true AS is_prototype",
        )
        results = checkpoint(
            _search_regions(
                partitioned_points, replicas.filter("region IS NOT NULL"), num_tasks, k
            )
        )

        candidates = _nearest_per_owner(results.filter("owner IS NOT NULL"))
        updated_prototypes = prototypes.union(
            candidates.selectExpr(*POINT_COLUMNS, f"{next_pass} AS added_round")
        ).coalesce(num_tasks)
        prototypes, last_pass = checkpoint_with_metrics(
            updated_prototypes, "max(added_round)"
        )
        if last_pass < next_pass:
            return prototypes
        boxes = (
            results.filter("owner IS NULL")
            .groupBy("region")
            .agg(F.expr(low), F.expr(high))
            .toArrow()
        )
        regions.tree.refit_boxes(
            boxes[0].to_numpy(),
            to_coordinate_matrix(boxes[1]).T,
            to_coordinate_matrix(boxes[2]).T,
        )
        next_pass += 1


def _search_regions(
    stored: DataFrame, sent: DataFrame, tasks: int, k: int
) -> DataFrame:
    """Return each region slice's candidates, plus one row with the ``low`` and ``high`` corners of its search box.

    The points (``stored``) are not shuffled. The prototypes (``sent``) are streamed after them in batches, so their
    number is not limited by memory.
    """

    def search_slice(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["is_prototype"].true_count:
                break
        points = (
            pa.Table.from_batches(buffered)
            .filter(~pc.field("is_prototype"))
            .select(POINT_COLUMNS)
        )
        prototype_batches = (
            batch.filter(batch["is_prototype"])
            for batch in chain(buffered[-1:], batches)
        )
        if len(points):
            nearest = recruiting.nearest_prototypes(
                points, (PointIndex(pa.table(chunk)) for chunk in prototype_batches), k
            )
            low, high = recruiting.search_bounding_box(points, nearest[0], k)
            box = pa.table({"region": [key[0]], "low": [low], "high": [high]})
            result = pa.concat_tables(
                [recruiting.select_candidates(points, *nearest), box],
                promote_options="permissive",
            )
            yield from result.to_batches()

    combined_df = stored.unionByName(sent.repartition(tasks, "region", "slice"))
    # Unlike a plain sort, a window also requires the partitioning, so the order holds even if Spark has to shuffle.
    row_number_expr = (
        "row_number() OVER (PARTITION BY region, slice ORDER BY is_prototype) AS turn"
    )
    sorted_groups = combined_df.selectExpr("*", row_number_expr).groupBy(
        "region", "slice"
    )
    return sorted_groups.applyInArrow(
        search_slice,
        f"{NOMINEE_SCHEMA}, region int, low array<double>, high array<double>",
    )


def _nearest_per_owner(candidates: DataFrame) -> DataFrame:
    nearest = candidates.groupBy("owner").agg(
        F.expr("min(struct(distance, point_id, label, features)) AS chosen")
    )
    return nearest.select("owner", "chosen.*")


def _nearest_to_centroids(points: DataFrame, dimensions: int) -> tuple[DataFrame, int]:
    """Return each label's point nearest its centroid, and the number of labels."""
    centroid_expr = sql.array(f"avg(features[{axis}])" for axis in range(dimensions))
    centroids, num_labels = checkpoint_with_metrics(
        points.groupBy("label").agg(F.expr(f"{centroid_expr} AS mean")), "count(*)"
    )
    size_bytes = num_labels * (point_bytes(dimensions) + ENTRY_BYTES)
    with_centroids = apply_lookups(
        points, [Lookup("label", "mean", centroids, size_bytes)], "point_id"
    )
    squared_distance = "aggregate(zip_with(features, mean, (x, m) -> (x - m) * (x - m)), 0D, (a, b) -> a + b)"
    candidates = with_centroids.selectExpr(
        "*", "label AS owner", f"{squared_distance} AS distance"
    )
    return _nearest_per_owner(candidates).select(POINT_COLUMNS), num_labels


def evaluate_condensing(
    probes: DataFrame, points: DataFrame, dimensions: int
) -> DataFrame:
    """Compute held-out recall per label for the ``full`` and ``condensed`` point sets."""
    point_sets = {"full": points, "condensed": condense(points, dimensions)}
    return union_all(
        [
            recall_by_label(probes, point_set, 1, dimensions).selectExpr(
                f"'{name}' AS point_set", "*"
            )
            for name, point_set in point_sets.items()
        ]
    )
