"""Spatial partitioning of a table of points into compact partitions that each fit in one task."""

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwinnow import limits
from tabwinnow.functions import draws, sql
from tabwinnow.kernels.geometry import KdTree
from tabwinnow.kernels.point_index import to_list_array, to_coordinate_matrix
from tabwinnow.operators.lookup import ENTRY_BYTES
from tabwinnow.operators.points import point_bytes
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

# Partition boundaries come from a sample of SAMPLES_PER_PART points per partition, collected up to SAMPLE_BYTES.
SAMPLES_PER_PART = 32
SAMPLE_BYTES = 256 * limits.MIB


def _sample(points: DataFrame, fraction: float) -> DataFrame:
    return points.filter(
        f"{draws.uniform(draws.DEFAULT_SEED, 'regions', 'point_id')} < {sql.double(fraction)}"
    )


class Regions:
    """Partitions ``num_points`` points into regions of up to about ``size``: the leaves of a sampled k-d tree.

    The sample size is capped, so on large inputs all regions exceed ``size`` by the same factor, ``overfull``.
    """

    def __init__(self, points: DataFrame, num_points: int, size: int, dimensions: int):
        self.size = size
        self.leaf_size = max(1, min(SAMPLES_PER_PART, size // 2))
        self.fraction = min(1.0, 2 * self.leaf_size / size)
        self.overfull = max(
            1.0, num_points * self.fraction / (SAMPLE_BYTES // point_bytes(dimensions))
        )
        coordinates = np.zeros((dimensions, 1))
        if num_points > size:
            sample = (
                _sample(points, self.fraction / self.overfull)
                .select("point_id", "features")
                .toArrow()
            )
            coordinates = (
                to_coordinate_matrix(sample.sort_by("point_id")["features"])
                if len(sample)
                else coordinates
            )
        self.tree = KdTree(coordinates, self.leaf_size).keep_only_cells()

    def home(self) -> Column:
        """Return the ID of the region that contains each row's ``features``."""
        tree = self.tree

        @F.arrow_udf("int")
        def find_region(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.homes(to_coordinate_matrix(vectors)), pa.int32())

        return find_region("features")

    def within(self, sq_radius_expr: str) -> Column:
        """Return the regions whose bounding boxes are within a squared distance of each row's ``features``."""
        tree = self.tree

        @F.arrow_udf("array<int>")
        def find_regions_in_radius(vectors: pa.Array, sq_radii: pa.Array) -> pa.Array:
            return to_list_array(
                *tree.within_reach(to_coordinate_matrix(vectors), sq_radii.to_numpy())
            )

        return find_regions_in_radius("features", F.expr(sq_radius_expr))


class Shards:
    """Two-level spatial partitioning that splits oversized regions into shards.

    If the regions are oversized, a task builds a k-d tree for each one from that region's sample. The trees stay in
    a DataFrame, and rows are cogrouped with them to assign a ``shard``. Otherwise each region has only shard 0.
    """

    def __init__(self, points: DataFrame, num_points: int, size: int, dimensions: int):
        self.regions = Regions(points, num_points, size, dimensions)
        self.trees = None
        leaf_size = self.regions.leaf_size

        def build_tree(sample: pa.Table) -> pa.Table:
            tree = KdTree(
                to_coordinate_matrix(sample.sort_by("point_id")["features"]), leaf_size
            ).keep_only_cells()
            return pa.table(
                {"region": sample["region"][:1], "tree": [cloudpickle.dumps(tree)]}
            )

        if self.regions.overfull > 1:
            sample = _sample(points, self.regions.fraction).withColumn(
                "region", self.regions.home()
            )
            self.trees = checkpoint(
                sample.groupBy("region").applyInArrow(
                    build_tree, "region int, tree binary"
                )
            )

    def with_home(self, rows: DataFrame) -> DataFrame:
        """Add the ``region`` and ``shard`` that contain each row's ``features``."""
        assigned = rows.withColumn("region", self.regions.home())
        return self._ask_trees(
            assigned,
            lambda tree, vectors, batch: (
                np.ones(len(batch), int),
                tree.homes(vectors),
            ),
        )

    def with_each_in_reach(self, rows: DataFrame, sq_radius_col: str) -> DataFrame:
        """Replicate each row for every ``region`` and ``shard`` within the squared distance in ``sq_radius_col``."""
        assigned = rows.withColumn(
            "region", F.explode_outer(self.regions.within(sq_radius_col))
        )
        return self._ask_trees(
            assigned,
            lambda tree, vectors, batch: tree.within_reach(
                vectors, batch[sq_radius_col].to_numpy()
            ),
        )

    def _ask_trees(
        self, rows: DataFrame, query: Callable[[KdTree, np.ndarray, pa.Table], tuple]
    ) -> DataFrame:
        if self.trees is None:
            return rows.withColumn("shard", F.lit(0))

        def find_shards(batch: pa.Table, tree: pa.Table) -> pa.Array:
            counts, shards = query(
                pickle.loads(tree["tree"][0].as_py()),
                to_coordinate_matrix(batch["features"]),
                batch,
            )
            return to_list_array(counts, np.int32(shards))

        sharded = cogroup_in_slices(
            rows,
            self.trees,
            ["region"],
            self.regions.size,
            find_shards,
            "shard array<int>",
        )
        return sharded.withColumn("shard", F.explode("shard"))


def cogroup_in_slices(
    rows: DataFrame,
    shared: DataFrame,
    keys: Sequence[str],
    slice_size: int,
    compute: Callable[[pa.Table, pa.Table], pa.Array],
    column_ddl: str,
) -> DataFrame:
    """Add the column defined by ``column_ddl``, computed by cogrouping ``rows`` with ``shared`` on ``keys``.

    Each key's rows are salted by ``point_id`` into slices of about ``slice_size``. The shared rows are replicated
    to every slice of their key, and shared rows with no matching key are dropped before the cogroup.
    """
    rows = checkpoint(rows)
    added_schema = StructType.fromDDL(column_ddl)
    slice_counts = rows.groupBy(*keys).agg(
        F.expr(f"INT(ceil(count(*) / {slice_size})) AS slices")
    )
    slices, key_count = checkpoint_with_metrics(slice_counts, "count(*)")
    if key_count * ENTRY_BYTES <= max(
        limits.BROADCAST_BYTES.of(rows.sparkSession), limits.MIB
    ):
        slices = F.broadcast(slices)
    salted = rows.join(slices, list(keys)).selectExpr(
        *rows.columns, "pmod(hash(point_id), slices) AS slice"
    )
    replicas = shared.join(slices, list(keys)).selectExpr(
        *shared.columns, "explode(sequence(0, slices - 1)) AS slice"
    )

    def add_column(batch: pa.Table, shared_batch: pa.Table) -> pa.Table:
        return batch.append_column(added_schema.names[0], compute(batch, shared_batch))

    cogrouped = salted.groupBy(*keys, "slice").cogroup(replicas.groupBy(*keys, "slice"))
    return cogrouped.applyInArrow(
        add_column, StructType([*salted.schema, *added_schema])
    ).drop("slice")
