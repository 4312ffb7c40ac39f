"""Bucketed prototype selection.

Points are hashed by id into buckets of a fixed average size, each bucket is reduced independently, and the
selected points are combined (Triguero et al., "MRPR: A MapReduce solution for prototype reduction in big
data classification", 2015). This takes one shuffle and scales linearly with the number of points.
Frequent labels and duplicate vectors cannot skew the bucket sizes.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import draws, sql
from tabwinnow.kernels import buckets
from tabwinnow.kernels.geometry import NO_NEIGHBOUR
from tabwinnow.kernels.point_index import to_coordinate_matrix
from tabwinnow.operators.columns import union_all
from tabwinnow.operators.neighbours import recall_by_label
from tabwinnow.operators.points import POINT_COLUMNS

BUCKET_SIZE = 2000
BUCKETS_PER_TASK = 100

# Hill climbing defaults: fraction of points selected, swap attempts, number of neighbours and random seed.
SELECTION_FRACTION = 0.15
ITERATIONS = 5
NEIGHBOURS = 3
SEED = 172134


def bucket_count(point_count: int, bucket_size: int = BUCKET_SIZE) -> int:
    """Return the largest number of buckets that average at least ``bucket_size`` points, with a minimum of 1."""
    return max(1, point_count // bucket_size)


def _reduce_buckets(
    points: DataFrame,
    num_buckets: int,
    seed: int,
    reducer: Callable[[pa.Table], pa.Table],
    added_columns: str,
) -> DataFrame:
    """Hash the points into buckets and apply ``reducer`` to each bucket, sorted by id."""
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_buckets, max(parallelism, num_buckets // BUCKETS_PER_TASK))
    bucket_expr = (
        f"pmod({draws.keyed_hash(seed, 'bucket', 'point_id')}, {num_buckets}) AS bucket"
    )
    bucketed = points.selectExpr(*POINT_COLUMNS, bucket_expr).repartition(
        num_partitions, "bucket"
    )
    schema = f"point_id bigint, label double, features array<double>, bucket bigint, {added_columns}"

    def reduce_bucket(table: pa.Table) -> pa.Table:
        return reducer(table.sort_by("point_id"))

    return bucketed.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _make_hill_climber(share: float, k: int, seed: int) -> Callable:
    """Return a function that creates an iterator over a bucket's hill climbing states."""
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    # Parse as an exact decimal, since 0.07 * 100 is slightly more than 7 in floating point.
    exact_share = Fraction(str(share))

    def climb(bucket: pa.Table):
        rng = np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()])
        subset_size = math.ceil(exact_share * len(bucket))
        return buckets.climb(
            to_coordinate_matrix(bucket["features"]),
            bucket["label"].to_numpy(),
            subset_size,
            k,
            rng,
        )

    return climb


def hill_climb(
    points: DataFrame,
    num_buckets: int,
    share: float = SELECTION_FRACTION,
    iterations: int = ITERATIONS,
    k: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Select a fraction ``share`` of each bucket by random-mutation hill climbing (Skalak, 1994).

    Each iteration swaps a random selected point for a random unselected one, and keeps the swap only if it
    improves the bucket's leave-one-out k-NN accuracy. All points are returned with the columns ``in_start``
    (in the initial subset), ``tried`` (iterations that tried swapping it), ``selected`` (in the final subset)
    and ``predicted`` (its predicted label).
    """
    climb = _make_hill_climber(share, k, seed)

    def select_prototypes(bucket: pa.Table) -> pa.Table:
        states = climb(bucket)
        selected, predicted, _ = next(states)
        initial_selection = selected
        swap_iterations = [[] for _ in range(len(bucket))]
        for iteration in range(1, iterations + 1):
            selected, predicted, swapped = next(states)
            for point in swapped:
                swap_iterations[point].append(iteration)
        new_columns = {
            "in_start": initial_selection,
            "tried": pa.array(swap_iterations, pa.list_(pa.int32())),
            "selected": selected,
            "predicted": pa.array(predicted, from_pandas=True),
        }
        return pa.table(
            [*bucket.columns, *new_columns.values()],
            [*bucket.column_names, *new_columns],
        )

    added_schema = (
        "in_start boolean, tried array<int>, selected boolean, predicted double"
    )
    return _reduce_buckets(points, num_buckets, seed, select_prototypes, added_schema)


def hill_climb_grid(
    points: DataFrame,
    num_buckets: int,
    shares: Sequence[float],
    iteration_counts: Sequence[int],
    k: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Return the points that :func:`hill_climb` selects for each combination of ``share`` and ``iterations``.

    The whole grid takes one shuffle, and shorter runs are prefixes of longer ones.
    """
    climbers = {float(share): _make_hill_climber(share, k, seed) for share in shares}

    def select_prototypes(bucket: pa.Table) -> pa.Table:
        subsets = []
        for share, climb in climbers.items():
            for iteration, (selected, _, _) in enumerate(
                islice(climb(bucket), max(iteration_counts) + 1)
            ):
                if iteration in iteration_counts:
                    subset = bucket.filter(selected)
                    subset = subset.append_column(
                        "share", pa.repeat(share, len(subset))
                    )
                    subsets.append(
                        subset.append_column(
                            "iterations", pa.repeat(np.int32(iteration), len(subset))
                        )
                    )
        return pa.concat_tables(subsets)

    return _reduce_buckets(
        points, num_buckets, seed, select_prototypes, "share double, iterations int"
    )


def select_grid_subset(grid: DataFrame, share: float, iterations: int) -> DataFrame:
    """Return the points for one parameter combination in the output of :func:`hill_climb_grid`."""
    return grid.where(
        f"share = {sql.double(share)} AND iterations = {iterations}"
    ).selectExpr(POINT_COLUMNS)


def compare_subsets(
    grid: DataFrame, probes: DataFrame, dimensions: int, k: int = NEIGHBOURS
) -> DataFrame:
    """Return one row per :func:`hill_climb_grid` parameter combination, with its ``accuracy`` on labelled probes.

    ``worst_recall`` shows whether that accuracy comes at the expense of a rare label. The most accurate
    combination is flagged as ``chosen``, with ties broken by fewest prototypes and then fewest iterations.
    """
    recalls = [
        recall_by_label(
            probes, select_grid_subset(grid, share, iterations), k, dimensions, size
        ).selectExpr(
            f"{sql.double(share)} AS share", f"{iterations} AS iterations", "*"
        )
        for share, iterations, size in grid.groupBy("share", "iterations")
        .count()
        .collect()
    ]
    agg_exprs = [
        "max(set_size) AS prototypes",
        "sum(probes) AS probes",
        "sum(correct) AS correct",
        "sum(correct) / sum(probes) AS accuracy",
        "min(recall) AS worst_recall",
    ]
    trials = (
        union_all(recalls).groupBy("share", "iterations").agg(*map(F.expr, agg_exprs))
    )
    rank_expr = (
        "row_number() OVER (ORDER BY correct DESC, prototypes, iterations, share)"
    )
    return trials.selectExpr("*", f"{rank_expr} = 1 AS chosen")


def condense_in_buckets(
    points: DataFrame, num_buckets: int, k: int = NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Condense each bucket using a k-NN majority vote; see :mod:`tabwinnow.operators.condensing`.

    All points are returned. ``added_round`` is null for those not selected as prototypes.
    """

    def condense(bucket: pa.Table) -> pa.Table:
        added_round = buckets.condense(
            to_coordinate_matrix(bucket["features"]), bucket["label"].to_numpy(), k
        )
        return bucket.append_column(
            "added_round", pa.array(added_round, mask=added_round == NO_NEIGHBOUR)
        )

    return _reduce_buckets(points, num_buckets, seed, condense, "added_round int")
