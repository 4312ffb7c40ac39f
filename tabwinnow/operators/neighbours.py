"""k-nearest-neighbour join and majority-vote classification.

Distances are Euclidean, with ties broken by the smaller ``point_id``. If the points fit the broadcast limit,
they are broadcast and the probes (query points) are not shuffled. Otherwise the points are spatially
partitioned, and each probe is routed only to the regions that could contain one of its neighbours.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwinnow import limits
from tabwinnow.functions import numbers, sql
from tabwinnow.kernels.point_index import PointIndex, index_and_search
from tabwinnow.operators.points import POINT_COLUMNS, point_bytes
from tabwinnow.operators.regions import Shards, cogroup_in_slices
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

NEIGHBOURS_TYPE = (
    "array<struct<squared_distance: double, point_id: bigint, label: double>>"
)

# Searching for a probe costs far more than indexing a point, so a task gets fewer probes than points.
POINTS_PER_PROBE = 8

# Approximate search results depend on the sharding, so the shard size is fixed rather than configurable.
APPROXIMATE_SHARD_BYTES = 32 * limits.MIB


def nearest_neighbours(
    probes: DataFrame,
    points: DataFrame,
    k: int,
    dimensions: int,
    slack: float = 0.0,
    point_count: int | None = None,
) -> DataFrame:
    """Add a ``neighbours`` array with each probe's ``k`` nearest points, sorted by ascending distance.

    A positive ``slack`` trades accuracy for speed: the k-th neighbour may be up to ``1 + slack`` times as far
    as the true one. The result still depends only on the input rows. Pass ``point_count`` to skip a count job.
    """
    if k < 1 or slack < 0:
        raise ValueError("k must be at least 1 and the slack at least 0")
    spark = points.sparkSession
    count = points.count() if point_count is None else point_count
    points = points.selectExpr(POINT_COLUMNS)
    if not count:
        return probes.selectExpr(
            "*", f"CAST(array() AS {NEIGHBOURS_TYPE}) AS neighbours"
        )
    points_per_task = max(1, limits.TASK_BYTES.of(spark) // point_bytes(dimensions))
    shard_size = (
        max(1, APPROXIMATE_SHARD_BYTES // point_bytes(dimensions))
        if slack
        else points_per_task
    )
    if count * point_bytes(dimensions) <= limits.BROADCAST_BYTES.of(spark) and (
        count <= shard_size or not slack
    ):
        return probes.withColumn(
            "neighbours", _broadcast_neighbours(PointIndex(points.toArrow(), slack), k)
        )
    if count > shard_size:
        # Duplicate vectors cannot be split across shards, but only the first k can be returned as neighbours.
        points, count = checkpoint_with_metrics(
            limit_duplicate_vectors(points, k), "count(*)"
        )
    shards = Shards(points, count, shard_size, dimensions)
    return _search_shards(
        probes, points, shards, k, slack, max(1, points_per_task // POINTS_PER_PROBE)
    )


def _broadcast_neighbours(index: PointIndex, k: int) -> Column:
    """Return a column with the neighbours of each row's ``features``. ``index`` must fit the broadcast limit."""

    @F.arrow_udf(NEIGHBOURS_TYPE)
    def search_points(vectors: pa.Array) -> pa.Array:
        return index.search(vectors, pa.repeat(float("inf"), len(vectors)), k)

    return search_points("features")


def _search_shards(
    probes: DataFrame,
    points: DataFrame,
    shards: Shards,
    k: int,
    slack: float,
    probes_per_task: int,
) -> DataFrame:
    """Search the sharded points in two passes.

    The first pass searches each probe's home shard to bound its search radius. The second searches all other
    shards within that radius. Passthrough columns are left out of the second pass.
    """
    sharded_points = shards.with_home(points)

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Array:
        return index_and_search(shard, queries["features"], queries["reach"], k, slack)

    def run_pass(queries: DataFrame) -> DataFrame:
        field = f"neighbours {NEIGHBOURS_TYPE}"
        return cogroup_in_slices(
            queries,
            sharded_points,
            ["region", "shard"],
            probes_per_task,
            search_shard,
            field,
        )

    passthrough = F.struct(
        *(sql.quote(name) for name in probes.columns if name != "features")
    ).alias("others")
    home_queries = probes.select(
        "point_id", "features", passthrough, F.expr(f"{numbers.INFINITY} AS reach")
    )
    first_pass = checkpoint(run_pass(shards.with_home(home_queries)))

    bound = f"least(reach, get(neighbours, {k - 1}).squared_distance)"
    cutoff = f"{bound} / {sql.double((1 + slack) ** 2)} AS worthwhile"
    bounded = first_pass.selectExpr(
        "point_id",
        "features",
        "array(region, shard) AS home",
        f"{bound} AS reach",
        cutoff,
    )
    routed = shards.with_each_in_reach(bounded, "worthwhile").filter(
        "array(region, shard) != home"
    )
    matches = (
        run_pass(routed.drop("home", "worthwhile"))
        .filter("size(neighbours) > 0")
        .select("point_id", "neighbours")
    )

    grouped = first_pass.unionByName(matches, allowMissingColumns=True).groupBy(
        "point_id"
    )
    merged = grouped.agg(
        F.expr("any_value(features, true) AS features"),
        F.expr("any_value(others, true) AS others"),
        F.expr(
            f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k}) AS neighbours"
        ),
    )
    return merged.select("features", "others.*", "neighbours").select(
        *map(sql.quote, probes.columns), "neighbours"
    )


def limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` points with the smallest ids per vector. Spark also applies this limit before the shuffle."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY features ORDER BY point_id) AS copy"
    )
    return points.selectExpr("*", row_number_expr).filter(f"copy <= {k}").drop("copy")


def majority_label(neighbours: str) -> str:
    """Return SQL for the most frequent label in a neighbours array, or null if empty. Ties go to the smaller label."""
    votes = f"size(filter({neighbours}, other -> other.label = voter.label))"
    return f"array_min(transform({neighbours}, voter -> {sql.struct(lack=f'-{votes}', label='voter.label')})).label"


def classify(
    probes: DataFrame, points: DataFrame, k: int, dimensions: int, slack: float = 0.0
) -> DataFrame:
    """Predict each probe's label from its ``k`` nearest points. Return no rows if ``points`` is empty."""
    count = points.count()
    knn_df = nearest_neighbours(
        probes if count else probes.limit(0),
        points,
        k,
        dimensions,
        slack,
        point_count=count,
    )
    return knn_df.selectExpr(
        "point_id",
        "neighbours.point_id AS neighbour_ids",
        "sqrt(array_max(neighbours.squared_distance)) AS farthest_distance",
        f"{majority_label('neighbours')} AS predicted",
    )


def recall_by_label(
    probes: DataFrame,
    points: DataFrame,
    k: int,
    dimensions: int,
    point_count: int | None = None,
) -> DataFrame:
    """Classify the probes and return the ``probes`` count, ``correct`` count and ``recall`` per ``label``."""
    count = points.count() if point_count is None else point_count
    knn_df = nearest_neighbours(probes, points, k, dimensions, point_count=count)
    label_counts = knn_df.groupBy("label").agg(
        F.expr("count(*) AS probes"),
        F.expr(f"count_if({majority_label('neighbours')} = label) AS correct"),
    )
    return label_counts.selectExpr(
        "label",
        f"{count}L AS set_size",
        "probes",
        "correct",
        "correct / probes AS recall",
    )
