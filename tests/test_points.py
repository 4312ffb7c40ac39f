import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import array_to_vector

from tabwinnow import limits
from tabwinnow.kernels import point_index
from tabwinnow.operators import condensing, neighbours, points, prototypes, regions
from tabwinnow.queries.prototypes import APPROXIMATION_SLACK
from tabwinnow.sources.points import PointSource
from tests import brute_force
from tests.helpers import INF, NAN, get_query_plan, rows_of, create_dataframe

POINT_SCHEMA = "point_id bigint, label double, features array<double>"


def generate_points(
    count: int, seed: int, dimensions: int = 3, grid: int = 16
) -> list[dict]:
    """Generate points on a coarse grid to force distance ties; a third share one vector and a few are outliers."""
    rng = np.random.default_rng(seed)
    features = np.round(rng.random((count, dimensions)) * grid) / grid
    labels = np.where(rng.random(count) < 0.03, 2.0, features[:, 0] > 0.6)
    features[::3] = 0.25
    features[1::50] *= 100
    ids = np.sort(rng.choice(10 * count, count, replace=False)) - count
    rows = zip(ids.tolist(), labels.tolist(), features.tolist())
    return [
        {"point_id": point_id, "label": label, "features": vector}
        for point_id, label, vector in rows
    ]


def create_points_df(spark, rows: list[dict]):
    return create_dataframe(
        spark, [tuple(row.values()) for row in reversed(rows)], POINT_SCHEMA
    )


def collect_by_bucket(df) -> list[list[dict]]:
    rows = df.orderBy("bucket", "point_id").toArrow().to_pylist()
    return [list(bucket) for _, bucket in groupby(rows, lambda row: row["bucket"])]


def test_point_source_keeps_only_finite_vectors_of_expected_length(spark, tmp_path):
    source = PointSource(str(tmp_path / "points"), 2)
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    rows = [(point_id, 0.0, vector) for point_id, vector in enumerate(vectors)]
    create_dataframe(
        spark, [*rows, (20, NAN, [0.0, 0.0]), (21, None, [0.0, 0.0])], POINT_SCHEMA
    ).write.parquet(source.path)
    valid_df, *counts = source.read_counted(spark)
    assert rows_of(valid_df) == [rows[0]] and counts == [1, 10]
    assert [row[0] for row in rows_of(source.read_probes(spark, labelled=False))] == [
        0,
        20,
        21,
    ]


def test_ml_vectors_are_accepted(spark, tmp_path):
    source = PointSource(str(tmp_path / "points"), 2)
    points_df = create_dataframe(spark, [(1, 1.0, [1.0, 2.0])], POINT_SCHEMA)
    points_df.withColumn("features", array_to_vector("features")).write.parquet(
        source.path
    )
    assert rows_of(source.read(spark)) == [(1, 1.0, [1.0, 2.0])]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 400),
    st.integers(1, 4),
    st.sampled_from([1, 2, 8]),
    st.sampled_from([4, 10**9]),
    st.sampled_from([(0, 1), (1e9, 1), (0, 1e-160), (0, 1e140)]),
)
def test_point_index_search_is_exact_with_ties_and_extreme_coordinates(
    count, k, dimensions, grid, transform
):
    offset, scale = transform
    training = generate_points(count, count, dimensions, grid)
    probes = generate_points(40, k, dimensions, grid)
    for row in training + probes:
        row["features"] = [offset + scale * x for x in row["features"]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(point_index, "LEAF_SIZE", 8)
        index = point_index.PointIndex(pa.Table.from_pylist(training[::-1]))
        results = index.search(
            pa.array([probe["features"] for probe in probes]), pa.array([INF] * 40), k
        )
    ids = [[neighbour["point_id"] for neighbour in row] for row in results.to_pylist()]
    assert ids == [row[1] for row in brute_force.classify(probes, training, k)]


@pytest.mark.parametrize(
    ("count", "k", "grid"), [(1500, 3, 16), (1500, 1, 10**9), (2, 3, 16)]
)
def test_neighbours_match_brute_force(spark, either_plan, count, k, grid):
    training = generate_points(count, 1, grid=grid)
    probes = generate_points(300, 2, grid=grid)
    result_df = neighbours.classify(
        create_points_df(spark, probes), create_points_df(spark, training), k, 3
    )
    assert rows_of(result_df) == brute_force.classify(probes, training, k)
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "NestedLoop" not in get_query_plan(result_df)


def test_regions_too_large_for_sample_are_split_again(spark, partitioned, monkeypatch):
    monkeypatch.setattr(regions, "SAMPLE_BYTES", 100 * points.point_bytes(3))
    training = generate_points(1500, 3)
    probes = generate_points(100, 4)
    result_df = neighbours.classify(
        create_points_df(spark, probes), create_points_df(spark, training), 3, 3
    )
    assert rows_of(result_df) == brute_force.classify(probes, training, 3)


@pytest.mark.parametrize("count", [4_000, 64_000])
def test_shard_size_and_probe_fanout_stay_bounded_as_point_count_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(regions, "SAMPLE_BYTES", 100 * points.point_bytes(2))
    points_df = spark.range(count).selectExpr(
        "id AS point_id", "array(hash(id) / 4.3e9, hash(id, 1) / 4.3e9) AS features"
    )
    shards = regions.Shards(points_df, count, 200, 2)
    assert shards.regions.overfull > 10
    assert (
        shards.with_home(points_df)
        .groupBy("region", "shard")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        <= 200
    )
    probes_df = points_df.filter("point_id < 500").selectExpr(
        "*", f"{3 / math.pi / count}D AS reach"
    )
    assert 500 <= shards.with_each_in_reach(probes_df, "reach").count() < 850


@pytest.mark.parametrize("shard_size", [1500, 10**6])
def test_approximate_neighbours_are_identical_across_query_plans(
    spark, configure, monkeypatch, shard_size
):
    monkeypatch.setattr(
        neighbours, "APPROXIMATE_SHARD_BYTES", shard_size * points.point_bytes(8)
    )
    training = generate_points(12_000, 5, 8, 10**9)
    probes = generate_points(900, 6, 8, 10**9)[1::3]

    def classify(
        broadcast_bytes: int, task_bytes: int, num_partitions: int
    ) -> list[tuple]:
        configure(
            {
                limits.BROADCAST_BYTES.setting: broadcast_bytes,
                limits.TASK_BYTES.setting: task_bytes,
            }
        )
        dfs = (
            create_points_df(spark, rows).repartition(num_partitions)
            for rows in (probes, training)
        )
        return rows_of(neighbours.classify(*dfs, 3, 8, APPROXIMATION_SLACK))

    approx_rows = classify(10**9, 10**9, 1)
    exact_rows = brute_force.classify(probes, training, 3)
    assert approx_rows == classify(0, 10**9, 3) == classify(0, 50_000, 2)
    assert (
        0.9
        <= np.mean(
            [
                len(set(approx[1]) & set(exact[1])) / 3
                for approx, exact in zip(approx_rows, exact_rows)
            ]
        )
        < 1
    )


def test_approximate_neighbours_stay_within_error_bound(spark, either_plan):
    training = generate_points(9000, 5, 8, 1024)
    probes = generate_points(150, 6, 8, 1024)
    approx_rows = rows_of(
        neighbours.classify(
            create_points_df(spark, probes),
            create_points_df(spark, training),
            3,
            8,
            slack=0.5,
        )
    )
    exact_rows = brute_force.classify(probes, training, 3)
    assert all(
        len(set(approx[1])) == 3 and approx[2] <= 1.5 * exact[2]
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
    )


def test_empty_training_set_gives_no_predictions_and_zero_accuracy(spark):
    probes_df = create_points_df(spark, generate_points(10, 1))
    empty_df = create_points_df(spark, [])
    assert neighbours.classify(probes_df, empty_df, 3, 3).isEmpty()
    evaluation = condensing.evaluate_condensing(probes_df, empty_df, 3).collect()
    assert sum(row.probes for row in evaluation) == 20
    assert {(row.set_size, row.correct) for row in evaluation} == {(0, 0)}


def test_condensing_matches_hand_computed_result(spark, either_plan):
    points_1d = [
        (0.0, 0.0),
        (1.0, 0.0),
        (2.0, 0.0),
        (7.0, 0.0),
        (9.0, 1.0),
        (10.0, 1.0),
        (11.0, 1.0),
    ]
    points_df = create_dataframe(
        spark,
        [
            (point_id, label, [x])
            for point_id, (x, label) in enumerate(points_1d, start=1)
        ],
        POINT_SCHEMA,
    )
    assert rows_of(
        condensing.condense(points_df, 1).select("point_id", "added_round")
    ) == [(3, 0), (4, 1), (6, 0)]


@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("room", [10**6, 12])
def test_condensing_matches_brute_force_below_and_above_broadcast_limit(
    spark, configure, monkeypatch, room, k
):
    monkeypatch.setattr(regions, "SAMPLE_BYTES", 100 * k * points.point_bytes(3))
    configure({limits.BROADCAST_BYTES.setting: room * points.point_bytes(3)})
    configure({limits.TASK_BYTES.setting: 100 * points.point_bytes(3)})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    training = generate_points(400, 7)
    condensed_df = condensing.condense(
        create_points_df(spark, training).repartition(2), 3, k
    )
    assert dict(
        rows_of(condensed_df.select("point_id", "added_round"))
    ) == brute_force.condense(training, k)


def test_region_search_shuffles_only_prototypes(spark, partitioned, monkeypatch):
    plans = []
    original_search = condensing._search_regions

    def record_and_search(*args):
        plans.append(
            get_query_plan(result_df := original_search(*args)).split("\n\n")[0]
        )
        return result_df

    monkeypatch.setattr(condensing, "_search_regions", record_and_search)
    condensing.condense(
        create_points_df(spark, generate_points(12, 1)).repartition(2), 3
    )
    assert plans and all(
        plan.count("Exchange") == 1 and plan.index("Union") < plan.index("Exchange")
        for plan in plans
    )


@pytest.mark.parametrize("k", [1, 3])
def test_buckets_are_condensed_independently(spark, k):
    buckets = collect_by_bucket(
        prototypes.condense_in_buckets(
            create_points_df(spark, generate_points(900, 8)), 3, k
        )
    )
    assert len(buckets) == 3 and sum(map(len, buckets)) == 900
    for bucket in buckets:
        added_rounds = {
            row["point_id"]: row["added_round"]
            for row in bucket
            if row["added_round"] is not None
        }
        assert added_rounds == brute_force.condense(bucket, k)


@pytest.mark.parametrize(("count", "bucket_count"), [(600, 2), (5, 1), (1, 1)])
def test_hill_climb_is_reproducible_from_initial_selection_and_proposals(
    spark, count, bucket_count
):
    points_df = create_points_df(spark, generate_points(count, 9))
    buckets = collect_by_bucket(
        prototypes.hill_climb(points_df, bucket_count, iterations=30)
    )
    assert buckets == collect_by_bucket(
        prototypes.hill_climb(points_df.repartition(3), bucket_count, iterations=30)
    )
    for bucket in buckets:
        assert sum(row["in_start"] for row in bucket) == math.ceil(
            len(bucket) * 15 / 100
        )
        assert [
            (row["selected"], row["predicted"]) for row in bucket
        ] == brute_force.replay_hill_climbing(bucket, 30, 3)
        assert count < 100 or any(row["selected"] != row["in_start"] for row in bucket)


def test_hill_climb_grid_matches_individual_runs(spark):
    points_df = create_points_df(spark, generate_points(100, 10))
    grid_df = prototypes.hill_climb_grid(points_df, 1, [0.07, 0.5], [0, 20])
    for fraction, iterations in [(0.07, 20), (0.5, 0)]:
        expected = rows_of(
            prototypes.hill_climb(points_df, 1, fraction, iterations)
            .filter("selected")
            .select("point_id")
        )
        assert (
            rows_of(
                grid_df.filter(
                    f"share = {fraction}D AND iterations = {iterations}"
                ).select("point_id")
            )
            == expected
        )
        assert len(expected) == round(fraction * 100)
