import math

import numpy as np
import pandas as pd
import pytest

from tabwinnow import Layout
from tabwinnow.operators import columns, ranking, redundancy, scaling, weighting
from tests.helpers import rows_of, create_dataframe


@pytest.fixture(scope="module")
def scaled(tiny):
    layout = Layout.of(tiny)
    return (
        columns.pack_features(
            *scaling.normalize(tiny, layout, scaling.Fit.of(tiny, layout))
        ),
        layout,
    )


def test_ranking_matches_hand_computed_values(scaled):
    ranked_df = ranking.rank_features(*scaled, top=2).selectExpr(
        "rank", "feature", "selected", "cut", "exp(log_product)"
    )
    expected = [("a", True, 125 / 216), ("cat", True, 25 / 36), ("b", False, 5 / 6)]
    assert rows_of(ranked_df) == [
        (rank, name, selected, pytest.approx(5 / 6), pytest.approx(product))
        for rank, (name, selected, product) in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    "rank",
    [
        ranking.rank_features,
        ranking.rank_by_class_gap,
        ranking.rank_under_cuts,
        ranking.rank_over_samples,
        ranking.estimate_ranking,
        lambda df, layout: weighting.converged_weights(
            weighting.with_derived_threshold(df, layout), layout
        ),
    ],
)
@pytest.mark.parametrize(
    "rows", ["row_id != 2", "false"], ids=["only_a_zero_positive", "empty"]
)
def test_result_is_empty_when_threshold_is_undefined(scaled, rank, rows):
    packed_df, layout = scaled
    assert rank(packed_df.where(rows), layout).isEmpty()


def test_ranking_is_correct_when_products_underflow(spark):
    weight_exprs = {
        "unweighted": "DOUBLE(NULL)",
        "halves": "0.5D",
        "quarters": "0.25D",
        "ones": "IF(id = 0, 0.5D, IF(id = 1, -1D, 1D))",
        "zeroed": "IF(id = 0, 0D, 1D)",
        "also_zeroed": "IF(id = 0, 0D, 0.1D)",
    }
    cell_exprs = (
        f"struct({weight} AS weight) AS {name}" for name, weight in weight_exprs.items()
    )
    df = spark.range(2000).selectExpr("id AS row_id", *cell_exprs, "0 AS class")
    ranked_df = ranking.rank_by_weight_product(df, Layout.of(df)).select(
        "rank", "feature", "product", "log_product"
    )
    assert [row[1:] for row in rows_of(ranked_df)] == [
        ("zeroed", 0.0, 0.0),
        ("also_zeroed", 0.0, pytest.approx(1999 * math.log(0.1))),
        ("quarters", 0.0, pytest.approx(2000 * math.log(0.25))),
        ("halves", 0.0, pytest.approx(2000 * math.log(0.5))),
        ("ones", pytest.approx(0.5), pytest.approx(math.log(0.5))),
        ("unweighted", None, 0.0),
    ]


def create_packed_table(spark, values: np.ndarray, positives: int):
    rows = [
        (row_id, features, int(row_id < positives))
        for row_id, features in enumerate(values.tolist())
    ]
    layout = Layout(tuple(f"f{position}" for position in range(values.shape[1])))
    return (
        create_dataframe(
            spark, rows, "row_id bigint, features array<double>, class int"
        ).repartition(3),
        layout,
    )


@pytest.mark.parametrize("error", [0.02, 0.0])
def test_estimate_includes_all_rows_when_values_cluster_near_threshold(spark, error):
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [rng.random(50_000), 0.51 + rng.normal(0, 1e-4, 50_000), np.zeros((50_000, 2))]
    )
    values[0], values[-1, 2] = 0.51, 1e9
    packed_df, layout = create_packed_table(spark, values, positives=1)
    log_weights = np.log(0.51 / np.maximum(values, 0.51))
    estimates = [
        row.log_product
        for row in sorted(ranking.estimate_ranking(packed_df, layout, error).collect())
    ]
    assert estimates[1:] == pytest.approx(log_weights.sum(axis=0)[1:].tolist())
    assert estimates[0] == pytest.approx(
        log_weights[:, 0].sum(), rel=1e-3 if error else 1e-9
    )


@pytest.mark.parametrize("gaps", [0.02, 0.6])
def test_redundant_features_match_pairwise_correlation(spark, gaps):
    rng = np.random.default_rng(1)
    values = rng.random((60, 9))
    values[:, 1], values[:, 2], values[:, 3], values[:, 4] = (
        values[:, 0],
        1 - values[:, 0],
        0.1,
        0.3,
    )
    values[1:][rng.random((59, 9)) < gaps] = np.nan
    values[1, 4:6] = 0.9, np.inf
    packed_df, layout = create_packed_table(spark, values, positives=1)
    actual = rows_of(redundancy.find_redundant_features(packed_df, layout), "rank")
    assert sorted(row[:2] for row in actual) == rows_of(
        ranking.rank_features(packed_df, layout).select("feature", "rank")
    )

    pdf = pd.DataFrame(values, columns=layout.features).where(np.isfinite(values))
    for feature, rank, _, *best_match in actual:
        pairs = (pdf[[feature, row[0]]].dropna() for row in actual[: rank - 1])
        candidates = [
            (pair.columns[1], pair.corr().iloc[0, 1], len(pair))
            for pair in pairs
            if pair.nunique().min() > 1
        ]
        assert best_match == pytest.approx(
            max(candidates, key=lambda x: round(abs(x[1]), 6), default=[None] * 3)
        )


def test_empty_input_ranks_in_column_order_with_no_redundant_features(scaled):
    packed_df, layout = scaled
    actual = rows_of(
        redundancy.find_redundant_features(packed_df.limit(0), layout, top=2), "rank"
    )
    assert actual == [
        (name, rank, rank <= 2, None, None, None)
        for rank, name in enumerate(layout.features, start=1)
    ]
