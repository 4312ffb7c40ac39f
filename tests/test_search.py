import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwinnow import Layout
from tabwinnow.functions import cells, sql
from tabwinnow.functions.cells import CELL_TYPE, UPDATE_RULES
from tabwinnow.kernels import bisection
from tabwinnow.operators import search, weighting
from tabwinnow.queries import dataset
from tests.helpers import (
    INF,
    NAN,
    assert_uniform,
    get_query_plan,
    rows_of,
    create_dataframe,
)

# (min, max, weight, res) after each step, given initial weight 0.75, value 1, threshold 0.5 and draws 0.25, 0.75, 0.5.
EXPECTED_SEQUENTIAL_STATES = [
    (0, 0.75, 0.1875, 0.1875),
    (0.1875, 0.75, 0.609375, 0.609375),
    (0.1875, 0.609375, 0.3984375, 0.3984375),
]
EXPECTED_LAGGED_STATES = [
    (0, 0.75, 0.25, 0.75),
    (0, 0.25, 0.5625, 0.25),
    (0.5625, 0.25, 0.125, 0.5625),
]


def run_search_steps(
    spark, rule: str, weight: float, draws: list[float]
) -> list[tuple]:
    cell, states = (weight, 1.0, weight, 1.0, 0.0), []
    for draw in draws:
        df = create_dataframe(spark, [(tuple(cell),)], f"cell {CELL_TYPE}")
        cell = df.selectExpr(
            cells.step_cell("cell", "0.5D", rule, sql.double(draw))
        ).first()[0]
        states.append((cell["min"], cell["max"], cell.weight, cell.res))
    return states


@pytest.mark.parametrize(
    ("rule", "states"),
    [
        ("sequential", EXPECTED_SEQUENTIAL_STATES),
        ("null_on_tie", EXPECTED_SEQUENTIAL_STATES),
        ("lagged", EXPECTED_LAGGED_STATES),
    ],
)
def test_steps_match_hand_computed_states(spark, rule, states):
    assert run_search_steps(spark, rule, 0.75, [0.25, 0.75, 0.5]) == states


@pytest.mark.parametrize(
    ("rule", "weight", "res"),
    [("sequential", 0.25, 0.25), ("null_on_tie", None, None), ("lagged", 0.25, 0.5)],
)
def test_tie_with_threshold_leaves_bounds_unchanged(spark, rule, weight, res):
    assert run_search_steps(spark, rule, 0.5, [0.25]) == [(0, 1, weight, res)]


@pytest.mark.parametrize("rule", UPDATE_RULES)
def test_single_kernel_step_matches_sql_step(spark, odd_dir, rule):
    saved_df, layout = dataset.read_saved_cells(spark, odd_dir)
    saved_df = saved_df.selectExpr(
        "row_id", f"transform(cells, cell -> {cells.sanitize_cell('cell')}) AS cells"
    )
    kernel_df = weighting.explode_cells(
        search.search_weights(saved_df, layout, 0.5, rule, steps=1), layout
    )
    sql_df = search.step_cells(
        weighting.explode_cells(saved_df, layout), layout, 0.5, rule
    )
    assert rows_of(kernel_df, "row_id", "position") == rows_of(
        sql_df, "row_id", "position"
    )


@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(UPDATE_RULES),
    st.sampled_from([0.5, 0.37, 74.5, 0.0, -0.2]),
    st.sampled_from([0, 1, 3, 27, 1000]),
    st.integers(0, 99),
)
def test_skipping_converged_cells_gives_identical_results(rule, threshold, steps, seed):
    rng = np.random.default_rng(seed)
    value = np.append(
        rng.uniform(-1, 3, 400) * max(1, threshold),
        [NAN, 0, threshold, 2 * threshold, 1e300, 1e-300] * 10,
    )
    weight, high, low = rng.random((3, len(value)))
    high[::2], low[::2] = 1, 0
    high[::37], weight[::41] = NAN, NAN
    initial_state = np.stack([weight, value, weight * value, high, low])
    rng_streams = rng.integers(0, 2**64, len(value), np.uint64)
    expected = bisection.advance(initial_state, rng_streams, threshold, rule, steps)
    np.testing.assert_array_equal(
        bisection.search(initial_state, rng_streams, threshold, rule, steps), expected
    )


def test_successive_rng_draws_are_uniform_and_independent():
    rng_stream = bisection.advance_streams(np.array([12345], np.uint64), 1)
    draws = np.array([bisection.draw(rng_stream)[0] for _ in range(20_000)])
    assert_uniform(draws)
    assert_uniform(draws[1:][draws[:-1] < 0.1])


@pytest.fixture(scope="module")
def packed(spark):
    values = [0.0, 0.25, 0.5, 0.75, 2.0, -1.0, None, NAN, INF]
    layout = Layout(tuple(f"f{position}" for position in range(len(values))))
    rows = [(row_id, values, 1) for row_id in range(300)]
    return (
        create_dataframe(
            spark, rows, "row_id bigint, features array<double>, class int"
        ),
        layout,
    )


@pytest.fixture(scope="module")
def started(packed):
    return weighting.init_cells(*packed), packed[1]


def test_initial_cell_weights_are_distinct_and_uniform(started):
    weights = np.array([row[0] for row in started[0].select("cells.weight").collect()])
    assert len(np.unique(weights)) == weights.size
    assert_uniform(weights)


@pytest.mark.parametrize("steps", [1000, None])
def test_sequential_search_converges_to_closed_form_without_shuffle(packed, steps):
    weighted_df = search.weigh(*packed, 0.5, steps=steps)
    for (weights,) in weighted_df.select("cells.weight").collect():
        assert weights == pytest.approx(
            [1, 1, 1, 2 / 3, 0.25, 1, None, None, None], abs=1e-15
        )
    plan = get_query_plan(weighted_df)
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("rule", UPDATE_RULES)
def test_resumed_search_matches_single_run_regardless_of_batching(
    started, configure, rule
):
    weighted_df, layout = started
    expected = rows_of(search.search_weights(weighted_df, layout, 0.5, rule, steps=40))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    partial_df = search.search_weights(
        weighted_df.repartition(3), layout, 0.5, rule, steps=15
    )
    assert (
        rows_of(
            search.search_weights(
                partial_df, layout, 0.5, rule, steps=25, steps_done=15
            )
        )
        == expected
    )


def test_wide_rows_are_searched_in_blocks_with_identical_results(spark, monkeypatch):
    layout = Layout(tuple(f"f{position}" for position in range(631)))
    features_expr = "transform(sequence(1, 631), place -> nullif((id + place) % 13, 0) / 10D) AS features"
    df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS row_id", features_expr, "1 AS class"
    )
    with monkeypatch.context() as patch:
        patch.setattr(search, "BLOCK_CELLS", 300 * 631, raising=False)
        single_block_result = search.weigh(df, layout, 0.5, steps=30).toArrow()
    original_search = bisection.search

    def search_with_size_limit(state, *args):
        if state.shape[1] > 100_000:
            raise MemoryError(f"{state.shape[1]} cells are searched at once")
        return original_search(state, *args)

    monkeypatch.setattr(bisection, "search", search_with_size_limit)
    assert search.weigh(df, layout, 0.5, steps=30).toArrow().equals(single_block_result)


def test_value_sum_and_weighted_sum_filters_can_give_different_thresholds(spark):
    mixed_sign_cells = [(0.25, 2.0, 0.5, 1.0, 0.0), (0.75, -1.0, -0.75, 1.0, 0.0)]
    layout = Layout(("a", "b"))
    weighted_df = create_dataframe(
        spark,
        [(7, mixed_sign_cells, 1)],
        f"row_id int, cells array<{CELL_TYPE}>, class int",
    )
    scored_df = weighting.with_row_sums(weighted_df, layout)
    assert rows_of(weighting.compute_threshold(scored_df, layout, "value_sum")) == [
        (1, 1.0, 0.5, 7)
    ]
    assert rows_of(weighting.compute_threshold(scored_df, layout, "weighted_sum")) == [
        (0, None, None, None)
    ]


def test_rejects_unknown_rule_and_unbounded_lagged_search(started):
    with pytest.raises(ValueError, match="rule"):
        search.search_weights(*started, 0.5, "newton")
    with pytest.raises(ValueError, match="no known limit"):
        search.check_search("lagged", None)
