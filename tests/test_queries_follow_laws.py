"""Tests for randomized, approximate and iterative queries, which have no reference SQL.

Results are checked against brute-force implementations and expected distributions.
"""

import math
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabwinnow.queries import (
    dataset,
    dataset_sql,
    models,
    normalizing,
    normalizing_sql,
    prototypes,
    ranking,
    sampling,
    sampling_sql,
    streams,
    weighting,
)
from tests import brute_force
from tests.helpers import (
    assert_count_near_expected,
    assert_same_rows,
    assert_uniform,
    read_feature_matrix,
    rows_of,
    run_sql,
)


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


class Scaled:
    """A scaled table as NumPy arrays, with its threshold and converged log weights."""

    def __init__(self, other_columns: dict, names: list[str], values: np.ndarray):
        self.others = other_columns
        self.names = names
        self.values = values
        self.positive = other_columns["class"] == 1
        self.negative = other_columns["class"] == 0
        self.fraction = min(1, self.positive.sum() / self.negative.sum())
        self.cut = np.nanmax(values[self.positive].sum(axis=1)) / len(names)
        self.logs = np.log(self.cut / np.where(values > self.cut, values, self.cut))

    @classmethod
    def read(cls, folder: str, table_name: str = "scaled_pairs") -> "Scaled":
        return cls(*read_feature_matrix(dataset.table_path(folder, table_name)))

    def in_column_order(self, result_df) -> pd.DataFrame:
        return (
            to_sorted_pandas(result_df, "feature").set_index("feature").loc[self.names]
        )

    def assert_balanced_sum(self, actual, terms: np.ndarray) -> None:
        """Assert that ``actual`` is near the expected per-feature sum over all positives and sampled negatives."""
        expected = terms[self.positive].sum(axis=0) + self.fraction * terms[
            self.negative
        ].sum(axis=0)
        variance = (
            self.fraction
            * (1 - self.fraction)
            * (terms[self.negative] ** 2).sum(axis=0)
        )
        assert (abs(actual - expected) <= 6 * np.sqrt(variance) + 3).all()


def assert_ranked(scores: pd.DataFrame, decimals: int | None = 6) -> None:
    """Assert that features are ranked by ascending log product. ``scores`` must be in feature column order."""
    log_products = (
        scores.log_product if decimals is None else scores.log_product.round(decimals)
    )
    assert scores["rank"].tolist() == log_products.rank(method="first").tolist()
    assert "selected" not in scores or (scores.selected == (scores["rank"] <= 90)).all()


def simulate_search(
    values: np.ndarray, threshold: float, rule: str, snapshot_steps: list[int]
):
    """Simulate the search with NumPy's RNG, yielding the weights and bounds at each snapshot step."""
    rng = np.random.default_rng(0)
    low = np.zeros(values.shape)
    high = np.ones(values.shape)
    weight = rng.random(values.shape)
    weighted_values = weight * values
    for step in range(1, max(snapshot_steps) + 1):
        prev_bounds, prev_weight = (low, high), weight
        low = np.where(weighted_values < threshold, weight, low)
        high = np.where(weighted_values > threshold, weight, high)
        draw_low, draw_high = prev_bounds if rule == "lagged" else (low, high)
        weight = draw_low + (draw_high - draw_low) * rng.random(values.shape)
        if rule == "null_on_tie":
            weight[(weighted_values == threshold) | np.isnan(weighted_values)] = np.nan
        weighted_values = (prev_weight if rule == "lagged" else weight) * values
        if step in snapshot_steps:
            yield weight, low, high


def test_lagged_job_matches_simulation(spark, folder):
    reference = Scaled.read(folder)
    result = reference.in_column_order(ranking.weighting_job(spark, folder))
    assert result.cut.to_numpy() == pytest.approx(reference.cut)
    assert (result.positives == reference.positive.sum()).all()
    assert_count_near_expected(result.negatives.iloc[0], reference.positive.sum())
    [(weight, _, _)] = simulate_search(reference.values, reference.cut, "lagged", [200])
    unconverged = (reference.values > reference.cut) & (
        abs(weight - np.exp(reference.logs)) > 1e-6
    )
    inclusion_prob = np.where(
        reference.positive, 1, reference.negative * reference.fraction
    )[:, None]
    for actual, terms in (
        (result.missed, unconverged),
        (result.log_product, np.log(weight)),
    ):
        expected = (inclusion_prob * terms).sum(axis=0)
        stddev = np.sqrt(2 * (inclusion_prob * terms**2).sum(axis=0))
        assert (abs(actual - expected) <= 6 * stddev + 10).all()
        assert actual.sum() == pytest.approx(expected.sum(), rel=0.3)
    assert_ranked(result, decimals=None)


def assert_converged_ranking(reference: Scaled, result: pd.DataFrame) -> None:
    assert result.cut.to_numpy() == pytest.approx(reference.cut)
    assert result.positive_log_product.to_numpy() == pytest.approx(
        reference.logs[reference.positive].sum(axis=0), abs=1e-9
    )
    reference.assert_balanced_sum(result.log_product, reference.logs)
    assert_ranked(result)


def test_sequential_job_converges_on_wide_table(spark, folder):
    reference = Scaled.read(folder, "wide_pairs")
    assert_converged_ranking(
        reference,
        reference.in_column_order(ranking.weighting_sequential_job(spark, folder)),
    )


def test_raw_input_ranking_matches_scaled_reference(spark, sf_dir):
    scaled = run_sql(normalizing_sql.RESCALE, sf_dir).to_pandas()
    reference = Scaled(
        {"class": scaled["class"].to_numpy()},
        list(dataset.PAIR_FEATURES),
        np.stack(scaled.features),
    )
    assert_converged_ranking(
        reference, reference.in_column_order(ranking.raw_to_ranking_job(spark, sf_dir))
    )


def test_ranking_stability_uses_balanced_sample_per_run(spark, folder):
    reference = Scaled.read(folder)
    result = to_sorted_pandas(ranking.ranking_stability(spark, folder), "run")
    assert (
        result.run.unique().tolist() == list(range(1, 21))
        and result.negatives.nunique() > 5
    )
    for _, run in result.groupby("run"):
        run = run.set_index("feature").loc[reference.names]
        assert_count_near_expected(run.negatives.iloc[0], reference.positive.sum())
        reference.assert_balanced_sum(run.log_product, reference.logs)
        assert_ranked(run)
    assert (
        result.times_selected
        == (result["rank"] <= 90).groupby(result.feature).transform("sum")
    ).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_ranking_is_within_error_bound(spark, data_dir, scale):
    reference = Scaled.read(str(data_dir / scale))
    result = reference.in_column_order(
        ranking.approx_feature_ranking(spark, str(data_dir / scale))
    )
    log_weights = reference.logs[reference.positive | reference.negative]
    assert (
        abs(result.log_product - log_weights.sum(axis=0))
        <= 0.02 * len(log_weights) * abs(log_weights).max(axis=0)
    ).all()
    assert_ranked(result)


def test_feature_redundancy_finds_most_correlated_higher_ranked_feature(spark, folder):
    _, names, values = read_feature_matrix(dataset.table_path(folder, "wide_pairs"))
    result = to_sorted_pandas(ranking.feature_redundancy(spark, folder), "rank")
    by_rank = pd.DataFrame(values, columns=names)[result.feature]
    correlations = np.where(np.tri(len(names), k=-1), by_rank.corr(), np.nan)
    best_match = np.nan_to_num(abs(correlations).round(6), nan=-1).argmax(axis=1)
    expected = correlations[range(len(names)), best_match]
    has_match = ~np.isnan(expected)
    np.testing.assert_allclose(result.correlation, expected, atol=1e-9)
    assert (
        result.closest[has_match].tolist()
        == result.feature[best_match[has_match]].tolist()
        and has_match.sum() > 600
    )
    not_null = by_rank.notna().to_numpy()
    assert (
        result.shared_rows[has_match].tolist()
        == (not_null & not_null[:, best_match]).sum(axis=0)[has_match].tolist()
    )


def assert_quantiles(row, values: np.ndarray) -> None:
    values = np.sort(values)
    for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
        ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-12, atol=0)) + 1
        assert abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_feature_profile(spark, folder):
    raw = pq.read_table(dataset.table_path(folder, "residue_pairs")).to_pandas()
    profile = normalizing.approx_feature_profile(spark, folder).collect()
    assert sorted(row.feature for row in profile) == sorted(dataset.PAIR_FEATURES)
    for row in profile:
        values = raw[row.feature].dropna()
        if row.feature in dataset.PAIR_TEXTS:
            assert row.p01 is row.p50 is row.p99 is None
        else:
            values = values[np.isfinite(values)]
            assert_quantiles(row, values.to_numpy())
        assert row.filled == len(values)
        assert abs(row.distinct_values - values.nunique()) <= 0.1 * values.nunique() + 2


def test_row_score_quantiles(spark, folder):
    reference = Scaled.read(folder)
    result = weighting.approx_row_score_quantiles(spark, folder).collect()
    assert len(result) == 2
    for row in result:
        scores = reference.values[reference.others["class"] == row["class"]].mean(
            axis=1
        )
        scores = scores[~np.isnan(scores)]
        assert (row.row_count, row.max_score) == (
            len(scores),
            pytest.approx(scores.max()),
        )
        assert_quantiles(row, scores)


def test_bernoulli_sample_returns_ten_percent_of_rows_unchanged(spark, folder):
    rows = run_sql(
        "SELECT row_id, pair_id, protein_id, class FROM residue_pairs", folder
    )
    sampled = rows_of(sampling.bernoulli_sample(spark, folder))
    assert len(set(sampled)) == len(sampled) and set(sampled) <= {
        tuple(row.values()) for row in rows.to_pylist()
    }
    assert_count_near_expected(len(sampled), len(rows) / 10)


@pytest.mark.parametrize(
    "query", [sampling.balance_classes, sampling.balance_classes_exact]
)
def test_balancing_keeps_all_positives(spark, folder, query):
    reference = Scaled.read(folder)
    balanced = to_sorted_pandas(query(spark, folder), "row_id")
    row_ids = reference.others["row_id"]
    negative_ids = balanced.row_id[balanced["class"] != 1]
    assert balanced.row_id[balanced["class"] == 1].tolist() == sorted(
        row_ids[reference.positive]
    )
    assert (
        negative_ids.is_unique and negative_ids.isin(row_ids[reference.negative]).all()
    )
    assert_count_near_expected(len(negative_ids), reference.positive.sum())
    assert (
        query is sampling.balance_classes
        or len(negative_ids) == reference.positive.sum()
    )


def test_balance_by_protein_uses_per_protein_fraction(spark, folder):
    rows = run_sql(sampling_sql.SPLIT_BY_CLASS, folder).to_pandas()
    positive_rate = rows.groupby("protein_id", dropna=False)["class"].transform("mean")
    rows["fraction"] = np.minimum(1, positive_rate / (1 - positive_rate))
    balanced = to_sorted_pandas(
        sampling.balance_by_protein(spark, folder), "row_id"
    ).merge(rows, how="left")
    assert (
        balanced.keep_fraction.to_numpy() == pytest.approx(balanced.fraction.to_numpy())
        and balanced.row_id.is_unique
    )
    assert balanced["class"].sum() == rows["class"].sum()
    assert_count_near_expected(
        (balanced["class"] == 0).sum(), rows.fraction[rows["class"] == 0].sum()
    )


def test_stream_balance_uses_historical_class_ratio(spark, folder):
    labels = run_sql(normalizing_sql.BINARIZE_LABEL, folder)["class"].to_numpy()
    balanced = to_sorted_pandas(streams.stream_balance(spark, folder), "row_id")
    assert balanced["class"].sum() == labels.sum()
    assert_count_near_expected(
        (balanced["class"] == 0).sum(),
        (labels == 0).sum() * Scaled.read(folder).fraction,
    )


def test_initial_weights_are_uniform_and_match_row_sums(spark, folder):
    reference = Scaled.read(folder)
    result = to_sorted_pandas(weighting.init_weighted_cells(spark, folder), "row_id")
    weights = np.stack(result.weights)
    values = reference.values[np.argsort(reference.others["row_id"])]
    for draws in (weights, weights[:, 7], weights[3]):
        assert_uniform(draws)
    np.testing.assert_allclose(result.value_sum, values.sum(axis=1))
    np.testing.assert_allclose(result.weighted_sum, (weights * values).sum(axis=1))


def test_categorical_and_reinitialized_cells_get_uniform_weights(spark, folder):
    categorical_cells_sql = f"""
        WITH {dataset_sql.RAW_CELLS_CTE}, {dataset_sql.fit("own")}
        SELECT row_id, feature, category AS original, rare_index AS value
        FROM raw_cells LEFT JOIN own_dictionary USING (feature, category) WHERE is_text"""
    saved_cells_sql = (
        f"WITH {dataset_sql.SAVED_CELLS_CTE} SELECT row_id, feature, value FROM saved"
    )
    for query, statement in (
        (normalizing.index_rare_first, categorical_cells_sql),
        (weighting.init_weights, saved_cells_sql),
    ):
        result = query(spark, folder).toArrow()
        assert_same_rows(result.drop_columns("weight"), run_sql(statement, folder))
        assert_uniform(result["weight"])


@pytest.mark.parametrize("rule", ["sequential", "null_on_tie", "lagged"])
def test_single_search_step_updates_saved_cells(spark, folder, rule):
    before = run_sql(
        f"WITH {dataset_sql.SAVED_CELLS_CTE} SELECT * FROM saved ORDER BY row_id, feature",
        folder,
    ).to_pandas()
    after = to_sorted_pandas(
        getattr(weighting, f"step_{rule}")(spark, folder), "row_id", "feature"
    )
    np.testing.assert_array_equal(after.value, before.value)
    np.testing.assert_array_equal(
        after.high, before.weight.where(before.res > 0.5, before.high)
    )
    np.testing.assert_array_equal(
        after.low, before.weight.where(before.res < 0.5, before.low)
    )
    state = before if rule == "lagged" else after
    np.testing.assert_array_equal(after.res, state.weight * before.value)
    nulled_by_rule = (before.res.isna() | (before.res == 0.5)) & (rule == "null_on_tie")
    assert (
        after.weight.isna() == (state.low.isna() | state.high.isna() | nulled_by_rule)
    ).all()
    assert_uniform(((after.weight - state.low) / (state.high - state.low)).dropna())


def test_uniform_between_handles_inverted_and_null_bounds(spark, folder):
    result = to_sorted_pandas(weighting.uniform_between(spark, folder), "row_id")
    assert (result.low > result.high).any() and (
        result.draw.isna() == (result.low + result.high).isna()
    ).all()
    assert_uniform(((result.draw - result.low) / (result.high - result.low)).dropna())


def test_rule_comparison_matches_simulation(spark, folder):
    cells = run_sql(
        f"WITH {dataset_sql.SAVED_CELLS_CTE} SELECT value, target FROM saved WHERE value IS NOT NULL",
        folder,
    )
    values, targets = (column.to_numpy() for column in cells.columns)
    result = to_sorted_pandas(weighting.search_rule_comparison(spark, folder), "step")
    assert len(result) == 24 and (result.cells == len(values)).all()
    for rule, trace in result.groupby("rule"):
        states = simulate_search(values, 0.5, rule, trace.step.tolist())
        expected = [
            np.sum([abs(w - targets) <= 1e-6, np.isnan(w), low > high], axis=1)
            for w, low, high in states
        ]
        actual = trace[["converged", "null_weights", "inverted"]].to_numpy()
        assert abs(actual - expected).max() <= 3 * math.sqrt(len(values))


def test_mixed_job_weights_converge_or_become_null_on_tie(spark, folder):
    statement = f"""
        WITH {dataset_sql.MIXED_FIELDS_CTE}, {dataset_sql.MIXED_VALUES_CTE}
        SELECT list(value ORDER BY position) FROM indexed WHERE name != 'class' GROUP BY line_id ORDER BY line_id"""
    values = np.array(run_sql(statement, folder)[0].to_pylist(), float)
    result = to_sorted_pandas(weighting.mixed_weighting_job(spark, folder), "line_id")
    weights = np.stack(result.weights)
    threshold = (
        result.value_sum[result["class"] * result.initial_score > 0].max()
        / values.shape[1]
    )
    assert (result.cut == threshold).all()
    np.testing.assert_allclose(result.value_sum, values.sum(axis=1))
    np.testing.assert_allclose(
        result.final_score, result.initial_score + (weights * values).sum(axis=1)
    )
    assert (weights[values < threshold] == 1).all() and np.isnan(
        weights[np.isnan(values)]
    ).all()
    weighted_values = (weights * values)[values > threshold]
    assert np.isnan(weighted_values).mean() > 0.5 and weighted_values[
        ~np.isnan(weighted_values)
    ] == pytest.approx(threshold)


def read_valid_points(
    folder: str, table_name: str, labelled: bool = True
) -> list[dict]:
    return brute_force.filter_valid_points(
        pq.read_table(dataset.table_path(folder, table_name)).to_pylist(), 8, labelled
    )


def buckets_of(result_df, folder: str) -> list[list[dict]]:
    """Merge each valid training point with its query result row and group the points by bucket."""
    results = result_df.orderBy("point_id").toArrow().to_pylist()
    rows = [
        point | result
        for point, result in zip(
            read_valid_points(folder, "labeled_points"), results, strict=True
        )
    ]
    rows.sort(key=lambda row: row["bucket"])
    return [list(bucket) for _, bucket in groupby(rows, lambda row: row["bucket"])]


def test_hill_climbing_matches_brute_force(spark, folder):
    selected = []
    for bucket in buckets_of(prototypes.prototype_job(spark, folder), folder):
        assert sum(row["in_start"] for row in bucket) == math.ceil(
            len(bucket) * 15 / 100
        )
        assert [
            (row["selected"], row["predicted"]) for row in bucket
        ] == brute_force.replay_hill_climbing(bucket, 5, 3)
        selected += [
            (row["point_id"], row["label"], row["features"])
            for row in bucket
            if row["selected"]
        ]
    assert rows_of(prototypes.select_prototypes_rmhc(spark, folder)) == sorted(selected)


def test_condense_in_buckets_matches_brute_force(spark, folder):
    for bucket in buckets_of(prototypes.condense_in_buckets(spark, folder), folder):
        added_rounds = {
            row["point_id"]: row["added_round"]
            for row in bucket
            if row["added_round"] is not None
        }
        assert added_rounds == brute_force.condense(bucket, 3)


def test_condense_by_vote_matches_brute_force(spark, folder):
    added_rounds = {
        row.point_id: row.added_round
        for row in prototypes.condense_by_vote(spark, folder).collect()
    }
    assert added_rounds == brute_force.condense(
        read_valid_points(folder, "labeled_points"), 3
    )


def test_fcnn_prototypes_classify_large_training_set_correctly(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    train_points = read_valid_points(folder, "labeled_points")
    selected = (
        prototypes.select_prototypes_fcnn(spark, folder)
        .orderBy("point_id")
        .toArrow()
        .to_pylist()
    )
    assert len(selected) < len(train_points) / 10 and len(train_points) > 10_000
    for point, (*_, distance, predicted) in zip(
        train_points, brute_force.classify(train_points, selected, 1)
    ):
        assert predicted == point["label"] or distance == 0


def test_condensation_and_evaluation_match_brute_force(spark, folder):
    train_points = read_valid_points(folder, "labeled_points")
    test_points = read_valid_points(folder, "probe_points")
    added_rounds = brute_force.condense(train_points, 1)
    assert {
        row[0]: row[2] for row in rows_of(prototypes.condense_points(spark, folder))
    } == added_rounds
    expected = []
    condensed = [point for point in train_points if point["point_id"] in added_rounds]
    assert (
        prototypes.select_prototypes_fcnn(spark, folder)
        .orderBy("point_id")
        .toArrow()
        .to_pylist()
        == condensed
    )
    for name, reference_points in (("condensed", condensed), ("full", train_points)):
        predictions = [
            row[3] for row in brute_force.classify(test_points, reference_points, 1)
        ]
        for label in sorted({point["label"] for point in test_points}):
            correct = [
                predicted == label
                for point, predicted in zip(test_points, predictions)
                if point["label"] == label
            ]
            expected.append(
                (
                    name,
                    label,
                    len(reference_points),
                    len(correct),
                    sum(correct),
                    sum(correct) / len(correct),
                )
            )
    assert (
        rows_of(prototypes.prototype_evaluation(spark, folder), "point_set", "label")
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_knn_has_high_recall(spark, data_dir, scale):
    queries = (prototypes.approx_knn_classify, prototypes.knn_classify)
    approx_rows, exact_rows = (
        rows_of(query(spark, str(data_dir / scale))) for query in queries
    )
    assert (
        np.mean(
            [
                len(set(a[1]) & set(b[1])) / 3
                for a, b in zip(approx_rows, exact_rows, strict=True)
            ]
        )
        > 0.95
    )


def test_tuning_selects_most_accurate_hyperparameters(spark, folder):
    trials = to_sorted_pandas(
        prototypes.prototype_share_tuning(spark, folder), "share", "iterations"
    )
    assert len(trials) == 6 and trials.accuracy[trials.chosen].tolist() == [
        trials.accuracy.max()
    ]
    selected = (
        prototypes.select_prototypes_rmhc(spark, folder)
        .orderBy("point_id")
        .toArrow()
        .to_pylist()
    )
    test_points = read_valid_points(folder, "probe_points")
    num_correct = sum(
        point["label"] == row[3]
        for point, row in zip(
            test_points, brute_force.classify(test_points, selected, 3)
        )
    )
    default = trials.set_index(["share", "iterations"]).loc[0.15, 5]
    assert (default.prototypes, default.probes, default.correct) == (
        len(selected),
        len(test_points),
        num_correct,
    )


def auc(scores, labels) -> float:
    positive_scores = np.asarray(scores)[labels == 1]
    negative_scores = np.asarray(scores)[labels == 0]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_reduced_table_is_downsampled_balanced_and_scaled(spark, data_dir):
    reduced = to_sorted_pandas(
        prototypes.raw_to_reduced_table_job(spark, str(data_dir / "sf0.1")), "line_id"
    )
    statement = "SELECT DISTINCT line_id, (string_split(line, ',')[121] IS DISTINCT FROM 'negative')::INT AS class"
    lines = run_sql(
        f"{statement} FROM pair_lines WHERE trim(line) != ''", data_dir / "sf0.1"
    ).to_pandas()
    values = np.stack(reduced.features)
    assert values.shape[1] == 90 and ((0 <= values) & (values <= 1)).all()
    assert reduced.line_id.is_unique and len(reduced.merge(lines)) == len(reduced)
    assert len(reduced) == pytest.approx(0.15 * 2 * lines["class"].sum(), rel=0.25)
    assert 0.3 < reduced["class"].mean() < 0.7


def test_classifiers_beat_mean_difference_baseline_on_holdout_proteins(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    other_columns, names, values = read_feature_matrix(
        dataset.table_path(folder, "scaled_pairs")
    )
    has_label = np.isin(other_columns["class"], [0, 1])
    is_holdout = other_columns["protein_id"] % 5 == 0
    training = Scaled(
        {"class": other_columns["class"][has_label & ~is_holdout]},
        names,
        values[has_label & ~is_holdout],
    )
    imputed = np.nan_to_num(training.values)
    mean_diff = imputed[training.positive].mean(axis=0) - imputed[
        training.negative
    ].mean(axis=0)
    holdout_labels = other_columns["class"][has_label & is_holdout]
    feature_order = np.argsort(training.logs.sum(axis=0), kind="stable")

    curve = to_sorted_pandas(
        models.feature_count_curve(spark, folder), "feature_count", "row_id"
    )
    for feature_count in (30, 60, 90, 120):
        scored = curve[curve.feature_count == feature_count]
        top_features = feature_order[:feature_count]
        baseline = auc(
            np.nan_to_num(values[has_label & is_holdout][:, top_features])
            @ mean_diff[top_features],
            holdout_labels,
        )
        assert scored.row_id.tolist() == sorted(
            other_columns["row_id"][has_label & is_holdout]
        )
        assert scored.auc.to_numpy() == pytest.approx(
            auc(scored.score, scored["class"])
        )
        assert scored.auc.iloc[0] > baseline
    predictions = to_sorted_pandas(models.contact_classifier(spark, folder), "row_id")
    assert predictions.score.to_numpy() == pytest.approx(
        curve.score[curve.feature_count == 90].to_numpy(), abs=2e-5
    )
    assert (predictions.predicted == predictions["class"]).groupby(
        predictions["class"]
    ).mean().min() > 0.65


def test_classifier_scores_all_holdout_rows_in_edge_case_data(spark, odd_dir):
    predictions = to_sorted_pandas(models.contact_classifier(spark, odd_dir), "row_id")
    statement = f"SELECT row_id FROM scaled_pairs WHERE class IN (0, 1) AND {models.IS_HOLDOUT} ORDER BY row_id"
    holdout = run_sql(statement, odd_dir)
    assert predictions.row_id.tolist() == holdout[0].to_pylist()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
