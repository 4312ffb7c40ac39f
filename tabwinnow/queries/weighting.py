"""Queries that initialise, step, complete and audit the cell weight search."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import draws, sql
from tabwinnow.layout import Layout
from tabwinnow.operators import audits, search, weighting
from tabwinnow.plans import weighting as jobs
from tabwinnow.queries import dataset
from tabwinnow.queries.dataset import SAVED_CUT
from tabwinnow.sources.tables import repartition_small_input
from tabwinnow.sources.workspace import fresh_path

CELL_COLUMNS = [
    "row_id",
    "feature",
    "cell.value",
    "cell.min AS low",
    "cell.max AS high",
    "cell.weight",
    "cell.res",
]
RESTARTED = "restarted[position] AS restarted"


def _weights_expr(features) -> str:
    return f"{sql.array(f'{sql.quote(name)}.weight' for name in features)} AS weights"


def _read_saved_values(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Layout]:
    """Read only the feature values from the saved search state, as packed rows."""
    saved_df, layout = dataset.read_saved_cells(spark, sf_dir)
    return weighting.extract_values(saved_df, layout), layout


def _reinitialize_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    values_df, layout = _read_saved_values(spark, sf_dir)
    return weighting.explode_cells(
        weighting.init_cells(values_df, layout), layout
    ).selectExpr(CELL_COLUMNS)


def init_weighted_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the initial search state for the scaled table and return each row's weights and sums."""
    result = jobs.start_search(
        spark, dataset.scaled_pairs(sf_dir), fresh_path(spark, "start")
    )
    weights_expr = _weights_expr(dataset.PAIR_FEATURES)
    return result.tables["weighted"].selectExpr(
        "row_id", "class", weights_expr, "value_sum", "weighted_sum"
    )


def init_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the initial weight assigned to each saved value when the search restarts."""
    return _reinitialize_cells(spark, sf_dir).selectExpr(
        "row_id", "feature", "value", "weight"
    )


def init_brackets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bracket each saved cell resumes from, resetting invalid brackets to [0, 1]."""
    saved_df, layout = dataset.read_saved_cells(spark, sf_dir)
    cells_df = weighting.explode_cells(
        search.reopen_brackets(saved_df, layout), layout, "restarted"
    )
    return cells_df.selectExpr(
        "row_id", "feature", "cell.min AS low", "cell.max AS high", RESTARTED
    )


def weighted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved cell with its weighted value (``res``) recomputed."""
    saved_df, layout = dataset.read_saved_cells(spark, sf_dir)
    cells_df = weighting.explode_cells(
        weighting.recompute_weighted_values(saved_df), layout
    )
    return cells_df.selectExpr(
        "row_id", "feature", "cell.weight", "cell.value", "cell.res"
    )


def uniform_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a seeded uniform value within each saved bracket, even if its bounds are inverted."""
    cells_df = weighting.explode_cells(*dataset.read_saved_cells(spark, sf_dir))
    draw_expr = draws.between(
        "cell.min",
        "cell.max",
        draws.uniform(draws.DEFAULT_SEED, "search", "row_id", "position"),
    )
    return cells_df.selectExpr(
        "row_id",
        "feature",
        "cell.min AS low",
        "cell.max AS high",
        f"{draw_expr} AS draw",
    )


def row_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved row's ``res`` sum and value sum, as written by the weighting job."""
    return weighting.with_row_sums(*dataset.read_saved_cells(spark, sf_dir)).drop(
        "cells"
    )


def row_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the saved rows and flag which pass each of the two filters used to compute the threshold."""
    return weighting.score_saved_rows(*dataset.read_saved_cells(spark, sf_dir))


def gate_positive_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scaled rows where the feature sum times the class label is greater than 0."""
    packed_df, layout = dataset.read_packed_scaled_pairs(spark, sf_dir)
    return weighting.filter_positive_rows(
        weighting.value_sums(packed_df, layout), layout
    )


def cut_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the search's target threshold for the scaled table and the row that determines it."""
    packed_df, layout = dataset.read_packed_scaled_pairs(spark, sf_dir)
    return weighting.compute_threshold(
        weighting.positive_sums(packed_df, layout), layout
    )


def approx_row_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate row score quantiles per class to check whether an outlier determines the threshold."""
    return audits.row_score_quantiles(*dataset.read_packed_scaled_pairs(spark, sf_dir))


def _run_search_step(spark: SparkSession, sf_dir: str, rule: str) -> DataFrame:
    df, layout = dataset.read_saved_cells(spark, sf_dir)
    return search.step_cells(
        weighting.explode_cells(df, layout), layout, SAVED_CUT, rule
    ).selectExpr(CELL_COLUMNS)


def step_sequential(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one search step on each saved cell, narrowing its bracket and then sampling a weight from it."""
    return _run_search_step(spark, sf_dir, "sequential")


def step_null_on_tie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one search step on each saved cell, setting the weight to null on a tie with the threshold."""
    return _run_search_step(spark, sf_dir, "null_on_tie")


def step_lagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one search step on each saved cell, computing every field from the previous state."""
    return _run_search_step(spark, sf_dir, "lagged")


def _read_repartitioned_values(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Layout]:
    values_df, layout = _read_saved_values(spark, sf_dir)
    return (
        repartition_small_input(
            values_df, layout.key, dataset.weighted_pairs(sf_dir).path
        ),
        layout,
    )


def _search_from_scratch(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Layout]:
    values_df, layout = _read_repartitioned_values(spark, sf_dir)
    return search.weigh(values_df, layout, SAVED_CUT), layout


def search_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weight of each saved value after a full sequential search from scratch."""
    cells_df = weighting.explode_cells(*_search_from_scratch(spark, sf_dir)).filter(
        "cell.value IS NOT NULL"
    )
    return cells_df.selectExpr(
        "row_id", "feature", "cell.value", "cell.weight", "cell.res"
    )


def final_row_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved row's weighted sum after a full sequential search from scratch."""
    scored_df = weighting.with_row_sums(*_search_from_scratch(spark, sf_dir))
    return scored_df.selectExpr(
        "row_id", "class", "value_sum", "weighted_sum AS final_score"
    )


def converged_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the converged weights and final row scores for the full scaled table."""
    packed_df, layout = dataset.read_packed_scaled_pairs(spark, sf_dir)
    return weighting.converged_weights(
        weighting.with_derived_threshold(packed_df, layout), layout
    ).drop("protein_id")


def resume_weight_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the search from its saved brackets and run it to completion, checkpointing progress."""
    result = jobs.resume_search(
        spark, dataset.weighted_pairs(sf_dir), SAVED_CUT, fresh_path(spark, "resume")
    )
    layout = Layout.of(result.tables["weighted"])
    packed_df = weighting.pack_cells(result.tables["weighted"], layout)
    restarts_df = result.tables["progress"].select("row_id", "restarted")
    df = weighting.explode_cells(
        packed_df.join(restarts_df, "row_id"), layout, "restarted"
    )
    return df.filter("cell.value IS NOT NULL").selectExpr(
        "row_id", "feature", RESTARTED, "cell.weight", "cell.res"
    )


def search_rule_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the update rules' convergence rates on the saved values to help choose a rule and step count."""
    return search.compare_rules(*_read_repartitioned_values(spark, sf_dir), SAVED_CUT)


def saved_search_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the saved state's incomplete cells, inverted brackets, out-of-bracket targets and threshold ties."""
    return audits.audit_saved_search(
        *dataset.read_saved_cells(spark, sf_dir), SAVED_CUT
    )


def mixed_weighting_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weighting job on the raw assay files and return each line's scores and final weights."""
    result = jobs.weigh_mixed_files(
        spark, dataset.mixed_lines(sf_dir), fresh_path(spark, "mixed")
    )
    weighted_df = result.tables["weighted"]
    key_col, *feature_cols, label_col, scores_col = weighted_df.columns
    return weighted_df.selectExpr(
        f"{key_col} AS line_id",
        label_col,
        f"{scores_col}.value_sum",
        f"{sql.double(result.report['cut'])} AS cut",
        f"{scores_col}.initial_score",
        _weights_expr(feature_cols),
        f"{scores_col}.final_score",
    )
