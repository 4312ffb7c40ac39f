"""Weighted cells, row scores and the target threshold (``cut``) of the weight search.

Weights are per cell, not per feature; see :mod:`tabwinnow.functions.cells`. During processing, a row's
cells are packed into the ``cells`` array column. Stored tables have one struct column per feature.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.errors import DataError
from tabwinnow.functions import cells, draws, numbers, sql
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.layout import Layout
from tabwinnow.operators.columns import explode_features, feature_name, filter_by_class
from tabwinnow.operators.sampling import ClassCounts, undersample
from tabwinnow.sources.workspace import checkpoint_with_metrics

# The row sum columns that rows can be filtered on when computing the threshold.
FILTER_COLUMNS = ("value_sum", "weighted_sum")

NO_THRESHOLD_MESSAGE = (
    "there is no cut: no positive row has all its features and a score above 0"
)


def init_cells(
    packed: DataFrame, layout: Layout, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Initialize a cell for every value, including nulls, with a uniform random weight and the bracket [0, 1]."""
    draw = draws.uniform(seed, "weight", layout.key_sql, "position")
    weights = f"transform(sequence(0, {layout.width - 1}), position -> {draw})"
    values = numbers.nullify_non_finite("features")
    initial_cells = f"zip_with({weights}, {values}, (weight, value) -> {cells.initial_cell('weight', 'value')})"
    return packed.selectExpr(*layout.around(f"{initial_cells} AS cells"))


def pack_cells(saved: DataFrame, layout: Layout) -> DataFrame:
    """Pack the struct columns of a stored weighted table into the ``cells`` array, unchanged."""
    return saved.selectExpr(
        *layout.around(f"{sql.array(map(sql.quote, layout.features))} AS cells")
    )


def extract_values(weighted: DataFrame, layout: Layout) -> DataFrame:
    """Extract the values of ``cells`` into a packed ``features`` array, dropping the search state."""
    return weighted.selectExpr(*layout.around("cells.value AS features"))


def recompute_weighted_values(weighted: DataFrame) -> DataFrame:
    """Set every cell's ``res`` to its current weight times its value."""
    updated_cell = cells.initial_cell(
        "cell.weight", "cell.value", low="cell.min", high="cell.max"
    )
    return weighted.withColumn(
        "cells", F.expr(f"transform(cells, cell -> {updated_cell})")
    )


def explode_cells(
    weighted: DataFrame, layout: Layout, *passthrough_cols: str
) -> DataFrame:
    """Return one row per ``cell``, with its row key, ``position`` and ``feature``.

    Non-finite fields become null.
    """
    return explode_features(
        weighted, "cells", layout.key_sql, *passthrough_cols
    ).selectExpr(
        layout.key_sql,
        *passthrough_cols,
        "position",
        f"{feature_name(layout.features)} AS feature",
        f"{cells.sanitize_cell('value')} AS cell",
    )


def with_row_sums(weighted: DataFrame, layout: Layout) -> DataFrame:
    """Add ``weighted_sum`` (the sum of ``res``), ``value_sum`` (the sum of ``value``) and ``gated_sum``.

    ``gated_sum`` is ``value_sum`` times the label. A sum is null if any of its terms is missing.
    """
    summed = weighted.selectExpr(
        "*",
        f"{numbers.total('cells.res')} AS weighted_sum",
        f"{numbers.total('cells.value')} AS value_sum",
    )
    return summed.selectExpr("*", f"value_sum * {layout.label_sql} AS gated_sum")


def score_saved_rows(weighted: DataFrame, layout: Layout) -> DataFrame:
    """Score the rows of a saved search, whose ``res`` may be stale, and flag which score filters they pass."""
    summed = weighted.selectExpr(
        layout.key_sql,
        layout.label_sql,
        f"{numbers.total('cells.value')} AS value_sum",
        f"{numbers.total('cells.res')} AS saved_sum",
        f"{numbers.total('cells', 'item.weight * item.value')} AS weighted_sum",
    )
    return summed.selectExpr(
        layout.key_sql,
        "value_sum",
        "saved_sum",
        "weighted_sum",
        "saved_sum + weighted_sum AS accumulated_sum",
        f"value_sum * {layout.label_sql} AS gated_sum",
        f"{passes_score_filter(layout, 'value_sum')} AS passes_value_gate",
        f"{passes_score_filter(layout, 'weighted_sum')} AS passes_weighted_gate",
    )


def passes_score_filter(layout: Layout, filter_col: str) -> str:
    """Return a SQL predicate that is true when the row sum ``filter_col`` times the label is above 0."""
    if filter_col not in FILTER_COLUMNS:
        raise ValueError(
            f"the gate must be one of {FILTER_COLUMNS}, not {filter_col!r}"
        )
    return f"coalesce({filter_col} * {layout.label_sql} > 0, false)"


def filter_positive_rows(
    scored: DataFrame, layout: Layout, filter_col: str = "value_sum"
) -> DataFrame:
    """Return the rows that are eligible for computing the threshold."""
    return scored.filter(passes_score_filter(layout, filter_col))


def value_sums(packed: DataFrame, layout: Layout) -> DataFrame:
    """Compute each row's ``value_sum``, which is null if any feature is missing."""
    return packed.selectExpr(
        *layout.around(f"{numbers.total('features')} AS value_sum")
    )


def positive_sums(packed: DataFrame, layout: Layout) -> DataFrame:
    """Return the :func:`value_sums` of class 1, which determine the threshold of a scaled table."""
    return value_sums(filter_by_class(packed, layout, 1), layout)


def compute_threshold(
    scored: DataFrame, layout: Layout, filter_col: str = "value_sum"
) -> DataFrame:
    """Return one row with the threshold ``cut``: the maximum ``value_sum`` divided by the number of features.

    Only rows that pass the score filter count. ``top_row_id`` is the smallest key with the maximum sum.
    Both it and ``cut`` are null if no row passes.
    """
    passing = scored.selectExpr(
        f"{layout.key_sql} AS row_key",
        f"IF({passes_score_filter(layout, filter_col)}, value_sum, NULL) AS passing_sum",
    )
    return passing.selectExpr(
        "count(passing_sum) AS passing_rows",
        "max(passing_sum) AS max_sum",
        f"max(passing_sum) / {layout.width} AS cut",
        "min(IF(passing_sum IS NULL, NULL, struct(-passing_sum, row_key))).row_key AS top_row_id",
    )


def collect_threshold(
    scored: DataFrame, layout: Layout, filter_col: str = "value_sum"
) -> float | None:
    """Collect the ``cut`` from :func:`compute_threshold` to the driver as a scalar."""
    return compute_threshold(scored, layout, filter_col).select("cut").collect()[0].cut


def find_threshold(packed: DataFrame, layout: Layout) -> float | None:
    """Return the threshold computed from the complete class 1 rows, or None if no row qualifies."""
    return collect_threshold(positive_sums(packed, layout), layout)


class BalanceResult(NamedTuple):
    rows: DataFrame
    cut: float | None
    positives: int
    negatives: int


def balance_and_find_threshold(
    packed: DataFrame,
    layout: Layout,
    seed: int = DEFAULT_SEED,
    counts: ClassCounts | None = None,
) -> BalanceResult:
    """Balance a table that has both classes, checkpoint the result and compute the threshold in the same pass.

    Balancing keeps every positive, so one full scan also yields the threshold of the whole table. Pass
    precomputed ``counts`` to avoid counting the classes.
    """
    counts = (counts or ClassCounts.of(packed, layout)).require_both()
    max_sum = f"max(IF({layout.label_sql} = 1, {numbers.total('features')}, NULL))"
    rows, threshold, num_rows = checkpoint_with_metrics(
        undersample(packed, layout, counts.keep_fraction, seed),
        f"{max_sum} / {layout.width}",
        "count(*)",
    )
    return BalanceResult(
        rows,
        threshold if threshold is not None and threshold > 0 else None,
        counts.positives,
        num_rows - counts.positives,
    )


def require_threshold(threshold: float | None) -> float:
    if threshold is None:
        raise DataError(NO_THRESHOLD_MESSAGE)
    return threshold


def with_threshold(packed: DataFrame, threshold: float | None) -> DataFrame:
    """Add the threshold as the ``cut`` column. Weights converge only if it is above 0; otherwise return no rows."""
    return packed.selectExpr("*", f"{sql.double(threshold)} AS cut").filter("cut > 0")


def with_derived_threshold(packed: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows of class 0 or 1, with the threshold ``cut`` computed from the same table."""
    return with_threshold(
        filter_by_class(packed, layout, 0, 1), find_threshold(packed, layout)
    )


def converged_weights(packed: DataFrame, layout: Layout) -> DataFrame:
    """Compute the ``weights`` that the sequential search converges to, and each row's ``final_score``.

    ``packed`` must have a ``cut`` column. The limit has a closed form, so no search steps are run.
    """
    weights = f"transform(features, item -> {cells.converged_weight('item', 'cut')})"
    score = numbers.total(
        "features", f"IF({cells.exceeds_threshold('item', 'cut')}, cut, item)"
    )
    return packed.selectExpr(
        *layout.around(), f"{weights} AS weights", f"{score} AS final_score"
    )


def converged_cells(packed: DataFrame, layout: Layout) -> DataFrame:
    """Like :func:`converged_weights`, but return ``cells`` with both bracket bounds equal to the weight."""
    weights = f"transform(features, item -> {cells.converged_weight('item', 'cut')})"
    cell = cells.initial_cell(
        "weight", numbers.finite_or_null("value"), low="weight", high="weight"
    )
    return packed.selectExpr(
        *layout.around(
            f"zip_with({weights}, features, (weight, value) -> {cell}) AS cells"
        )
    )
