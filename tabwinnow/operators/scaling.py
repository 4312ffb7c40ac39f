"""Feature scaling for raw tables.

``minmax``
    ``(x - min) / (max - min)``, or 0 for a constant feature. Values outside the fitted range are not
    clipped.
``shift``
    ``(x - min / max) - min``, or null where ``max`` is 0. It shifts values without narrowing their
    range. An all-zero or single-category feature becomes all null, so no threshold can be computed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwinnow.errors import DataError
from tabwinnow.functions import labels, numbers, sql
from tabwinnow.layout import Layout
from tabwinnow.operators.columns import binarize_label, replace_columns
from tabwinnow.operators.encoding import (
    CategoryIndexer,
    build_dictionary,
    category_counts,
)
from tabwinnow.operators.statistics import numeric_ranges
from tabwinnow.sources.names import validate_names

FORMULAS = ("minmax", "shift")

# A feature's (min, max), or (None, None) if it had no values.
Bounds = tuple[float, float] | tuple[None, None]


@dataclass(frozen=True)
class Fit:
    """Fitted normalization parameters: the category ``indexer`` and the ``bounds`` of every feature."""

    indexer: CategoryIndexer
    bounds: Mapping[str, Bounds]

    @classmethod
    def of(
        cls,
        table: DataFrame,
        layout: Layout,
        numeric_bounds: Mapping[str, Bounds] | None = None,
    ) -> "Fit":
        """Fit on a table. Pass precomputed ``numeric_bounds`` to avoid a scan of the numeric features."""
        indexer = CategoryIndexer(
            build_dictionary(category_counts(table, layout), ["frequent"])
        )
        known_bounds = (
            _collect_bounds(numeric_ranges(table, layout))
            if numeric_bounds is None
            else numeric_bounds
        )
        bounds = {name: known_bounds.get(name, (None, None)) for name in layout.numbers}
        for name in layout.texts:
            num_categories = indexer.categories(name)
            bounds[name] = (
                (0.0, num_categories - 1.0) if num_categories else (None, None)
            )
        return cls(indexer, bounds)

    @classmethod
    def from_tables(cls, dictionary: DataFrame, ranges: DataFrame) -> "Fit":
        return cls(CategoryIndexer(dictionary), _collect_bounds(ranges))


def validate_formula(formula: str) -> None:
    if formula not in FORMULAS:
        raise ValueError(f"the formula must be one of {FORMULAS}, not {formula!r}")


def _collect_bounds(ranges: DataFrame) -> dict[str, Bounds]:
    feature_rows = ranges.selectExpr("feature", "min_value", "max_value").collect()
    return {feature: (low, high) for feature, low, high in feature_rows}


def _rescale_expr(value: str, bounds: Bounds, formula: str) -> str:
    low, high = bounds
    if low is None or (formula == "shift" and high == 0):
        return sql.double(None)
    if formula == "shift":
        return f"{value} - {sql.double(low / high)} - {sql.double(low)}"
    if low == high:
        return f"IF({value} IS NULL, NULL, 0D)"
    return f"({value} - {sql.double(low)}) / {sql.double(high - low)}"


def _select_bounds(
    features: Sequence[str], bounds: Mapping[str, Bounds]
) -> list[Bounds]:
    if unknown := [name for name in features if name not in bounds]:
        raise DataError(f"the features {unknown} were not among those fitted")
    return [bounds[name] for name in features]


def rescale(
    table: DataFrame,
    layout: Layout,
    bounds: Mapping[str, Bounds],
    formula: str = "minmax",
) -> DataFrame:
    """Replace numeric features with their rescaled values. Non-finite values and those without bounds become null."""
    validate_formula(formula)
    float_cols = {
        name for name, column_type in table.dtypes if column_type in ("float", "double")
    }
    exprs = {}
    for name, col_bounds in zip(
        layout.features, _select_bounds(layout.features, bounds)
    ):
        value = f"CAST({sql.quote(name)} AS DOUBLE)"
        exprs[name] = _rescale_expr(
            numbers.finite_or_null(value) if name in float_cols else value,
            col_bounds,
            formula,
        )
    return replace_columns(table, exprs)


def normalize(
    table: DataFrame,
    layout: Layout,
    fit: Fit,
    formula: str = "minmax",
    negative: str = labels.NEGATIVE,
) -> tuple[DataFrame, Layout]:
    """Index the categorical features, rescale all features and binarize the label."""
    indexed, numeric_layout = fit.indexer.apply(
        binarize_label(table, layout, negative), layout
    )
    return rescale(indexed, numeric_layout, fit.bounds, formula), numeric_layout


def normalize_with_drift(
    table: DataFrame,
    layout: Layout,
    fit: Fit,
    formula: str = "minmax",
    negative: str = labels.NEGATIVE,
) -> DataFrame:
    """Like :func:`normalize`, but also count each row's ``unseen`` categories and ``out_of_range`` numeric values."""
    validate_names([*table.columns, "unseen", "out_of_range"])
    bounds = _select_bounds(layout.numbers, fit.bounds)
    lows, highs = (
        sql.array(sql.double(col_bounds[i]) for col_bounds in bounds) for i in (0, 1)
    )
    is_out_of_range = f"(item < {lows}[place] OR item > {highs}[place]) AND {numbers.is_finite('item')}"
    num_out_of_range = f"size(filter({numbers.vector(layout.numbers)}, (item, place) -> {is_out_of_range}))"
    # A category is unseen if it is non-null before indexing and null afterwards.
    num_non_null = f"size(array_compact({sql.array(map(sql.quote, layout.texts))}))"
    with_counts = table.selectExpr(
        "*", f"{num_non_null} AS unseen", f"{num_out_of_range} AS out_of_range"
    )
    indexed, numeric_layout = fit.indexer.apply(
        binarize_label(with_counts, layout, negative), layout
    )
    return rescale(
        replace_columns(indexed, {"unseen": f"unseen - {num_non_null}"}),
        numeric_layout,
        fit.bounds,
        formula,
    )
