"""Data quality reports for validating inputs before running an expensive downstream job."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import cells, labels, numbers, sql
from tabwinnow.layout import Layout
from tabwinnow.operators.columns import (
    aggregate_features,
    explode_features,
    feature_list,
    filter_by_class,
)
from tabwinnow.operators.encoding import text_array
from tabwinnow.operators.weighting import explode_cells, value_sums
from tabwinnow.sources.delimited import count_fields, profile_fields
from tabwinnow.sources.names import WHITESPACE

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error of a few ten-thousandths.
QUANTILE_SKETCH_SIZE = 4096

# Each feature's per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64

# 2**13 registers give distinct counts with a standard error of about 1%.
DISTINCT_SKETCH_BITS = 13


def describe_columns(
    lines: DataFrame, names: list[str], separator: str = ","
) -> DataFrame:
    """Return each named column's inferred type and the count of non-numeric values (``non_numbers``) behind it."""
    profile = profile_fields(lines, len(names), separator)
    return (
        feature_list(lines.sparkSession, names)
        .join(F.broadcast(profile), "position", "left")
        .fillna({"filled": 0, "non_numbers": 0, "column_type": "string"})
        .selectExpr(
            "position", "feature AS name", "filled", "non_numbers", "column_type"
        )
    )


def validate_names_files(
    files: DataFrame, lines: DataFrame, separator: str = ",", label: str = "class"
) -> DataFrame:
    """Flag a names file as ``usable`` if it has no empty or duplicate names and most lines match its field count."""
    trimmed_names = (
        f"transform(split(content, ','), name -> btrim(name, {sql.text(WHITESPACE)}))"
    )
    lowercase_name = (
        f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    candidates = (
        files.selectExpr("file_name", f"{trimmed_names} AS names")
        .selectExpr("*", f"NOT array_contains(names, {sql.text(label)}) AS label_added")
        .withColumn(
            "names",
            F.expr(f"IF(label_added, array_append(names, {sql.text(label)}), names)"),
        )
        .selectExpr(
            "*",
            f"transform(array_remove(names, ''), name -> {lowercase_name}) AS given",
        )
        .selectExpr(
            "file_name",
            "size(names) AS field_count",
            "label_added",
            "size(names) - size(given) AS empty_names",
            "size(given) - size(array_distinct(given)) AS repeated_names",
            "0L AS lines",
        )
    )
    # Union the files with the field count histogram so that running sums give the line counts for
    # all files at once. The window spans only one row per file and per distinct field count.
    frames = {
        "lines_equal": "CURRENT ROW AND CURRENT ROW",
        "lines_shorter": "UNBOUNDED PRECEDING AND 1 PRECEDING",
        "lines_longer": "1 FOLLOWING AND UNBOUNDED FOLLOWING",
    }
    window_sums = (
        f"coalesce(sum(lines) OVER (ORDER BY field_count RANGE BETWEEN {frame}), 0) AS {name}"
        for name, frame in frames.items()
    )
    is_usable = "empty_names = 0 AND repeated_names = 0 AND lines_equal > lines_shorter + lines_longer"
    return (
        candidates.unionByName(count_fields(lines, separator), allowMissingColumns=True)
        .selectExpr(
            "file_name",
            "field_count AS name_count",
            "label_added",
            "empty_names",
            "repeated_names",
            *window_sums,
        )
        .filter("file_name IS NOT NULL")
        .selectExpr("*", f"{is_usable} AS usable")
    )


def audit_labels(
    df: DataFrame,
    layout: Layout,
    negative: str = labels.NEGATIVE,
    positive: str = labels.POSITIVE,
) -> DataFrame:
    """Report the class each raw label maps to. Any value other than the two expected labels is ``suspect``."""
    label_counts = (
        df.groupBy(F.expr(f"CAST({layout.label_sql} AS STRING) AS raw_label"))
        .count()
        .selectExpr(
            "raw_label",
            f"{labels.binary_class('raw_label', negative)} AS class",
            "count AS row_count",
        )
    )
    class_counts = label_counts.groupBy("class").agg(
        F.expr("sum(row_count) AS class_rows")
    )
    return label_counts.join(F.broadcast(class_counts), "class").selectExpr(
        "raw_label",
        "class",
        "row_count",
        "row_count / class_rows AS class_share",
        f"coalesce(raw_label NOT IN ({sql.text(negative)}, {sql.text(positive)}), true) AS suspect",
    )


def check_scaled_table(df: DataFrame, layout: Layout) -> DataFrame:
    """Check that all features and the label are non-null, finite, within [0, 1] and not constant."""
    names = [*layout.features, layout.label]
    values = explode_features(df, numbers.vector(names)).selectExpr(
        "*", f"{numbers.finite_or_null('value')} AS number"
    )
    count_exprs = {
        "null_count": "count(*) - count(value)",
        "non_finite": "count(value) - count(number)",
        "out_of_range": "count_if(number < 0 OR number > 1)",
    }
    return (
        aggregate_features(
            values, names, count_exprs, {"varies": "min(number) < max(number)"}
        )
        .selectExpr(
            "feature AS column_name", *count_exprs, "varies IS NOT TRUE AS is_constant"
        )
        .selectExpr(
            "*",
            "null_count + non_finite + out_of_range = 0 AND NOT is_constant AS passed",
        )
    )


def audit_saved_search(
    weighted_df: DataFrame, layout: Layout, threshold: float
) -> DataFrame:
    """Count, per feature, the anomalies in packed ``cells`` that would distort a resumed search or a ranking.

    Among ``complete`` cells, counts search intervals that are ``inverted`` or exclude the target (``lost_target``),
    results that differ from weight times value (``stale_res``), and results equal to the threshold (``exact_hits``).
    """
    is_complete = " AND ".join(f"cell.{name} IS NOT NULL" for name in cells.CELL_FIELDS)
    cells_df = explode_cells(weighted_df, layout).selectExpr(
        "position",
        "cell",
        f"{is_complete} AS whole",
        f"{cells.converged_weight('cell.value', sql.double(threshold))} AS target",
    )
    checks = {
        "inverted": "cell.min > cell.max",
        "lost_target": "(target < least(cell.min, cell.max) OR target > greatest(cell.min, cell.max))",
        "stale_res": "cell.res != cell.weight * cell.value",
        "exact_hits": f"cell.res = {sql.double(threshold)}",
    }
    count_exprs = {"complete": "count_if(whole)", "incomplete": "count_if(NOT whole)"}
    count_exprs |= {
        name: f"count_if(whole AND {condition})" for name, condition in checks.items()
    }
    width_agg = {"mean_width": "avg(IF(whole, abs(cell.max - cell.min), NULL))"}
    return aggregate_features(
        cells_df, layout.features, count_exprs, width_agg
    ).selectExpr("feature", *count_exprs, *width_agg)


def profile_features(df: DataFrame, layout: Layout) -> DataFrame:
    """Estimate ``distinct_values`` for all features and quantiles for numeric ones, using mergeable sketches."""

    def build_sketches(values: DataFrame, *extra_aggs: str) -> DataFrame:
        hll_expr = f"hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}) AS distinct_sketch"
        grouped = values.selectExpr(
            "*", f"spark_partition_id() % {MERGE_GROUPS} AS part"
        ).groupBy("position", "part")
        return grouped.agg(*map(F.expr, ["count(*) AS filled", hll_expr, *extra_aggs]))

    count_exprs = {
        "filled": "sum(filled)",
        "distinct_values": "hll_sketch_estimate(hll_union_agg(distinct_sketch))",
    }
    text_values = explode_features(df, text_array(layout)).filter("value IS NOT NULL")
    text_stats = aggregate_features(
        build_sketches(text_values), layout.texts, count_exprs
    )

    finite_values = explode_features(df, numbers.vector(layout.numbers)).filter(
        numbers.is_finite("value")
    )
    sketches = build_sketches(
        finite_values.selectExpr("position", "value + 0D AS value"),
        f"{_quantile_sketch_expr('value')} AS sketch",
    )
    merge_agg = {"sketch": f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"}
    numeric_stats = aggregate_features(sketches, layout.numbers, count_exprs, merge_agg)
    return numeric_stats.unionByName(text_stats, allowMissingColumns=True).selectExpr(
        "feature", *count_exprs, *_quantile_exprs()
    )


def row_score_quantiles(packed_df: DataFrame, layout: Layout) -> DataFrame:
    """Estimate per-class quantiles of the row score, the mean feature value of a complete row."""
    row_sums = value_sums(filter_by_class(packed_df, layout, 0, 1), layout)
    return (
        row_sums.selectExpr(layout.label_sql, f"value_sum / {layout.width} AS score")
        .groupBy(layout.label_sql)
        .agg(
            *map(
                F.expr,
                [
                    "count(score) AS row_count",
                    "max(score) AS max_score",
                    f"{_quantile_sketch_expr('score')} AS sketch",
                ],
            )
        )
        .filter("row_count > 0")
        .selectExpr(layout.label_sql, "row_count", "max_score", *_quantile_exprs())
    )


def _quantile_sketch_expr(value: str) -> str:
    return f"kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE})"


def _quantile_exprs() -> list[str]:
    return [
        f"kll_sketch_get_quantile_double(sketch, {sql.double(rank)}) AS {name}"
        for name, rank in QUANTILES.items()
    ]
