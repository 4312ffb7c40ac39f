"""Feature statistics for normalization, in a form that can be merged across incremental loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import numbers, sql
from tabwinnow.layout import Layout
from tabwinnow.operators.columns import explode_features, feature_list, feature_name
from tabwinnow.operators.encoding import build_dictionary, category_counts


@dataclass(frozen=True)
class Statistics:
    """The ``ranges`` of the numeric features and the value counts (``categories``) of the categorical features."""

    ranges: DataFrame
    categories: DataFrame

    @classmethod
    def of(cls, table: DataFrame, layout: Layout) -> "Statistics":
        return cls(numeric_ranges(table, layout), category_counts(table, layout))

    def merge(self, other: "Statistics") -> "Statistics":
        """Return the combined statistics of both datasets."""
        categories = self.categories.unionByName(other.categories).groupBy(
            "feature", "category"
        )
        return Statistics(
            _merge_ranges(self.ranges.unionByName(other.ranges)),
            categories.agg(F.expr("sum(row_count) AS row_count")),
        )


def numeric_ranges(table: DataFrame, layout: Layout) -> DataFrame:
    """Compute the count (``filled``), ``min_value`` and ``max_value`` of each numeric feature's finite values."""
    values = explode_features(table, numbers.vector(layout.numbers))
    # Adding 0 turns -0.0 into 0.0.
    return (
        values.filter(numbers.is_finite("value"))
        .groupBy("position")
        .agg(
            F.expr("count(*) AS filled"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            f"{feature_name(layout.numbers)} AS feature",
            "filled",
            "low + 0D AS min_value",
            "high + 0D AS max_value",
        )
    )


def _merge_ranges(ranges: DataFrame, *passthrough_cols: str) -> DataFrame:
    return ranges.groupBy("feature").agg(
        F.expr("coalesce(sum(filled), 0) AS filled"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
        *(F.expr(f"max({name}) AS {name}") for name in passthrough_cols),
    )


def describe_features(statistics: Statistics, layout: Layout) -> DataFrame:
    """Return one row per ``feature`` with its ``position``, ``kind`` and count of non-missing values (``filled``).

    A ``number`` feature has ``min_value`` and ``max_value``. A ``text`` feature has its distinct count,
    ``categories``, and its most frequent value, ``top_category``.
    """
    category_stats = statistics.categories.groupBy("feature").agg(
        F.expr("sum(row_count) AS filled"),
        F.expr("count(*) AS categories"),
        F.expr("min(struct(-row_count, category)).category AS top_category"),
    )
    combined = feature_list(category_stats.sparkSession, layout.features)
    for stats_df in (statistics.ranges, category_stats):
        combined = combined.unionByName(stats_df, allowMissingColumns=True)
    is_text = f"array_contains(CAST({sql.array(map(sql.text, layout.texts))} AS ARRAY<STRING>), feature)"
    return _merge_ranges(combined, "position", "categories", "top_category").selectExpr(
        "feature",
        "position",
        f"IF({is_text}, 'text', 'number') AS kind",
        "filled",
        "min_value",
        "max_value",
        f"IF({is_text}, coalesce(categories, 0), NULL) AS categories",
        "top_category",
    )


def feature_ranges(statistics: Statistics, layout: Layout) -> DataFrame:
    """Return the range of every feature. For a categorical feature, this is the range of its category indexes."""
    return describe_features(statistics, layout).selectExpr(
        "feature",
        "position",
        "kind",
        "filled",
        "IF(categories > 0, 0D, min_value) AS min_value",
        "IF(categories > 0, categories - 1D, max_value) AS max_value",
    )


def compare_statistics(
    old: Statistics, merged: Statistics, layout: Layout
) -> DataFrame:
    """Report, for each feature, whether rows normalized with the ``old`` statistics are now ``stale``.

    A feature is stale if its minimum or maximum has changed or an existing category has a different index.
    """

    def build_category_indexes(statistics: Statistics, alias: str) -> DataFrame:
        dictionary = build_dictionary(statistics.categories, ["frequent"])
        return dictionary.selectExpr(
            "feature", "category", f"frequent_index AS {alias}"
        )

    category_changes = (
        build_category_indexes(merged, "merged_index")
        .join(build_category_indexes(old, "old_index"), ["feature", "category"], "left")
        .groupBy("feature")
        .agg(
            F.expr("count_if(old_index IS NULL) AS new_categories"),
            F.expr("count_if(old_index != merged_index) AS moved_categories"),
        )
    )
    old_ranges = feature_ranges(old, layout).selectExpr(
        "feature", "min_value AS old_min", "max_value AS old_max"
    )
    merged_ranges = feature_ranges(merged, layout).selectExpr(
        "feature", "min_value AS merged_min", "max_value AS merged_max", "filled"
    )
    same_range = "old_min <=> merged_min AND old_max <=> merged_max"
    return (
        old_ranges.join(merged_ranges, "feature")
        .join(category_changes, "feature", "left")
        .fillna(0, ["new_categories", "moved_categories"])
        .selectExpr("*", f"NOT ({same_range}) OR moved_categories > 0 AS stale")
    )
