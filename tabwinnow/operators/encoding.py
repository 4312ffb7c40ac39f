"""Frequency-based index encoding for text features.

Strings are matched exactly: case, whitespace and Unicode normalization form are significant, and the empty
string is a valid category. Indexes are zero-based per feature and ordered by descending (``frequent``) or
ascending (``rare``) frequency, with ties broken by code point order. The dictionary is kept as a DataFrame,
so feature cardinality is not limited.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwinnow import limits
from tabwinnow.functions import draws, sql
from tabwinnow.layout import Layout
from tabwinnow.operators.columns import explode_features, feature_name, replace_columns
from tabwinnow.operators.lookup import ENTRY_BYTES, Lookup, apply_lookups
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics

SORT_ORDERS = {"frequent": F.desc, "rare": F.asc}
CATEGORY_BYTES_EXPR = f"octet_length(category) + {ENTRY_BYTES}"

# Features within these cardinality and category size limits are encoded with a map literal instead of a join.
INLINE_CATEGORIES = 64
INLINE_CATEGORY_BYTES = 4096


def text_array(layout: Layout) -> str:
    """Return a SQL expression that combines the text features into one array."""
    return f"CAST({sql.array(map(sql.quote, layout.texts))} AS ARRAY<STRING>)"


def category_counts(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``row_count`` of each non-null ``category`` of each text ``feature``."""
    return (
        explode_features(df, text_array(layout))
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
        .selectExpr(
            f"{feature_name(layout.texts)} AS feature",
            "value AS category",
            "count AS row_count",
        )
    )


def build_dictionary(
    counts: DataFrame, orders: Sequence[str] = tuple(SORT_ORDERS)
) -> DataFrame:
    """Add ``frequent_index``, ``rare_index`` or both to category counts."""
    dictionary, size_bytes = checkpoint_with_metrics(
        counts, f"coalesce(sum({CATEGORY_BYTES_EXPR}), 0)"
    )
    fits_in_task = size_bytes <= limits.TASK_BYTES.of(counts.sparkSession)
    add_index = _index_with_window if fits_in_task else _index_with_range_sort
    for order in orders:
        dictionary = add_index(
            dictionary, [SORT_ORDERS[order]("row_count"), "category"], f"{order}_index"
        )
    return dictionary


def _index_with_window(
    entries: DataFrame, order: list[Column | str], name: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("feature").orderBy(*order))
    return entries.coalesce(1).withColumn(name, row_number - 1.0)


def _index_with_range_sort(
    entries: DataFrame, order: list[Column | str], name: str
) -> DataFrame:
    """Index entries with a range-partitioned sort, since a window would send an entire feature to one task.

    Rows are numbered within each partition, then offset to give consecutive indexes per feature. The
    offsets table needs at most one row per partition plus one per feature.
    """
    sorted_df = entries.orderBy("feature", *order)
    numbered = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    id_ranges = numbered.groupBy("feature", "part").agg(
        F.expr("min(place) AS start"), F.expr("count(*) AS length")
    )
    preceding_count = "sum(length) OVER (PARTITION BY feature ORDER BY part) - length"
    offsets = id_ranges.selectExpr(
        "feature", "part", f"{preceding_count} - start AS shift"
    )
    with_offsets = numbered.join(F.broadcast(offsets), ["feature", "part"])
    return with_offsets.selectExpr(
        *entries.columns, f"CAST(place + shift AS DOUBLE) AS {name}"
    )


class CategoryIndexer:
    """Encodes text features using a category dictionary and one of its sort orders.

    Only the size and first few categories of each feature's dictionary are collected to the driver. If that
    covers all of a feature's categories, it is encoded with a map literal; otherwise with a lookup join.
    """

    def __init__(self, dictionary: DataFrame, order: str = "frequent"):
        self.dictionary = dictionary
        self.index = f"{order}_index"
        inline = f"{self.index} < {INLINE_CATEGORIES} AND octet_length(category) <= {INLINE_CATEGORY_BYTES}"
        summaries = dictionary.groupBy("feature").agg(
            F.expr("count(*) AS categories"),
            F.expr(f"sum({CATEGORY_BYTES_EXPR}) AS size_bytes"),
            F.expr(
                f"sort_array(collect_list(IF({inline}, struct({self.index}, category), NULL))).category AS head"
            ),
        )
        self._summaries = {summary.feature: summary for summary in summaries.collect()}

    def categories(self, feature: str) -> int:
        return self._summaries[feature].categories if feature in self._summaries else 0

    def apply(self, df: DataFrame, layout: Layout) -> tuple[DataFrame, Layout]:
        """Replace each text column with its category index. Null and unseen values become null."""
        inline_exprs, lookups = {}, []
        for name in layout.texts:
            summary = self._summaries.get(name)
            if summary is None:
                inline_exprs[name] = sql.double(None)
            elif len(summary.head) == summary.categories:
                pairs = ", ".join(
                    f"{sql.text(category)}, {index}D"
                    for index, category in enumerate(summary.head)
                )
                inline_exprs[name] = f"map({pairs})[{sql.quote(name)}]"
            else:
                subset = self.dictionary.filter(f"feature = {sql.text(name)}")
                counts = (
                    subset.selectExpr("category", "row_count")
                    if df.isStreaming
                    else None
                )
                lookups.append(
                    Lookup(
                        name,
                        name,
                        subset.selectExpr("category", self.index),
                        summary.size_bytes,
                        counts,
                    )
                )
        return replace_columns(
            apply_lookups(df, lookups, layout.key), inline_exprs
        ), replace(layout, texts=())


def index_by_frequency(
    df: DataFrame, layout: Layout, order: str = "frequent"
) -> tuple[DataFrame, Layout]:
    """Build a frequency dictionary from ``df`` and use it to encode the text features of ``df``."""
    return CategoryIndexer(
        build_dictionary(category_counts(df, layout), [order]), order
    ).apply(df, layout)


def index_keeping_originals(
    df: DataFrame, layout: Layout, order: str
) -> tuple[DataFrame, Layout]:
    """Apply :func:`index_by_frequency`, keeping the original strings as an array in the last passthrough column."""
    originals_col = sql.unique_name("originals", df.columns)
    with_originals = df.selectExpr("*", f"{text_array(layout)} AS {originals_col}")
    return index_by_frequency(
        with_originals, replace(layout, carry=(*layout.carry, originals_col)), order
    )


def weighted_text_cells(
    df: DataFrame, layout: Layout, order: str = "rare", seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Return one row per text cell with its ``original`` text, its index as ``value`` and an initial ``weight``.

    The weight matches the one :func:`~tabwinnow.operators.weighting.init_cells` assigns to the same cell.
    """
    indexed, indexed_layout = index_keeping_originals(df, layout, order)
    originals_col = indexed_layout.carry[-1]
    positions = sql.array(str(layout.features.index(name)) for name in layout.texts)
    cells = explode_features(
        indexed, sql.array(map(sql.quote, layout.texts)), layout.key_sql, originals_col
    )
    return cells.filter("position IS NOT NULL").selectExpr(
        layout.key_sql,
        f"{feature_name(layout.texts)} AS feature",
        f"{originals_col}[position] AS original",
        "CAST(value AS DOUBLE) AS value",
        f"{draws.uniform(seed, 'weight', layout.key_sql, f'{positions}[position]')} AS weight",
    )
