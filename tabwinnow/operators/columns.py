"""Rename, select, pack and unpack columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.errors import DataError
from tabwinnow.functions import labels, numbers, sql
from tabwinnow.layout import Layout
from tabwinnow.sources.names import validate_names


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise DataError(f"there are {len(names)} names for {len(df.columns)} columns")
    validate_names(names)
    return df.toDF(*names)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace any number of columns in a single projection, preserving column order."""
    quoted = {name: sql.quote(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"{expressions[name]} AS {column}" if name in expressions else column
            for name, column in quoted.items()
        )
    )


def select_features(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's features along with the key, passthrough columns and label."""
    return df.selectExpr(*layout.around(*map(sql.quote, layout.features)))


def filter_by_class(df: DataFrame, layout: Layout, *classes: int) -> DataFrame:
    """Keep only rows whose label is one of the given classes."""
    return df.filter(
        f"{layout.label_sql} IN ({', '.join(str(int(value)) for value in classes)})"
    )


def binarize_label(
    df: DataFrame,
    layout: Layout,
    negative: str = labels.NEGATIVE,
    positive: str | None = None,
) -> DataFrame:
    """Encode the label as 0 or 1; see :func:`~tabwinnow.functions.labels.binary_class`."""
    return df.withColumn(
        layout.label, F.expr(labels.binary_class(layout.label_sql, negative, positive))
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def pack_features(df: DataFrame, layout: Layout) -> DataFrame:
    """Pack numeric feature columns into the array column ``features``."""
    if layout.texts:
        raise DataError(f"the features {list(layout.texts)} are text; index them first")
    return df.selectExpr(
        *layout.around(f"{numbers.vector(layout.features)} AS features")
    )


def unpack_features(
    packed_df: DataFrame, layout: Layout, column: str = "features"
) -> DataFrame:
    """Expand an array column into one column per feature, preserving column order."""
    index = packed_df.columns.index(column)
    before = packed_df.columns[:index]
    after = packed_df.columns[index + 1 :]
    validate_names([*before, *layout.features, *after])
    features = (
        f"{column}[{position}] AS {sql.quote(name)}"
        for position, name in enumerate(layout.features)
    )
    return packed_df.selectExpr(
        *map(sql.quote, before), *features, *map(sql.quote, after)
    )


def explode_features(df: DataFrame, array_expr: str, *keep_cols: str) -> DataFrame:
    """Explode a non-empty array into one row per element, with ``keep_cols`` followed by ``position`` and ``value``.

    The array is built in a separate projection so that a wide input does not disable whole-stage code
    generation for the explode and the following aggregate. The outer explode avoids the inferred non-empty
    filter, which would make Spark build every array twice.
    """
    arrays_df = df.selectExpr(*keep_cols, f"{array_expr} AS items")
    return arrays_df.selectExpr(
        *keep_cols, "posexplode_outer(items) AS (position, value)"
    )


def feature_name(names: Sequence[str]) -> str:
    """Return a SQL expression that looks up the feature name by ``position``."""
    return f"CAST({sql.array(map(sql.text, names))} AS ARRAY<STRING>)[position]"


def feature_list(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row per ``feature``, with its ``position``."""
    columns = {
        "feature": pa.array(names, pa.string()),
        "position": pa.array(range(len(names)), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def aggregate_features(
    values: DataFrame,
    names: Sequence[str],
    zero_filled_aggs: dict[str, str],
    nullable_aggs: dict[str, str] | None = None,
) -> DataFrame:
    """Aggregate exploded values into one row per ``feature``, including features with no values.

    For a feature with no values, ``zero_filled_aggs`` are 0 and ``nullable_aggs`` are null.
    """
    agg_exprs = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {**zero_filled_aggs, **(nullable_aggs or {})}.items()
    ]
    feature_stats = values.groupBy("position").agg(*agg_exprs)
    features_df = feature_list(values.sparkSession, names)
    return features_df.join(F.broadcast(feature_stats), "position", "left").fillna(
        0, list(zero_filled_aggs)
    )
