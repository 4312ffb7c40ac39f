"""Construction and validation of labelled points; see :mod:`tabwinnow.sources.points`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import numbers
from tabwinnow.layout import Layout

POINT_COLUMNS = ["point_id", "label", "features"]


def point_bytes(dimensions: int) -> int:
    """Return the in-memory size of a point in bytes, including its id, label and overhead."""
    return 8 * (dimensions + 4)


def is_complete(layout: Layout) -> str:
    """Return a SQL predicate for packed rows that are valid points: a non-null label and only finite features."""
    return f"coalesce({layout.label_sql} IS NOT NULL AND {numbers.all_finite('features')}, false)"


def labeled_vectors(packed: DataFrame, layout: Layout) -> DataFrame:
    """Select the key, ``label`` and ``features`` from the complete rows of a packed table."""
    complete_df = packed.filter(is_complete(layout))
    return complete_df.selectExpr(
        layout.key_sql, f"CAST({layout.label_sql} AS DOUBLE) AS label", "features"
    )


def find_label_conflicts(points: DataFrame) -> DataFrame:
    """Return one row per vector with conflicting labels, including its count of unavoidable classification errors."""
    per_label = points.groupBy("features", "label").agg(
        F.expr("count(*) AS copies"), F.expr("min(point_id) AS first_copy")
    )
    per_vector = per_label.groupBy("features").agg(
        F.expr("min(first_copy) AS first_point_id"),
        F.expr("sum(copies) AS point_count"),
        F.expr("count(*) AS label_count"),
        F.expr("min(struct(-copies, label)).label AS majority_label"),
        F.expr("sum(copies) - max(copies) AS unavoidable_errors"),
    )
    return per_vector.filter("label_count > 1").drop("features")
