"""Read labelled points with columns ``point_id`` (a unique integer), ``label`` and ``features`` (an array)."""

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tabwinnow.errors import DataError
from tabwinnow.functions import numbers, sql
from tabwinnow.limits import KIB
from tabwinnow.sources.tables import repartition_small_input

# Keep tasks small: the nearest-neighbour search for a query point costs far more than reading it.
PROBE_BYTES_PER_TASK = 64 * KIB


@dataclass(frozen=True)
class PointSource:
    """A Parquet table with ``label``, ``features`` (arrays or Spark ML vectors) and an ID column named by ``key``.

    A point is valid if it has exactly ``dimensions`` finite features and a finite label. The point
    operators expect only valid points.
    """

    path: str
    dimensions: int
    key: str = "point_id"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the valid points."""
        return self._read_all(spark).filter(self._is_usable(labelled=True))

    def read_spread(self, spark: SparkSession) -> DataFrame:
        """Read the valid points, repartitioning small inputs for multi-pass workloads."""
        return repartition_small_input(self.read(spark), "point_id", self.path)

    def read_counted(self, spark: SparkSession) -> tuple[DataFrame, int, int]:
        """Return the valid points along with the valid and invalid row counts."""
        points_df = self._read_all(spark)
        is_valid = self._is_usable(labelled=True)
        valid_count, total_count = points_df.selectExpr(
            f"count_if({is_valid})", "count(*)"
        ).collect()[0]
        return points_df.filter(is_valid), valid_count, total_count - valid_count

    def read_probes(self, spark: SparkSession, labelled: bool = True) -> DataFrame:
        """Read the query points to classify. Labels are validated only if ``labelled`` is true."""
        valid_df = self._read_all(spark).filter(self._is_usable(labelled))
        return repartition_small_input(
            valid_df, "point_id", self.path, PROBE_BYTES_PER_TASK
        )

    def shared_dimensions(self, other: "PointSource") -> int:
        if self.dimensions != other.dimensions:
            raise DataError(
                f"vectors of {self.dimensions} and of {other.dimensions} features cannot be compared"
            )
        return self.dimensions

    def _read_all(self, spark: SparkSession) -> DataFrame:
        df = spark.read.parquet(self.path)
        if not isinstance(df.schema["features"].dataType, ArrayType):
            df = df.withColumn("features", vector_to_array("features"))
        return df.selectExpr(
            f"CAST({sql.quote(self.key)} AS BIGINT) AS point_id",
            "CAST(label AS DOUBLE) + 0D AS label",
            "CAST(features AS ARRAY<DOUBLE>) AS features",
        )

    def _is_usable(self, labelled: bool) -> str:
        has_valid_features = (
            f"size(features) = {self.dimensions} AND {numbers.all_finite('features')}"
        )
        return (
            f"{has_valid_features} AND {numbers.is_finite('label')}"
            if labelled
            else has_valid_features
        )
