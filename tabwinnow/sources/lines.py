"""Read text files as DataFrames with one row per line."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwinnow.errors import DataError
from tabwinnow.functions import sql
from tabwinnow.sources.tables import repartition_small_input, stream_files
from tabwinnow.sources.workspace import checkpoint_with_metrics

LINE_SCHEMA = "line_id bigint, file_name string, line string"

# U+FFFF is a Unicode noncharacter that should never appear in text, so as a separator it leaves lines unsplit.
NO_SEPARATOR = chr(0xFFFF)
WHOLE_LINE_OPTIONS = {"sep": NO_SEPARATOR, "quote": ""}

# Maximum number of split offsets to broadcast: about 200 MB, covering 500 TB at Spark's default split size.
MAX_BROADCAST_SPLITS = 4_000_000

SPLITS_CHANGED_MESSAGE = "the files were split anew while they were read; set spark.sql.files.minPartitionNum to prevent that"


@dataclass(frozen=True)
class LineSource:
    """A source of text lines with columns ``line_id``, ``file_name`` and ``line``.

    Reads plain text files or, if ``archived``, a Parquet table with those columns, where rows with
    the same ``line_id`` are duplicates. An archive of files with headers also has ``line_no``, the
    zero-based line number within each file.

    For plain files, a line's ID depends only on the file and the line's position in it, so random
    draws keyed by the ID are reproducible regardless of how Spark splits the files.
    """

    path: str
    archived: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines from headerless files."""
        if self.archived:
            return repartition_small_input(
                spark.read.schema(LINE_SCHEMA).parquet(self.path), "line_id", self.path
            )
        return _add_sequential_line_ids(
            spark.read.schema("line string").text(self.path)
        )

    def read_distinct(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but deduplicated to one row per ``line_id``."""
        return self.read(spark).distinct() if self.archived else self.read(spark)

    def read_headed(self, spark: SparkSession) -> tuple[str, DataFrame]:
        """Read files that each start with a header, returning the first header and all data lines."""
        if self.archived:
            df = spark.read.schema(f"{LINE_SCHEMA}, line_no int").parquet(self.path)
            header = self._header_in(
                df.filter("line_no = 0").orderBy("line_id").selectExpr("line").first()
            )
            return header, repartition_small_input(
                df.filter("line_no > 0").drop("line_no"), "line_id", self.path
            )
        # Spark's CSV reader skips each file's header and logs a warning if it differs from the expected one.
        reader = spark.read.options(header=True, **WHOLE_LINE_OPTIONS)
        header = self._header_in(reader.csv(self.path).columns)
        return header, _add_sequential_line_ids(
            reader.csv(self.path, StructType().add(header, "string"))
        )

    def stream(self, spark: SparkSession, files_per_batch: int) -> DataFrame:
        """Read lines from headerless files as a streaming DataFrame."""
        if self.archived:
            return stream_files(
                spark, self.path, "parquet", LINE_SCHEMA, files_per_batch
            )
        # With multiLine, Spark's CSV reader reads each file sequentially from the start instead of splitting it.
        lines = stream_files(
            spark,
            self.path,
            "csv",
            "line string",
            files_per_batch,
            multiLine=True,
            **WHOLE_LINE_OPTIONS,
        )
        return _add_hashed_line_ids(lines)

    def _header_in(self, header_row: Sequence[str] | None) -> str:
        if not header_row:
            raise DataError(f"{self.path} holds no header line")
        return header_row[0]


def _add_sequential_line_ids(df: DataFrame) -> DataFrame:
    """Assign consecutive zero-based IDs to the lines of a file scan, ordered by file path and position.

    A first pass counts the lines in each split. Within a split, ``monotonically_increasing_id`` gives the position.
    """
    lines = df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, spark_partition_id()) AS split",
        "monotonically_increasing_id() AS running_id",
        f"{sql.quote(df.columns[0])} AS line",
    )
    counts_df = lines.groupBy("split", "file_name", "split_start").agg(
        F.expr("count(*) AS lines"), F.expr("max(running_id) AS last_id")
    )
    offset_expr = (
        "sum(lines) OVER (ORDER BY file_name, split_start) - 1 - last_id AS shift"
    )
    offsets_df, num_splits = checkpoint_with_metrics(
        counts_df.selectExpr("split", offset_expr), "count(*)"
    )
    if num_splits <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    line_id_expr = f"running_id + coalesce(shift, raise_error({sql.text(SPLITS_CHANGED_MESSAGE)})) AS line_id"
    return lines.join(offsets_df, "split", "left").selectExpr(
        line_id_expr, "file_name", "line"
    )


def _add_hashed_line_ids(df: DataFrame) -> DataFrame:
    """Assign IDs to the lines of unsplit files by hashing the path and line number. No text leaves the JVM."""

    @F.arrow_udf("bigint")
    def line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash, last_number = None, -1
        for batch in batches:
            hashes = batch.to_numpy()
            indices = np.arange(len(batch))
            file_start = -1 - last_number if hashes[0] == last_hash else 0
            numbers = indices - np.maximum.accumulate(
                np.where(np.diff(hashes, prepend=hashes[0]), indices, file_start)
            )
            last_hash, last_number = hashes[-1], numbers[-1]
            yield pa.array(numbers)

    lines = df.selectExpr("_metadata.file_path AS file_name", "line")
    # Line numbers depend on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    line_number = line_numbers.asNondeterministic()(F.xxhash64("file_name"))
    return lines.select(F.xxhash64("file_name", line_number).alias("line_id"), "*")
