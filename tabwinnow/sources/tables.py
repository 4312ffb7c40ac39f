"""Batch and streaming readers for typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwinnow.functions import sql
from tabwinnow.layout import Layout
from tabwinnow.limits import KIB, MIB
from tabwinnow.session import get_size_setting, read_with_settings
from tabwinnow.sources.storage import get_capped_size, is_file

DEFAULT_KEY_COLUMNS = ("row_id", "line_id")

# Spark's minimum file split size under the default settings.
MIN_SPLIT_BYTES = 4 * MIB

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


@dataclass(frozen=True)
class TableSource:
    """A labelled Parquet table and the roles of its columns; see :class:`~tabwinnow.layout.Layout`.

    ``key`` defaults to ``row_id`` or ``line_id``, as written by the jobs. If the table has neither, a ``row_id``
    is generated from each row's file path and row index, which is stable across reads as long as the files are
    not moved. ``where`` is a SQL predicate that filters the rows.
    """

    path: str
    key: str | None = None
    label: str = "class"
    carry: tuple[str, ...] = ()
    where: str | None = None

    def read(self, spark: SparkSession) -> tuple[DataFrame, Layout]:
        return self._prepare(spark.read.parquet(self.path))

    def stream(
        self, spark: SparkSession, files_per_batch: int, split_bytes: int | None = None
    ) -> tuple[DataFrame, Layout]:
        """Read the table as a stream, inferring the schema from the existing files.

        ``split_bytes``, if given, limits the bytes read per task, rounded to whole row groups.
        """
        schema = spark.read.parquet(self.path).schema

        def read_stream(session: SparkSession) -> DataFrame:
            return self._keyed(
                stream_files(session, self.path, "parquet", schema, files_per_batch)
            )[0]

        settings = get_split_settings(spark, split_bytes) if split_bytes else {}
        return self._prepare(
            read_with_settings(spark, settings, read_stream)
            if settings
            else read_stream(spark)
        )

    def _keyed(self, df: DataFrame) -> tuple[DataFrame, str]:
        key = self.key or next(
            (name for name in DEFAULT_KEY_COLUMNS if name in df.columns), None
        )
        if key is None:
            key = DEFAULT_KEY_COLUMNS[0]
            df = df.selectExpr(
                f"xxhash64(_metadata.file_path, _metadata.row_index) AS {key}", "*"
            )
        return df, key

    def _prepare(self, df: DataFrame) -> tuple[DataFrame, Layout]:
        df, key = self._keyed(df)
        layout = Layout.of(df, key, self.label, self.carry)
        return (df.filter(self.where) if self.where else df), layout


def get_split_settings(spark: SparkSession, split_bytes: int) -> dict[str, str]:
    """Return any settings needed to cap splits at ``split_bytes`` while packing as many small files per split."""
    current_split_bytes = get_size_setting(spark, SPLIT_SIZE_SETTING)
    if current_split_bytes <= split_bytes:
        return {}
    open_cost = (
        get_size_setting(spark, OPEN_COST_SETTING) * split_bytes // current_split_bytes
    )
    return {SPLIT_SIZE_SETTING: str(split_bytes), OPEN_COST_SETTING: str(open_cost)}


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int,
    **options,
) -> DataFrame:
    """Create a file stream from a folder, a glob or a single file."""
    parent, slash, name = path.rpartition("/")
    # Spark can only stream from a single file if its path is a glob.
    source_path = f"{parent}{slash}{{{name}}}" if is_file(spark, path) else path
    return spark.readStream.load(
        source_path, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
    )


def repartition_small_input(
    df: DataFrame, key: str, path: str, bytes_per_task: int = 256 * KIB
) -> DataFrame:
    """Repartition a small input at ``path`` across more cores, ahead of work that costs far more than the read.

    Spark splits files by size alone, so parsing or searching a few megabytes would run on a single core.
    An input that already has enough splits is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_capped_size(df.sparkSession, path, num_cores * MIN_SPLIT_BYTES)
    num_partitions = min(num_cores, input_bytes // bytes_per_task)
    num_splits = input_bytes // MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_partitions, sql.quote(key))
        if num_partitions >= 2 * num_splits
        else df
    )
