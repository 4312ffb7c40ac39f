"""Streams that append to a Parquet table. The file sink's metadata log commits each batch exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.functions.labels import NEGATIVE
from tabwinnow.layout import Layout
from tabwinnow.operators import scaling
from tabwinnow.operators.columns import binarize_label
from tabwinnow.operators.encoding import CategoryIndexer
from tabwinnow.operators.sampling import ClassCounts, undersample
from tabwinnow.plans.loading import parse_column_types
from tabwinnow.plans.normalizing import fit_scale, read_fitted_statistics
from tabwinnow.session import CODEGEN_SETTINGS, with_default_settings
from tabwinnow.sources.delimited import parse_lines
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.tables import TableSource, repartition_small_input
from tabwinnow.streaming.pace import StreamTrigger, with_state_partitions

# The deduplication state holds every line ID ever seen and does not fit in memory, so it is kept in RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

NUM_SALTS = 128


def _start_append_stream(
    df: DataFrame, output: str, table_name: str, pace: StreamTrigger
) -> StreamingQuery:
    with with_default_settings(df.sparkSession, CODEGEN_SETTINGS):
        return pace.start(
            df.writeStream.format("parquet").option("path", f"{output}/{table_name}"),
            output,
        )


def _deduplicate_lines(archived_df: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``, returning the ``line_id`` and ``line`` columns.

    Streaming deduplication has no partial aggregation, so all duplicates of a line would be shuffled to one task.
    To avoid that skew, a first stage salts them by file path and row index, and keeps at most ``NUM_SALTS`` of them.
    """
    salt_expr = f"TINYINT(pmod(xxhash64(_metadata.file_path, _metadata.row_index), {NUM_SALTS})) AS salt"
    salted_df = archived_df.selectExpr("line_id", "line", salt_expr).dropDuplicates(
        ["line_id", "salt"]
    )
    return salted_df.drop("salt").dropDuplicates(["line_id"])


def stream_ingest(
    spark: SparkSession,
    lines: LineSource,
    schema: str,
    output: str,
    *,
    separator: str = ",",
    state_partitions: int | None = None,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Parse incoming headerless lines and append them to the ``typed`` table. Fields that fail to cast are null.

    Redelivered archived lines are deduplicated, which requires two IDs of state per line. ``state_partitions``
    is fixed when the query first starts, so choose it for the table's eventual size.
    """
    stream_df = lines.stream(spark, pace.files_per_batch)
    if lines.archived:
        stream_df = _deduplicate_lines(stream_df)
    with with_default_settings(spark, ROCKSDB_STATE_SETTINGS), with_state_partitions(
        spark, state_partitions
    ):
        return _start_append_stream(
            parse_lines(stream_df, parse_column_types(schema), separator),
            output,
            "typed",
            pace,
        )


def stream_balance(
    spark: SparkSession,
    source: TableSource,
    earlier: TableSource,
    output: str,
    *,
    negative: str = NEGATIVE,
    seed: int = DEFAULT_SEED,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Append incoming raw rows to ``balanced``, undersampling negatives by the class ratio of the ``earlier`` table.

    The ratio and seed are saved on the first run and reused for the lifetime of the output folder.
    """
    folder = Folder(spark, output)
    sampling_params = folder.read_note("sampling")
    if sampling_params is None:
        sampling_params = {
            "fraction": ClassCounts.of(*earlier.read(spark)).keep_fraction,
            "seed": seed,
        }
        folder.write_note("sampling", sampling_params)
    stream_df, layout = source.stream(spark, pace.files_per_batch)
    sampled_df = undersample(
        binarize_label(stream_df, layout, negative), layout, **sampling_params
    )
    return _start_append_stream(sampled_df, output, "balanced", pace)


def stream_normalize(
    spark: SparkSession,
    lines: LineSource,
    earlier: TableSource,
    output: str,
    *,
    separator: str = ",",
    negative: str = NEGATIVE,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Append incoming lines to ``normalized``, scaled with statistics fitted on the raw ``earlier`` table.

    Each line contains that table's features followed by the label. The statistics are fitted on the first run,
    saved under ``fit`` and reloaded on every restart.
    """
    if Folder(spark, f"{output}/fit").read_note("report") is None:
        fit_scale(spark, earlier, f"{output}/fit")
    dictionary, ranges_df = read_fitted_statistics(spark, f"{output}/fit")
    ranges = sorted(ranges_df.collect(), key=lambda row: row.position)
    fit = scaling.Fit(
        CategoryIndexer(dictionary),
        {row.feature: (row.min_value, row.max_value) for row in ranges},
    )
    types = {
        row.feature: "string" if row.kind == "text" else "double" for row in ranges
    }
    stream_df = lines.stream(spark, pace.files_per_batch)
    if not pace.every:
        stream_df = repartition_small_input(stream_df, "line_id", lines.path)
    raw_df = parse_lines(stream_df, {**types, earlier.label: "string"}, separator)
    normalized_df, _ = scaling.normalize(
        raw_df, Layout.of(raw_df, "line_id", earlier.label), fit, negative=negative
    )
    return _start_append_stream(normalized_df, output, "normalized", pace)
