"""Streaming upserts into a Parquet table that keeps the latest row per entity.

Parquet files are immutable, and rewriting a large table for every micro-batch would be too expensive. The table
is therefore stored as a few merge-on-read parts. Each part holds the latest rows of a range of batches, and
parts are compacted like carries in a binary counter: after ``n`` batches at most ``log2(n) + 1`` parts are
active, and no row has been written more often than that. All parts share the same bucketing by entity, so the
stream shuffles only incoming rows and compacts parts bucket by bucket. If a bucket is too large for one task
to sort, the rows of the new part are shuffled once, into several tasks per bucket.

In a wide table the feature columns would dominate that shuffle, so they are excluded from it. Full rows are stored in
shards, and the part is an index holding the address and non-feature columns of each entity's latest row. Compaction
copies only the indexed rows and reshuffles their non-feature columns.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabwinnow.errors import OutputError
from tabwinnow.functions import sql
from tabwinnow.limits import TASK_BYTES
from tabwinnow.operators.columns import union_all
from tabwinnow.plans.job import Input, Job, JobResult
from tabwinnow.session import overriding, with_default_settings
from tabwinnow.sources.shards import COPY_SETTINGS, ShardedTable
from tabwinnow.sources.storage import BucketSpec, Folder, fingerprint_files
from tabwinnow.sources.tables import TableSource, get_split_settings
from tabwinnow.streaming.pace import StreamTrigger

# Retain a part for this many batches after compaction replaces it, so that in-flight reads can finish.
GRACE_BATCHES = 5

# A table is wide if it has at least this many feature columns per non-feature column.
WIDE_RATIO = 8


def get_latest_rows(rows: DataFrame, entity: str, order: Sequence[str]) -> DataFrame:
    """Return each entity's last row by ``order`` (nulls first), with ``deliveries`` summed over its rows."""
    value_columns = [
        sql.quote(name) for name in rows.columns if name not in (entity, "deliveries")
    ]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(map(sql.quote, order))})) AS latest"
    merged_df = rows.groupBy(sql.quote(entity)).agg(
        F.expr(latest_expr), F.expr("sum(deliveries) AS deliveries")
    )
    return merged_df.selectExpr(sql.quote(entity), "latest.*", "deliveries")


def _sort_bytes_per_task(spark: SparkSession) -> int:
    """Return the input byte budget per task. A task may hold its rows twice, to sort and to shuffle them."""
    return max(1, TASK_BYTES.of(spark) // 2)


def estimate_bucket_count(spark: SparkSession, stored_bytes: int) -> int:
    """Return a bucket count that uses all cores and keeps each bucket small enough for one task to sort."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(stored_bytes / _sort_bytes_per_task(spark)),
    )


def _bucket_aligned_settings(num_partitions: int) -> dict[str, str]:
    """Return settings for shuffling into ``num_partitions``, which must be a multiple of the bucket count.

    Each task then receives rows from a single bucket and writes them without another sort.
    """
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }


def _part_name(batch_count: int) -> str:
    return f"through-{batch_count:010d}"


def _shard_table_name(part: str) -> str:
    """Return the name of the sharded table that backs a part of a wide table."""
    return f"rows-{part}"


def _part_start_batch(batch_count: int) -> int:
    """Return the zero-based ID of the first batch in the part that ends after ``batch_count`` batches."""
    return batch_count & (batch_count - 1)


def _parts_covering(batch_count: int, after: int = 0) -> Iterator[str]:
    while batch_count > after:
        yield _part_name(batch_count)
        batch_count = _part_start_batch(batch_count)


def _parts_compacted_into(batch_count: int) -> Iterator[str]:
    """Return the names of the parts compacted into the part that ends after ``batch_count`` batches."""
    return _parts_covering(batch_count - 1, after=_part_start_batch(batch_count))


def _read_parts(
    parts_dir: Folder,
    names: Sequence[str],
    metadata: dict,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest row per entity from the named parts of the table described by ``metadata``."""
    schema = StructType.fromJson(metadata["schema"])
    entity = metadata["entity"]
    order = metadata["order"]
    output_columns = list(columns or schema.names)
    sharded_columns = {name.lower() for name in metadata.get("in_shards", ())}
    index_columns = [
        name for name in output_columns if name.lower() not in sharded_columns
    ]
    required_columns = [
        sql.quote(name)
        for name in dict.fromkeys([entity, *order, "deliveries", *index_columns])
    ]

    def merge_parts(part_dfs: Sequence[DataFrame], *tiebreakers: str) -> DataFrame:
        return (
            part_dfs[0]
            if len(part_dfs) == 1
            else get_latest_rows(union_all(part_dfs), entity, [*order, *tiebreakers])
        )

    if index_columns == output_columns:
        # Avoid bucketed reads: Spark 4.1 plans a union of only bucketed scans as bucketed, but does not run it that way.
        result_dfs = [
            merge_parts(
                [
                    parts_dir.read_table(name, schema).selectExpr(*required_columns)
                    for name in names
                ]
            )
        ]
    else:
        sharded_tables = [
            ShardedTable(parts_dir, _shard_table_name(name), schema) for name in names
        ]
        address_schema = sharded_tables[0].address
        origin_column = sql.unique_name("origin", schema.names)
        index_dfs = (
            parts_dir.read_table(name, StructType([*schema, *address_schema]))
            for name in names
        )
        tagged_dfs = [
            df.selectExpr(
                *required_columns, *address_schema.names, f"{n} AS {origin_column}"
            )
            for n, df in enumerate(index_dfs)
        ]
        # The merge is recomputed for each part, so ties between duplicate rows must be broken deterministically.
        latest_df = merge_parts(tagged_dfs, origin_column)
        result_dfs = [
            table.complete(latest_df.filter(f"{origin_column} = {n}"))
            for n, table in enumerate(sharded_tables)
        ]
    return union_all(
        [df.selectExpr(*map(sql.quote, output_columns)) for df in result_dfs]
    )


def stream_upsert(
    spark: SparkSession,
    source: TableSource,
    entity: str,
    time: str,
    output: str,
    *,
    buckets: int | None = None,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Upsert a stream by the key column ``entity``, keeping the row with the latest ``time`` and a row count per key.

    Ties go to the larger row key. Read the table with :func:`read_upserted`. ``buckets`` defaults to the number of
    shuffle partitions and is fixed on the first run; choose it for the table's eventual size, for example with
    :func:`estimate_bucket_count`. A table that outgrows its buckets needs more shuffling, but no more memory per task.
    """
    bytes_per_task = _sort_bytes_per_task(spark)
    stream_df, layout = source.stream(spark, pace.files_per_batch, bytes_per_task)
    stream_df = stream_df.selectExpr(
        sql.quote(entity), f"* EXCEPT ({sql.quote(entity)})", "1L AS deliveries"
    )
    parts_dir = Folder(spark, f"{output}/parts")
    saved_metadata = parts_dir.read_note("table")
    buckets = (
        saved_metadata["buckets"]
        if saved_metadata
        else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    metadata = {
        "entity": entity,
        "order": [time, layout.key],
        "schema": stream_df.schema.jsonValue(),
        "buckets": buckets,
    }
    features = [name for name in layout.features if name not in (entity, time)]
    non_feature_count = len(stream_df.columns) - len(features)
    is_wide = (
        "in_shards" in saved_metadata
        if saved_metadata
        else len(features) >= WIDE_RATIO * non_feature_count
    )
    if is_wide:
        metadata["in_shards"] = (
            saved_metadata["in_shards"] if saved_metadata else features
        )
    if saved_metadata is None:
        parts_dir.write_note("table", metadata)
    elif saved_metadata != metadata:
        raise OutputError(f"{output} holds a table with other columns or another order")
    bucket_spec = BucketSpec(buckets, entity)

    def write_shards(
        name: str, batch_df: DataFrame, parts_to_compact: Sequence[str]
    ) -> DataFrame:
        """Write the batch and the compacted parts to shards, and return the rows with addresses instead of features."""
        batch_parts_dir = Folder(batch_df.sparkSession, parts_dir.path)
        if not parts_dir.table_path(name):
            task_counts = {
                part: ShardedTable(
                    batch_parts_dir, _shard_table_name(part), batch_df.schema
                ).tasks_for(bytes_per_task // 4)
                for part in parts_to_compact
            }
            existing_dfs = [
                _read_parts(batch_parts_dir, [part], metadata).coalesce(
                    task_counts[part]
                )
                for part in parts_to_compact
            ]
            ShardedTable(parts_dir, name, batch_df.schema).write(
                union_all([batch_df, *existing_dfs])
            )
        return (
            ShardedTable(batch_parts_dir, name, batch_df.schema)
            .read()
            .drop(*metadata["in_shards"])
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if parts_dir.table_path(_part_name(batch_id + 1)):
            return
        parts_to_compact = list(_parts_compacted_into(batch_id + 1))
        data_table_names = (
            map(_shard_table_name, parts_to_compact) if is_wide else parts_to_compact
        )
        compaction_bytes = sum(
            fingerprint_files(spark, parts_dir.finished_path(name))["bytes"]
            for name in data_table_names
        )
        num_splits = (
            batch_df.rdd.getNumPartitions() + compaction_bytes // bytes_per_task
        )
        tasks_per_bucket = max(1, round(num_splits / buckets))
        settings = {
            **_bucket_aligned_settings(buckets * tasks_per_bucket),
            **get_split_settings(batch_df.sparkSession, bytes_per_task),
        }
        with overriding(
            batch_df.sparkSession, settings | COPY_SETTINGS if is_wide else settings
        ):
            if is_wide:
                input_dfs = [
                    write_shards(
                        _shard_table_name(_part_name(batch_id + 1)),
                        batch_df,
                        parts_to_compact,
                    )
                ]
            elif parts_to_compact and tasks_per_bucket == 1:
                existing_dfs = [
                    parts_dir.read_bucketed(name, batch_df.schema, bucket_spec)
                    for name in parts_to_compact
                ]
                input_dfs = [
                    get_latest_rows(batch_df, entity, metadata["order"]),
                    *existing_dfs,
                ]
            else:
                batch_parts_dir = Folder(batch_df.sparkSession, parts_dir.path)
                input_dfs = [
                    batch_df,
                    *(
                        batch_parts_dir.read_table(name, batch_df.schema)
                        for name in parts_to_compact
                    ),
                ]
            latest_df = get_latest_rows(union_all(input_dfs), entity, metadata["order"])
            parts_dir.write_table(
                _part_name(batch_id + 1), latest_df, buckets=bucket_spec
            )
        for name in _parts_compacted_into(max(0, batch_id + 1 - GRACE_BATCHES)):
            parts_dir.discard_written(name)
            parts_dir.discard_written(_shard_table_name(name))

    return pace.start(stream_df.writeStream.foreachBatch(upsert_batch), output)


def read_upserted(
    spark: SparkSession, output: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the current snapshot of a :func:`stream_upsert` table. Pass ``columns`` to prune the other columns.

    The features of a wide table are joined to its latest rows, which shuffles them unless the session uses
    :data:`~tabwinnow.sources.shards.COPARTITION_SETTINGS`. :func:`export_upserted` applies these automatically.
    """
    parts_dir = Folder(spark, f"{output}/parts")
    part_ends = (
        int(name.split("-")[1])
        for name in reversed(parts_dir.names())
        if name.startswith("through-")
    )
    batch_count = next(
        (end for end in part_ends if parts_dir.table_path(_part_name(end))), 0
    )
    if not batch_count:
        raise FileNotFoundError(f"{output} holds no finished batch")
    return _read_parts(
        parts_dir,
        list(_parts_covering(batch_count)),
        parts_dir.read_note("table"),
        columns,
    )


def export_upserted(spark: SparkSession, upserted: str, output: str) -> JobResult:
    """Export a snapshot of a ``stream_upsert`` table as a single plain table, ``latest``, for downstream jobs."""
    job = Job(spark, output, "export_upserted", upserted=Input(f"{upserted}/parts"))
    with with_default_settings(spark, COPY_SETTINGS):
        job.stage("latest", lambda: read_upserted(spark, upserted).drop("deliveries"))
    return job.finish()
