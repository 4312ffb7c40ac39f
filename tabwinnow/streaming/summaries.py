"""Streams that maintain running aggregates over all rows and publish a snapshot after each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwinnow.functions import labels, numbers, sql
from tabwinnow.limits import KIB, MIB
from tabwinnow.operators import ranking, weighting
from tabwinnow.operators.columns import (
    aggregate_features,
    explode_features,
    filter_by_class,
    pack_features,
)
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.plans.normalizing import StatisticsStore
from tabwinnow.session import overriding
from tabwinnow.sources.snapshots import SnapshotStore
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.tables import TableSource
from tabwinnow.sources.workspace import checkpoint, checkpoint_with_metrics
from tabwinnow.streaming.pace import StreamTrigger, with_state_partitions

BatchHandler = Callable[[DataFrame, int], None]

# Values stored for ranking are partitioned into this many equal-width bins over [0, 1), plus one overflow bin.
NUM_BINS = 32

# Spark sorts each task's values by bin unless the concurrent writer limit exceeds the number of bins.
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(NUM_BINS + 2)
}

# Each open file buffers one row group in memory, plus a page and a dictionary per column.
SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": str(MIB),
    "parquet.page.size": str(128 * KIB),
    "parquet.dictionary.page.size": str(128 * KIB),
}


def snapshots_path(output: str) -> str:
    return f"{output}/snapshots"


def read_published(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read a table from the latest snapshot published by a stream."""
    return SnapshotStore(spark, snapshots_path(output)).current().table(table_name)


def _skip_published_batches(
    snapshots: SnapshotStore, publish: BatchHandler
) -> BatchHandler:
    """Make ``publish`` idempotent by skipping replayed batches whose snapshot is already committed."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if snapshots.latest is None or snapshots.latest.facts["batch"] < batch_id:
            publish(batch_df, batch_id)

    return handle_batch


def stream_class_ratio(
    spark: SparkSession,
    source: TableSource,
    time: str,
    output: str,
    *,
    negative: str = labels.NEGATIVE,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Publish ``daily``: the positive and negative counts and their ratio per ``day`` of the ``time`` column."""
    stream_df, layout = source.stream(spark, pace.files_per_batch)
    is_positive = labels.binary_class(layout.label_sql, negative)
    daily_df = (
        stream_df.filter(f"{sql.quote(time)} IS NOT NULL")
        .groupBy(F.expr(f"to_date({sql.quote(time)}) AS day"))
        .agg(
            F.expr(f"sum({is_positive}) AS positives"),
            F.expr(f"sum(1 - {is_positive}) AS negatives"),
        )
        .selectExpr("*", "try_divide(positives, negatives) AS ratio")
    )
    snapshots = SnapshotStore(spark, snapshots_path(output))

    # The counts are kept in Spark's state store, so a replayed batch republishes the same totals.
    def publish(totals_df: DataFrame, batch_id: int) -> None:
        snapshots.add({"daily": totals_df}, batch=batch_id)

    # One partition is enough: the state has one row per day, and each task shuffles at most one row per day.
    with with_state_partitions(spark, 1):
        return pace.start(
            daily_df.writeStream.outputMode("complete").foreachBatch(publish), output
        )


def stream_statistics(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Publish the ``ranges`` of a raw table's numeric features and the counts of its ``categories``."""
    stream_df, layout = source.stream(spark, pace.files_per_batch)
    store = StatisticsStore(spark, snapshots_path(output))

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        store.add(batch_df, layout, batch=batch_id)

    return pace.start(
        stream_df.writeStream.foreachBatch(
            _skip_published_batches(store.snapshots, publish)
        ),
        output,
    )


def stream_ranking(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    top: int = DEFAULT_TOP_N,
    pace: StreamTrigger = StreamTrigger(),
) -> StreamingQuery:
    """Publish the threshold (``cut``) and the feature ``ranking`` by converged weights over all scaled rows so far.

    The threshold never decreases, so a value at or below it has weight 1 permanently. Each batch appends its other
    values to their bins (``band``) without a shuffle or sort; the state is their count and log sum per feature and bin.
    When the threshold increases, only the bin that contains it is rescanned, and lower bins are deleted.
    """
    stream_df, layout = source.stream(spark, pace.files_per_batch)
    snapshots = SnapshotStore(spark, snapshots_path(output))
    values_folder = Folder(spark, f"{output}/values")
    sum_cols = [
        F.expr(f"sum({name}) AS {name}") for name in ("filled", "above", "logs")
    ]

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        prev_threshold = snapshots.latest.facts["cut"] if snapshots.latest else 0.0
        positive_sum_expr = f"IF({layout.label_sql} = 1, {numbers.total('features')}, NULL) AS value_sum"
        values_df = explode_features(
            batch_df.selectExpr("features", positive_sum_expr), "features", "value_sum"
        )
        values_df = values_df.filter(numbers.is_finite("value"))
        batch_bins_df = (
            _compute_bin_contributions(values_df, 0.0)
            .groupBy("position", "band")
            .agg(*sum_cols, F.expr("max(value_sum) AS top"))
        )
        batch_bins_df, batch_threshold = checkpoint_with_metrics(
            batch_bins_df, f"max(top) / {layout.width}"
        )
        threshold = max(prev_threshold, batch_threshold or 0.0)
        if not values_folder.table_path(f"batch{batch_id}"):
            above_threshold_df = (
                _compute_bin_contributions(values_df, threshold)
                .filter("above = 1")
                .select("position", "value", "band")
            )
            with overriding(batch_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
                values_folder.write_table(
                    f"batch{batch_id}",
                    above_threshold_df,
                    partition_by=["band"],
                    options=SMALL_BUFFER_OPTIONS,
                )

        # Aggregate the threshold's bin from stored values: this batch's, or all of them if the threshold has changed.
        prev_bin, threshold_bin = (
            min(int(value * NUM_BINS), NUM_BINS)
            for value in (prev_threshold, threshold)
        )
        higher_bins_only = {
            name: F.expr(f"IF(band > {threshold_bin}, {name}, 0)")
            for name in ("above", "logs")
        }
        partials_df = batch_bins_df.drop("top").withColumns(higher_bins_only)
        if snapshots.latest:
            partials_df = partials_df.union(
                snapshots.latest.table("bands").withColumns(
                    higher_bins_only if threshold > prev_threshold else {}
                )
            )
        if paths := values_folder.partition_paths(
            f"band={threshold_bin}",
            None if threshold > prev_threshold else f"batch{batch_id}",
        ):
            rescanned_df = _compute_bin_contributions(
                spark.read.schema("position int, value double").parquet(*paths),
                threshold,
            )
            partials_df = partials_df.union(
                rescanned_df.withColumn("filled", F.lit(0)).select(partials_df.columns)
            )

        bins_df = checkpoint(
            partials_df.groupBy("position", "band").agg(*sum_cols).coalesce(1)
        )
        log_product_expr = f"least(sum(above * ln({sql.double(threshold)}) - logs), 0D)"
        totals_df = aggregate_features(
            bins_df,
            layout.features,
            {"filled": "sum(filled)", "log_product": log_product_expr},
        )
        ranked_df = ranking.add_rank(
            weighting.with_threshold(totals_df, threshold), top=top
        )
        snapshots.add(
            {"bands": bins_df, "ranking": ranked_df}, batch=batch_id, cut=threshold
        )
        for obsolete_bin in range(prev_bin, threshold_bin):
            values_folder.discard_written(partition=f"band={obsolete_bin}")

    labelled_df = filter_by_class(pack_features(stream_df, layout), layout, 0, 1)
    return pace.start(
        labelled_df.writeStream.foreachBatch(
            _skip_published_batches(snapshots, publish)
        ),
        output,
    )


def _bin_expr(value_expr: str) -> str:
    return f"INT(least(greatest({value_expr}, 0D), 1D) * {NUM_BINS})"


def _compute_bin_contributions(values_df: DataFrame, threshold: float) -> DataFrame:
    """Bin each finite value. It contributes to ``filled`` and, if over the threshold, to ``above`` and ``logs``."""
    exceeds_threshold = f"value > {sql.double(threshold)}"
    return values_df.selectExpr(
        "*",
        f"{_bin_expr('value')} AS band",
        "1L AS filled",
        f"BIGINT({exceeds_threshold}) AS above",
        f"IF({exceeds_threshold}, ln(value), 0D) AS logs",
    )
