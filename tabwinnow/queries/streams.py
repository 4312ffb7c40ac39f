"""Queries that run each streaming job until it has processed all of its source files."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.layout import Layout
from tabwinnow.operators.columns import pack_features
from tabwinnow.operators.statistics import describe_features
from tabwinnow.plans.normalizing import StatisticsStore
from tabwinnow.queries import dataset
from tabwinnow.queries.loading import pack_features_by_type
from tabwinnow.sources.storage import fingerprint_files
from tabwinnow.sources.workspace import fresh_path
from tabwinnow.streaming import appending, summaries, upserts

# The line IDs for this much archived text produce a state store partition of a few gigabytes.
BYTES_PER_STATE_PARTITION = 10 << 30


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the pair files into a typed table, deduplicating lines."""
    source = dataset.pair_lines(sf_dir)
    output = fresh_path(spark, "stream")
    archived_bytes = fingerprint_files(spark, source.path)["bytes"]
    partitions = max(
        spark.sparkContext.defaultParallelism,
        archived_bytes // BYTES_PER_STATE_PARTITION,
    )
    appending.stream_ingest(
        spark, source, dataset.PAIR_SCHEMA, output, state_partitions=partitions
    ).awaitTermination()
    return pack_features_by_type(spark.read.parquet(f"{output}/typed"))


def stream_upsert_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest raw row for each residue pair as pairs are recomputed or redelivered."""
    source = dataset.residue_pairs(sf_dir)
    output = fresh_path(spark, "stream")
    num_buckets = upserts.estimate_bucket_count(
        spark, fingerprint_files(spark, source.path)["bytes"]
    )
    upserts.stream_upsert(
        spark, source, "pair_id", "computed_at", output, buckets=num_buckets
    ).awaitTermination()
    columns = ["pair_id", "row_id", "protein_id", "computed_at", "class", "deliveries"]
    return upserts.read_upserted(spark, output, columns)


def stream_class_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the daily class ratio of the raw rows, including late-arriving data."""
    output = fresh_path(spark, "stream")
    summaries.stream_class_ratio(
        spark, dataset.residue_pairs(sf_dir), "computed_at", output
    ).awaitTermination()
    return summaries.read_published(spark, output, "daily").withColumnRenamed(
        "day", "computed_day"
    )


def stream_fitted_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the raw features' ranges and category counts, then summarise each feature."""
    output = fresh_path(spark, "stream")
    summaries.stream_statistics(
        spark, dataset.residue_pairs(sf_dir), output
    ).awaitTermination()
    statistics, layout = StatisticsStore(spark, summaries.snapshots_path(output)).read()
    return describe_features(statistics, layout).drop("position", "kind")


def stream_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise incoming pair files using statistics fitted on the raw table."""
    source = dataset.pair_lines(sf_dir)
    reference = dataset.residue_pairs(sf_dir)
    output = fresh_path(spark, "stream")
    appending.stream_normalize(spark, source, reference, output).awaitTermination()
    normalized_df = spark.read.parquet(f"{output}/normalized")
    return pack_features(normalized_df, Layout.of(normalized_df, "line_id"))


def stream_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undersample incoming raw rows using the class ratio of the earlier scaled release."""
    source = dataset.residue_pairs(sf_dir)
    reference = dataset.scaled_pairs(sf_dir)
    output = fresh_path(spark, "stream")
    appending.stream_balance(spark, source, reference, output).awaitTermination()
    return spark.read.parquet(f"{output}/balanced").selectExpr(
        "row_id", "protein_id", "class"
    )


def stream_feature_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the scaled feature ranking up to date, even when a new positive row raises the threshold."""
    output = fresh_path(spark, "stream")
    summaries.stream_ranking(
        spark, dataset.scaled_pairs(sf_dir), output
    ).awaitTermination()
    ranking_df = summaries.read_published(spark, output, "ranking")
    return ranking_df.selectExpr(
        "feature", "cut", "filled", "log_product", "rank", "selected"
    )
