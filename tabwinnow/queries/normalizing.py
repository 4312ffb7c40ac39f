"""Queries for encoding, scaling and auditing raw features and labels."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import numbers
from tabwinnow.layout import Layout
from tabwinnow.operators import audits, columns, encoding, scaling
from tabwinnow.plans import normalizing
from tabwinnow.queries import dataset
from tabwinnow.sources.tables import repartition_small_input
from tabwinnow.sources.workspace import fresh_path

# Rows before this date represent existing data; the rest represent a new incremental batch.
IS_OLD = "computed_at < '2024-03-22'"
IS_NEW = f"({IS_OLD}) IS NOT TRUE"


def normalize_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pair files as an all-numeric table scaled with the ``shift`` formula, and return its rows."""
    line_source = dataset.pair_lines(sf_dir)
    names_source = dataset.column_names(sf_dir)
    result = normalizing.normalize_files(
        spark,
        line_source,
        names_source,
        fresh_path(spark, "normalize"),
        formula="shift",
    )
    normalized_df = result.tables["normalized"]
    return columns.pack_features(normalized_df, Layout.of(normalized_df, "line_id"))


def rescale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale every feature of the raw table to [0, 1], including indexed string features."""
    df, layout = dataset.residue_pairs(sf_dir).read(spark)
    normalized = scaling.normalize(df, layout, scaling.Fit.of(df, layout))
    return columns.pack_features(*normalized).selectExpr("row_id", "features", "class")


def binarize_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 0/1 class of each raw row."""
    return columns.binarize_label(*dataset.residue_pairs(sf_dir).read(spark)).select(
        "row_id", "class"
    )


def label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the class each raw label maps to, since nulls and misspelt negatives are treated as positive."""
    return audits.audit_labels(*dataset.residue_pairs(sf_dir).read(spark))


def scaled_table_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the scaled table for nulls, non-finite values, out-of-range values and constant columns."""
    return audits.check_scaled_table(*dataset.scaled_pairs(sf_dir).read(spark))


def approx_feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each raw feature's distinct count and quantiles, to detect high cardinality and outliers."""
    df, layout = dataset.residue_pairs(sf_dir).read(spark)
    return audits.profile_features(
        repartition_small_input(df, layout.key, dataset.residue_pairs(sf_dir).path),
        layout,
    )


def category_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and write the category dictionary of the raw string features, by ascending and descending frequency."""
    result = normalizing.fit_dictionary(
        spark, dataset.residue_pairs(sf_dir), fresh_path(spark, "dictionary")
    )
    return result.tables["dictionary"]


def index_frequent_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each raw row's string features as category indices, with 0 for the most frequent."""
    df, layout = dataset.residue_pairs(sf_dir).read(spark)
    indexed_df, _ = encoding.index_by_frequency(
        df.selectExpr("row_id", *layout.texts), layout
    )
    return indexed_df


def index_rare_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw string cell with its index by ascending frequency, original value and initial weight."""
    return encoding.weighted_text_cells(*dataset.residue_pairs(sf_dir).read(spark))


def feature_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and write the type, minimum and maximum of every raw feature."""
    result = normalizing.fit_ranges(
        spark, dataset.residue_pairs(sf_dir), fresh_path(spark, "ranges")
    )
    return result.tables["ranges"]


def normalize_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale new rows with statistics fitted on existing rows, and count unseen categories and out-of-range values."""
    fit_path = fresh_path(spark, "fit")
    output_path = fresh_path(spark, "normalize")
    normalizing.fit_scale(spark, dataset.residue_pairs(sf_dir, IS_OLD), fit_path)
    result = normalizing.apply_scale(
        spark, dataset.residue_pairs(sf_dir, IS_NEW), fit_path, output_path
    )
    features_expr = f"{numbers.vector(dataset.PAIR_FEATURES)} AS features"
    return result.tables["normalized"].selectExpr(
        "row_id", features_expr, "unseen", "out_of_range", "class"
    )


def merge_fitted_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the new batch into the stored statistics of the existing rows, and report which features became stale."""
    stats_path = fresh_path(spark, "statistics")
    normalizing.merge_delivery(
        spark, dataset.residue_pairs(sf_dir, IS_OLD), "old", stats_path
    )
    return normalizing.merge_delivery(
        spark, dataset.residue_pairs(sf_dir, IS_NEW), "new", stats_path
    ).tables["changes"]
