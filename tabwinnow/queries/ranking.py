"""Queries for feature ranking and selection."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import numbers, sql
from tabwinnow.operators import ranking, redundancy, weighting
from tabwinnow.operators.columns import pack_features
from tabwinnow.operators.encoding import index_by_frequency
from tabwinnow.plans import end_to_end, reduction
from tabwinnow.plans.job import JobResult
from tabwinnow.plans.weighting import weigh_features
from tabwinnow.queries import dataset
from tabwinnow.sources.delimited import parse_headed_lines
from tabwinnow.sources.workspace import fresh_path


def _read_job_ranking(result: JobResult, *metric_cols: str) -> DataFrame:
    """Return a weighting job's ranking, with metrics from its report or table between ``cut`` and ``rank``."""
    report = result.report
    ranked_df = result.tables["ranking"].selectExpr(
        "*",
        f"{report['positives']}L AS positives",
        f"{report['negatives']}L AS negatives",
    )
    return ranked_df.selectExpr(
        "feature",
        f"{sql.double(report['cut'])} AS cut",
        *metric_cols,
        "rank",
        "selected",
    )


def weighting_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balance the scaled table, run 1000 ``lagged`` updates per cell, write the cells and rank the features."""
    result = weigh_features(
        spark, dataset.scaled_pairs(sf_dir), fresh_path(spark, "weigh"), rule="lagged"
    )
    return _read_job_ranking(result, "positives", "negatives", "missed", "log_product")


def weighting_sequential_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weighting job on all 631 features of the wide table, with the convergent ``sequential`` rule."""
    result = weigh_features(
        spark, dataset.wide_pairs(sf_dir), fresh_path(spark, "weigh"), rule="sequential"
    )
    return _read_job_ranking(
        result, "positives", "negatives", "log_product", "positive_log_product"
    )


def raw_to_ranking_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise and balance the raw table, then weight and rank its features, as one restartable job."""
    result = end_to_end.raw_to_ranking(
        spark, dataset.residue_pairs(sf_dir), fresh_path(spark, "ranking")
    )
    return _read_job_ranking(result, "log_product", "positive_log_product")


def weight_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the features of the saved weight search by weight product, even when the product underflows."""
    ranked_df = ranking.rank_by_weight_product(
        *dataset.weighted_pairs(sf_dir).read(spark)
    )
    return ranked_df.selectExpr(
        "feature", "weight_count", "zero_weights", "log_product", "product", "rank"
    )


def rank_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 90 scaled features with the smallest product of converged weights, without sampling noise."""
    ranked_df = ranking.rank_features(*dataset.read_packed_scaled_pairs(spark, sf_dir))
    return ranked_df.filter("selected").selectExpr(
        "feature", "position", "cut", "log_product", "rank"
    )


def approx_feature_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the ranking of the scaled features from estimated weight products."""
    ranked_df = ranking.estimate_ranking(
        *dataset.read_packed_scaled_pairs(spark, sf_dir)
    )
    return ranked_df.selectExpr("feature", "cut", "log_product", "rank")


def project_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wide table with only its top 90 features, and return the written rows."""
    result = reduction.project_top_features(
        spark, dataset.wide_pairs(sf_dir), fresh_path(spark, "project")
    )
    features_expr = f"{numbers.vector(result.report['features'])} AS features"
    return result.tables["narrow"].selectExpr("row_id", features_expr, "class")


def feature_redundancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each feature of the wide table with the most similar higher-ranked feature."""
    df, layout = dataset.wide_pairs(sf_dir).read(spark)
    return redundancy.find_redundant_features(pack_features(df, layout), layout)


def rank_features_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the scaled features by the absolute difference in mean log weight between positives and negatives."""
    ranked_df = ranking.rank_by_class_gap(
        *dataset.read_packed_scaled_pairs(spark, sf_dir)
    )
    return ranked_df.selectExpr(
        "feature", "positive_mean", "negative_mean", "gap", "rank"
    )


def rank_features_by_protein(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 90 features for each protein, using a per-protein threshold."""
    ranked_df = ranking.rank_within_groups(
        *dataset.read_packed_scaled_pairs(spark, sf_dir), "protein_id"
    )
    return ranked_df.filter("selected").selectExpr(
        "protein_id", "feature", "cut", "log_product", "rank"
    )


def cut_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how feature selection varies with the threshold, which is determined by a single row."""
    ranked_df = ranking.rank_under_cuts(
        *dataset.read_packed_scaled_pairs(spark, sf_dir)
    )
    return ranked_df.selectExpr(
        "cut_percent", "feature", "cut", "log_product", "rank", "selected"
    )


def ranking_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank on 20 class-balanced samples, to find the features selected regardless of which negatives are sampled."""
    ranked_df = ranking.rank_over_samples(
        *dataset.read_packed_scaled_pairs(spark, sf_dir), runs=20
    )
    return ranked_df.selectExpr(
        "run", "feature", "negatives", "log_product", "rank", "times_selected"
    )


def mixed_feature_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the assay files' features by their converged weights, without scaling or class balancing."""
    typed_df, input_layout, _ = parse_headed_lines(
        *dataset.mixed_lines(sf_dir).read_headed(spark)
    )
    indexed_df, layout = index_by_frequency(typed_df, input_layout, "rare")
    packed_df = pack_features(indexed_df, layout)
    threshold = weighting.collect_threshold(
        weighting.value_sums(packed_df, layout), layout
    )
    ranked_df = ranking.add_rank(
        ranking.log_products(weighting.with_threshold(packed_df, threshold), layout)
    )
    return ranked_df.selectExpr("position", "feature", "cut", "log_product", "rank")
