"""Queries for prototype selection on labelled vectors and nearest-neighbour classification."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import numbers
from tabwinnow.operators import condensing, neighbours, points, prototypes
from tabwinnow.plans import end_to_end, reduction
from tabwinnow.queries import dataset
from tabwinnow.queries.dataset import POINT_DIMENSIONS
from tabwinnow.sources.workspace import fresh_path

# Maximum extra distance of an approximate neighbour, relative to the distance of the exact one.
APPROXIMATION_SLACK = 1.25


def labeled_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scaled rows with no missing values as labelled dense vectors, the input to prototype selection."""
    result = reduction.make_vectors(
        spark, dataset.scaled_pairs(sf_dir), fresh_path(spark, "vectors")
    )
    return result.tables["vectors"]


def prototype_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write 15% of the training points, selected by hill climbing, and return the outcome for each point."""
    result = reduction.select_prototypes(
        spark, dataset.labeled_points(sf_dir), fresh_path(spark, "climb")
    )
    return result.tables["outcomes"].drop("features")


def select_prototypes_rmhc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training points selected by random-mutation hill climbing (RMHC), with their features."""
    train_df, point_count, _ = dataset.labeled_points(sf_dir).read_counted(spark)
    outcomes_df = prototypes.hill_climb(train_df, prototypes.bucket_count(point_count))
    return outcomes_df.filter("selected").selectExpr(points.POINT_COLUMNS)


def prototype_share_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the holdout accuracy of several hill-climbing configurations, and write the best one's prototypes."""
    train_source = dataset.labeled_points(sf_dir)
    holdout_source = dataset.probe_points(sf_dir)
    return reduction.tune_prototypes(
        spark, train_source, holdout_source, fresh_path(spark, "tune")
    ).tables["trials"]


def condense_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a subset that correctly classifies the training points, and report when each prototype was added."""
    result = reduction.condense(
        spark, dataset.labeled_points(sf_dir), fresh_path(spark, "condense")
    )
    return result.tables["prototypes"].drop("features")


def condense_in_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Condense the training points within each bucket using 3-NN voting, and write the selected prototypes."""
    result = reduction.condense_in_buckets(
        spark, dataset.labeled_points(sf_dir), fresh_path(spark, "condense")
    )
    return result.tables["outcomes"].drop("features")


def condense_by_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a subset that correctly classifies the full training set by 3-NN, and report when each point was added."""
    source = dataset.labeled_points(sf_dir)
    output_path = fresh_path(spark, "condense")
    result = reduction.condense(
        spark, source, output_path, neighbours=prototypes.NEIGHBOURS
    )
    return result.tables["prototypes"].drop("features")


def select_prototypes_fcnn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return prototypes, with their features, that are sufficient to classify all training points by 1-NN."""
    train_df = dataset.labeled_points(sf_dir).read_spread(spark)
    return condensing.condense(train_df, POINT_DIMENSIONS).select(points.POINT_COLUMNS)


def conflicting_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate training vectors with conflicting labels, which no choice of prototypes can separate."""
    return points.find_label_conflicts(dataset.labeled_points(sf_dir).read(spark))


def _classify(spark: SparkSession, sf_dir: str, slack: float) -> DataFrame:
    holdout_df = dataset.probe_points(sf_dir).read_probes(spark, labelled=False)
    train_df = dataset.labeled_points(sf_dir).read(spark)
    return neighbours.classify(
        holdout_df, train_df, prototypes.NEIGHBOURS, POINT_DIMENSIONS, slack
    )


def knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the holdout vectors by their three nearest training points."""
    return _classify(spark, sf_dir, slack=0.0)


def approx_knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the holdout vectors by three approximate nearest neighbours, which reduces the search cost."""
    return _classify(spark, sf_dir, slack=APPROXIMATION_SLACK)


def prototype_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row reduction and loss of holdout recall from condensing the training points, per label."""
    holdout_df = dataset.probe_points(sf_dir).read_probes(spark)
    train_df = dataset.labeled_points(sf_dir).read_spread(spark)
    return condensing.evaluate_condensing(holdout_df, train_df, POINT_DIMENSIONS)


def raw_to_reduced_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce the pair files to a training table of prototype rows and 90 features, then write and return it."""
    line_source = dataset.pair_lines(sf_dir)
    names_source = dataset.column_names(sf_dir)
    result = end_to_end.raw_to_reduced_table(
        spark, line_source, names_source, fresh_path(spark, "reduce"), missing="?"
    )
    features_expr = f"{numbers.vector(result.report['features'])} AS features"
    return result.tables["reduced"].selectExpr("line_id", features_expr, "class")
