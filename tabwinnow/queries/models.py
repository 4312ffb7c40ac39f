"""Queries for evaluating feature selection with a contact classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.plans import models
from tabwinnow.queries import dataset
from tabwinnow.sources.workspace import fresh_path

# Hold out whole proteins, because pairs from the same protein are correlated. The rest form the training set.
IS_HOLDOUT = "protein_id % 5 = 0"


def contact_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on class-balanced rows and the 90 selected features, and score the holdout proteins."""
    result = models.train_classifier(
        spark, dataset.scaled_pairs(sf_dir), IS_HOLDOUT, fresh_path(spark, "model")
    )
    return result.tables["predictions"]


def feature_count_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout scores and AUC for 30, 60, 90 and 120 features, to validate the choice of 90."""
    source = dataset.scaled_pairs(sf_dir)
    output_path = fresh_path(spark, "curve")
    tables = models.compare_feature_counts(
        spark, source, IS_HOLDOUT, output_path
    ).tables
    curve_df = F.broadcast(tables["curve"])
    return tables["scores"].join(curve_df, "feature_count")
