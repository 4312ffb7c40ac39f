"""Queries for class ratios, splitting, sampling and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions.labels import NEGATIVE
from tabwinnow.operators import columns, sampling
from tabwinnow.plans import sampling as jobs
from tabwinnow.queries import dataset
from tabwinnow.sources.workspace import fresh_path

RAW_ID_COLUMNS = ["row_id", "pair_id", "protein_id", "class"]
ID_COLUMNS = ["row_id", "protein_id", "class"]


def class_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scaled table's class ratio and the fraction of negatives that undersampling would keep."""
    return sampling.class_ratio(*dataset.scaled_pairs(sf_dir).read(spark))


def filter_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positive rows of the scaled table."""
    return columns.filter_by_class(*dataset.scaled_pairs(sf_dir).read(spark), 1)


def union_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the IDs and binary labels of the earlier scaled release with those of the raw release."""
    scaled_df, _ = dataset.scaled_pairs(sf_dir).read(spark)
    raw_df = columns.binarize_label(*dataset.residue_pairs(sf_dir).read(spark))
    return columns.union_all(
        [scaled_df.selectExpr(ID_COLUMNS), raw_df.selectExpr(ID_COLUMNS)]
    )


def split_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw table partitioned by class, then read each partition and union the results."""
    result = jobs.split_by_class(
        spark, dataset.residue_pairs(sf_dir), fresh_path(spark, "classes")
    )
    partitioned_df = result.tables["by_class"].selectExpr(RAW_ID_COLUMNS)
    return columns.union_all(
        [partitioned_df.filter("class = 1"), partitioned_df.filter("class = 0")]
    )


def bernoulli_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a reproducible 10% Bernoulli sample of the raw table for trial runs."""
    result = jobs.sample(
        spark, dataset.residue_pairs(sf_dir), fresh_path(spark, "sample"), fraction=0.1
    )
    return result.tables["sample"].selectExpr(RAW_ID_COLUMNS)


def balance_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scaled table with negatives undersampled to match the positive count in expectation."""
    result = jobs.balance(
        spark, dataset.scaled_pairs(sf_dir), fresh_path(spark, "balance")
    )
    return result.tables["balanced"].selectExpr(ID_COLUMNS)


def balance_classes_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scaled table with negatives undersampled to match the positive count exactly."""
    result = jobs.balance(
        spark, dataset.scaled_pairs(sf_dir), fresh_path(spark, "balance"), exact=True
    )
    return result.tables["balanced"].selectExpr(ID_COLUMNS)


def balance_by_protein(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undersample the raw table per protein so that no protein has more negatives than positives."""
    source = dataset.residue_pairs(sf_dir)
    output = fresh_path(spark, "balance")
    result = jobs.balance(spark, source, output, within="protein_id", negative=NEGATIVE)
    return result.tables["balanced"].selectExpr(*ID_COLUMNS, "keep_fraction")
