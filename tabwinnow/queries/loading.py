"""Queries for loading and validating delimited files and Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import numbers
from tabwinnow.layout import Layout
from tabwinnow.operators import audits, columns
from tabwinnow.operators.encoding import text_array
from tabwinnow.plans import loading
from tabwinnow.queries import dataset
from tabwinnow.sources import delimited
from tabwinnow.sources.names import read_names_archive, append_label_if_missing
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.workspace import fresh_path


def pack_features_by_type(typed_df: DataFrame) -> DataFrame:
    """Pack the features of parsed lines into ``numbers`` and ``texts`` arrays, in column order."""
    layout = Layout.of(typed_df, "line_id")
    return typed_df.selectExpr(
        *layout.around(
            f"{numbers.vector(layout.numbers)} AS numbers",
            f"{text_array(layout)} AS texts",
        )
    )


def ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the headerless pair files to Parquet with column names and inferred types, and return the rows."""
    line_source = dataset.pair_lines(sf_dir)
    names_source = dataset.feature_names(sf_dir)
    return pack_features_by_type(
        loading.ingest(
            spark, line_source, names_source, fresh_path(spark, "ingest")
        ).tables["typed"]
    )


def delimited_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the assay files as one typed table, preserving their irregular header names, and return its rows."""
    result = loading.load_delimited(
        spark, dataset.mixed_lines(sf_dir), fresh_path(spark, "delimited")
    )
    return pack_features_by_type(result.tables["typed"])


def validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the pair files with their declared schema, and report which lines were quarantined and why."""
    line_source = dataset.pair_lines(sf_dir)
    output_path = fresh_path(spark, "validated")
    tables = loading.load_validated(
        spark, line_source, dataset.PAIR_SCHEMA, output_path
    ).tables
    valid_df = tables["typed"].selectExpr(
        "line_id", "file_name", "'ok' AS status", "STRING(NULL) AS bad_column"
    )
    return valid_df.unionByName(tables["quarantine"].drop("line"))


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of the pair files, and count the non-numeric values that force a column to string."""
    names = dataset.column_names(sf_dir).read(spark)
    return audits.describe_columns(dataset.pair_lines(sf_dir).read(spark), names)


def names_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each names file against the pair files before its names are assigned by position."""
    name_files_df = read_names_archive(spark, dataset.table_path(sf_dir, "name_files"))
    return audits.validate_names_files(
        name_files_df, dataset.pair_lines(sf_dir).read(spark)
    )


def names_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the feature names and the label, each with the number of lines whose last field is in that column."""
    names = append_label_if_missing(dataset.feature_names(sf_dir).read(spark), "class")
    field_counts_df = delimited.count_fields(dataset.pair_lines(sf_dir).read(spark))
    last_field_df = field_counts_df.selectExpr(
        "field_count - 1 AS position", "lines"
    ).filter(f"position < {len(names)}")
    line_counts_df = columns.aggregate_features(
        last_field_df, names, {"lines_ending_here": "sum(lines)"}
    )
    return line_counts_df.selectExpr("position", "feature AS name", "lines_ending_here")


def rename_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the pair files into unnamed string columns, then rename the columns by position."""
    names = dataset.column_names(sf_dir).read(spark)
    string_schema = {f"_c{position}": "string" for position in range(len(names))}
    parsed_df = delimited.parse_lines(
        dataset.pair_lines(sf_dir).read(spark), string_schema, known_to_fit=True
    )
    return columns.rename_by_position(parsed_df, ["line_id", *names])


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the scaled table the same way the jobs do."""
    df, _ = dataset.scaled_pairs(sf_dir).read(spark)
    return df


def parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the saved weight search with its struct columns, and return it unpivoted to one row per cell."""
    weighted_df, layout = dataset.weighted_pairs(sf_dir).read(spark)
    written_df = Folder(spark, fresh_path(spark, "copy")).write_table(
        "weighted", weighted_df
    )
    return written_df.unpivot(
        "row_id", list(layout.features), "feature", "cell"
    ).select("row_id", "feature", "cell.*")


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table with only the features that are strings in its schema."""
    df, layout = dataset.residue_pairs(sf_dir).read(spark)
    return columns.select_features(df, layout.narrow(layout.texts))
