"""Sources for the protein contact tables: residue pairs, labelled by whether they are in contact.

``residue_pairs``   raw typed rows with 120 features, 14 of them strings
``pair_lines``      the same kind of rows as lines of headerless CSV files
``name_files``      lists of column names for those lines
``mixed_lines``     lines of pipe-delimited lab assay files with headers
``scaled_pairs``    rows whose 120 features are already scaled
``wide_pairs``      scaled rows with all 631 features
``weighted_pairs``  saved per-cell state of an interrupted weight search
``labeled_points``  training vectors, with ``probe_points`` as the holdout set
"""

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.layout import Layout
from tabwinnow.operators.columns import pack_features
from tabwinnow.operators.weighting import pack_cells
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.names import NamesSource
from tabwinnow.sources.points import PointSource
from tabwinnow.sources.tables import TableSource

# Target threshold of the weight search saved in weighted_pairs.
SAVED_CUT = 0.5

POINT_DIMENSIONS = 8

# Schema of a line in pair_lines, in field order. "i" and "j" are the two residues.
PAIR_TYPES = {
    "separation": "int",
    "chain_length": "int",
    "align_cells": "bigint",
    "propensity": "double",
    "gap_flag": "int",
    "window_size": "int",
    "predictor": "string",
    "fold_family": "string",
    "aa_i": "string",
    "aa_j": "string",
    **{
        f"ss_{residue}_{position}": "string"
        for residue in "ij"
        for position in range(1, 6)
    },
    **{
        f"exposure_{residue}_{position}": "int"
        for residue in "ij"
        for position in range(1, 6)
    },
    **{
        f"density_{residue}_{position}": "double"
        for residue in "ij"
        for position in range(1, 6)
    },
    **{
        f"profile_{residue}_{amino_acid:02d}": "int"
        for residue in "ij"
        for amino_acid in range(1, 21)
    },
    **{f"span_freq_{amino_acid:02d}": "double" for amino_acid in range(1, 21)},
    **{f"chain_freq_{amino_acid:02d}": "double" for amino_acid in range(1, 21)},
    "class": "string",
}
PAIR_SCHEMA = ", ".join(
    f"{name} {column_type}" for name, column_type in PAIR_TYPES.items()
)
PAIR_FEATURES = tuple(PAIR_TYPES)[:-1]
PAIR_TEXTS = tuple(name for name in PAIR_FEATURES if PAIR_TYPES[name] == "string")


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir}/{name}.parquet"


def residue_pairs(sf_dir: str, where: str | None = None) -> TableSource:
    passthrough_cols = ("pair_id", "protein_id", "computed_at")
    return TableSource(
        table_path(sf_dir, "residue_pairs"), carry=passthrough_cols, where=where
    )


def scaled_pairs(sf_dir: str) -> TableSource:
    return TableSource(table_path(sf_dir, "scaled_pairs"), carry=("protein_id",))


def wide_pairs(sf_dir: str) -> TableSource:
    return TableSource(table_path(sf_dir, "wide_pairs"))


def weighted_pairs(sf_dir: str) -> TableSource:
    return TableSource(table_path(sf_dir, "weighted_pairs"))


def pair_lines(sf_dir: str) -> LineSource:
    return LineSource(table_path(sf_dir, "pair_lines"), archived=True)


def mixed_lines(sf_dir: str) -> LineSource:
    return LineSource(table_path(sf_dir, "mixed_lines"), archived=True)


def labeled_points(sf_dir: str) -> PointSource:
    return PointSource(table_path(sf_dir, "labeled_points"), POINT_DIMENSIONS)


def probe_points(sf_dir: str) -> PointSource:
    return PointSource(table_path(sf_dir, "probe_points"), POINT_DIMENSIONS)


def column_names(sf_dir: str) -> NamesSource:
    """Return the source for the names file that lists the features and the label."""
    return NamesSource(table_path(sf_dir, "name_files"), "columns.txt")


def feature_names(sf_dir: str) -> NamesSource:
    """Return the source for the names file that lists only the features."""
    return NamesSource(table_path(sf_dir, "name_files"), "features.txt")


def read_packed_scaled_pairs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Layout]:
    df, layout = scaled_pairs(sf_dir).read(spark)
    return pack_features(df, layout), layout


def read_saved_cells(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Layout]:
    df, layout = weighted_pairs(sf_dir).read(spark)
    return pack_cells(df, layout), layout
