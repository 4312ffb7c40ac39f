"""Read and validate names files, which store comma-separated column names separately from the data."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.errors import DataError
from tabwinnow.functions import sql

WHITESPACE = " \t\r\n"


@dataclass(frozen=True)
class NamesSource:
    """A names file: either the text file at ``path`` or the ``member`` entry of the archive at ``path``."""

    path: str
    member: str | None = None

    def read(self, spark: SparkSession) -> list[str]:
        """Return the column names in order, stripped of surrounding whitespace."""
        if self.member is None:
            files_df = spark.read.text(self.path, wholetext=True)
        else:
            archive_df = read_names_archive(spark, self.path)
            files_df = archive_df.filter(f"file_name = {sql.text(self.member)}").select(
                "content"
            )
        contents = files_df.limit(2).collect()
        if len(contents) != 1:
            raise DataError(f"{self} does not match exactly one file")
        return [name.strip(WHITESPACE) for name in contents[0][0].split(",")]


def read_names_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive with one row per names file."""
    return spark.read.schema("file_name string, content string").parquet(path)


def append_label_if_missing(names: Sequence[str], label: str) -> list[str]:
    """Return the column names with the label appended if it is not already present."""
    return list(names) if label in names else [*names, label]


def validate_names(names: Sequence[str], label: str | None = None) -> None:
    """Raise ``DataError`` if a column name is empty or duplicated (ignoring case), or the given label is missing."""
    if "" in names:
        raise DataError(f"column {list(names).index('')} has an empty name")
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise DataError(f"the column names {duplicates} are repeated, ignoring case")
    if label is not None and label not in names:
        raise DataError(f"the column names lack the label {label!r}")
