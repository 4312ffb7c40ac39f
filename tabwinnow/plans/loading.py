"""Jobs that convert delimited files to typed Parquet tables."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwinnow.functions import fields
from tabwinnow.functions.labels import NEGATIVE, POSITIVE
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.sources import delimited
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.names import NamesSource, append_label_if_missing
from tabwinnow.sources.quoted import CsvSource
from tabwinnow.sources.workspace import scratch_folder


def ingest(
    spark: SparkSession,
    lines: LineSource,
    names: NamesSource,
    output: str,
    *,
    separator: str = ",",
    label: str = "class",
) -> JobResult:
    """Apply column names to headerless files, infer the schema and write the ``typed`` table.

    The label is assumed to be the last column unless ``names`` includes it. The job fails if the number of
    names does not match the most common field count.
    """
    job = Job(
        spark,
        output,
        "ingest",
        lines=lines,
        names=names,
        separator=separator,
        label=label,
    )
    columns = append_label_if_missing(names.read(spark), label)
    job.stage(
        "typed",
        lambda: delimited.parse_named_lines(
            lines.read(spark), columns, separator, label
        ).table,
    )
    return job.finish()


def load_delimited(
    spark: SparkSession,
    lines: LineSource,
    output: str,
    *,
    separator: str = "|",
    label: str = "class",
) -> JobResult:
    """Load files that each have a header row into a single ``typed`` table, using the header's column names."""
    job = Job(
        spark, output, "load_delimited", lines=lines, separator=separator, label=label
    )
    job.stage(
        "typed",
        lambda: delimited.parse_headed_lines(
            *lines.read_headed(spark), separator, label
        ).table,
    )
    return job.finish()


def load_validated(
    spark: SparkSession,
    lines: LineSource,
    schema: str,
    output: str,
    *,
    separator: str = ",",
    label: str = "class",
    allowed_labels: tuple[str, ...] = (POSITIVE, NEGATIVE),
) -> JobResult:
    """Write lines that match the schema to ``typed``, and invalid lines, unchanged, to ``quarantine``.

    ``schema`` is a DDL string such as ``a int, b double, class string``. Identical lines are deduplicated.
    """
    settings = {
        "separator": separator,
        "label": label,
        "allowed_labels": allowed_labels,
    }
    job = Job(spark, output, "load_validated", lines=lines, schema=schema, **settings)
    column_types = parse_column_types(schema)
    with scratch_folder(spark, "validated") as scratch:

        @cache
        def get_validated_lines() -> DataFrame:
            lines_with_status = delimited.validate_lines(
                lines.read_distinct(spark), column_types, **settings
            )
            staged_df = scratch.write_table(
                "checked", lines_with_status, partition_by=["status"]
            )
            return staged_df.select(lines_with_status.columns)

        def build_typed() -> DataFrame:
            valid_df = get_validated_lines().filter("status = 'ok'")
            return delimited.parse_lines(
                valid_df,
                column_types,
                separator,
                ["line_id", "file_name"],
                known_to_fit=True,
            )

        job.stage("typed", build_typed)
        job.stage("quarantine", lambda: get_validated_lines().filter("status != 'ok'"))
    return job.finish()


def parse_column_types(schema: str) -> dict[str, str]:
    """The column types of a schema such as ``a int, b double, class string``."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if unsupported_types := set(column_types.values()) - set(fields.TYPES):
        raise ValueError(
            f"columns can have the types {fields.TYPES}, not {sorted(unsupported_types)}"
        )
    return column_types


def import_csv(
    spark: SparkSession,
    source: CsvSource,
    output: str,
    *,
    names: str | None = None,
    label: str = "class",
) -> JobResult:
    """Load CSV files with quoted fields into the ``typed`` table, inferring the schema from all rows.

    The files must have a header row unless the path to a ``names`` file is given.
    """
    names_file = NamesSource(names) if names else None
    job = Job(spark, output, "import_csv", source=source, names=names_file, label=label)
    job.stage(
        "typed",
        lambda: source.read(
            spark,
            (
                append_label_if_missing(names_file.read(spark), label)
                if names_file
                else None
            ),
        ),
    )
    return job.finish()
