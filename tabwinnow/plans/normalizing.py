"""Jobs that fit, save, apply and update the feature scaling of a raw table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.errors import DataError
from tabwinnow.functions.labels import NEGATIVE
from tabwinnow.layout import Layout
from tabwinnow.operators import scaling
from tabwinnow.operators.encoding import build_dictionary, category_counts
from tabwinnow.operators.scaling import Fit
from tabwinnow.operators.statistics import (
    Statistics,
    compare_statistics,
    feature_ranges,
)
from tabwinnow.plans.job import Input, Job, JobResult
from tabwinnow.sources.delimited import parse_named_lines
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.names import NamesSource
from tabwinnow.sources.snapshots import Snapshot, SnapshotStore
from tabwinnow.sources.storage import Folder
from tabwinnow.sources.tables import TableSource, repartition_small_input
from tabwinnow.sources.workspace import scratch_folder

DICTIONARY_SCHEMA = (
    "feature string, category string, row_count bigint, frequent_index double"
)
RANGES_SCHEMA = "feature string, position int, kind string, filled bigint, min_value double, max_value double"


def normalize_files(
    spark: SparkSession,
    lines: LineSource,
    names: NamesSource,
    output: str,
    *,
    formula: str = "minmax",
    separator: str = ",",
    label: str = "class",
    negative: str = NEGATIVE,
) -> JobResult:
    """Convert headerless files to the ``normalized`` table, with double features and a 0/1 label.

    ``names`` must include the label and match the most common field count. Lines are parsed twice: once to
    infer types and ranges, and once to write a typed copy, so that counting categories reads only string columns.
    """
    scaling.validate_formula(formula)
    settings = {
        "formula": formula,
        "separator": separator,
        "label": label,
        "negative": negative,
    }
    job = Job(spark, output, "normalize_files", lines=lines, names=names, **settings)

    def build_normalized() -> DataFrame:
        parsed_df, layout, column_stats = parse_named_lines(
            lines.read(spark), names.read(spark), separator, label, bounds=True
        )
        typed_df = scratch.write_table("typed", parsed_df)
        fit = Fit.of(
            typed_df,
            layout,
            {
                name: (stats.min_value, stats.max_value)
                for name, stats in column_stats.items()
            },
        )
        return scaling.normalize(typed_df, layout, fit, formula, negative)[0]

    with scratch_folder(spark, "typed") as scratch:
        job.stage("normalized", build_normalized)
    return job.finish()


def normalize_table(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    formula: str = "minmax",
    negative: str = NEGATIVE,
) -> JobResult:
    """Convert a typed raw table to the ``normalized`` table, with double features and a 0/1 label."""
    scaling.validate_formula(formula)
    job = Job(
        spark,
        output,
        "normalize_table",
        source=source,
        formula=formula,
        negative=negative,
    )
    write_normalized(job, source, formula, negative)
    return job.finish()


def write_normalized(
    job: Job, source: TableSource, formula: str, negative: str
) -> tuple[DataFrame, Layout]:
    """Run the ``normalized`` stage of a job, and return the table and its layout."""
    raw_df, layout = source.read(job.folder.spark)

    def build_normalized() -> DataFrame:
        repartitioned_df = repartition_small_input(raw_df, layout.key, source.path)
        return scaling.normalize(
            repartitioned_df, layout, Fit.of(raw_df, layout), formula, negative
        )[0]

    return job.stage("normalized", build_normalized), replace(layout, texts=())


def fit_dictionary(spark: SparkSession, source: TableSource, output: str) -> JobResult:
    """Write the ``dictionary`` of a raw table's categorical features, indexed by ascending and descending frequency."""
    job = Job(spark, output, "fit_dictionary", source=source)
    job.stage(
        "dictionary", lambda: build_dictionary(category_counts(*source.read(spark)))
    )
    return job.finish()


def fit_ranges(spark: SparkSession, source: TableSource, output: str) -> JobResult:
    """Compute and write the ``ranges`` of a raw table's features."""
    job = Job(spark, output, "fit_ranges", source=source)
    df, layout = source.read(spark)
    job.stage("ranges", lambda: feature_ranges(Statistics.of(df, layout), layout))
    return job.finish()


def fit_scale(spark: SparkSession, source: TableSource, output: str) -> JobResult:
    """Write the ``dictionary`` and ``ranges`` needed to apply a table's scaling to other data."""
    job = Job(spark, output, "fit_scale", source=source)
    df, layout = source.read(spark)
    write_fitted_statistics(job, Statistics.of(df, layout), layout)
    return job.finish()


def write_fitted_statistics(
    job: Job, statistics: Statistics, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Run the ``dictionary`` and ``ranges`` stages of a job, and return both tables."""
    dictionary_df = job.stage(
        "dictionary", lambda: build_dictionary(statistics.categories, ["frequent"])
    )
    return dictionary_df, job.stage(
        "ranges",
        lambda: feature_ranges(Statistics(statistics.ranges, dictionary_df), layout),
    )


def read_fitted_statistics(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dictionary and ranges that :func:`fit_scale` wrote under ``path``."""
    folder = Folder(spark, path)
    return folder.read_table("dictionary", DICTIONARY_SCHEMA), folder.read_table(
        "ranges", RANGES_SCHEMA
    )


def apply_scale(
    spark: SparkSession,
    source: TableSource,
    fitted: str,
    output: str,
    *,
    formula: str = "minmax",
    negative: str = NEGATIVE,
) -> JobResult:
    """Scale a raw table using the ``fit_scale`` output in the directory ``fitted``, and write it to ``normalized``.

    The ``unseen`` and ``out_of_range`` columns count each row's unknown categories and values outside the fitted ranges.
    """
    job = Job(
        spark,
        output,
        "apply_scale",
        source=source,
        fitted=Input(fitted),
        formula=formula,
        negative=negative,
    )

    def build_normalized() -> DataFrame:
        df, layout = source.read(spark)
        fit = Fit.from_tables(*read_fitted_statistics(spark, fitted))
        return scaling.normalize_with_drift(
            repartition_small_input(df, layout.key, source.path),
            layout,
            fit,
            formula,
            negative,
        )

    job.stage("normalized", build_normalized)
    return job.finish()


class StatisticsStore:
    """Persists cumulative feature ranges and category counts across deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.snapshots = SnapshotStore(spark, path)

    def read(self, snapshot: Snapshot | None = None) -> tuple[Statistics, Layout]:
        """Return the statistics and feature layout of a snapshot, by default the current one."""
        snapshot = snapshot or self.snapshots.current()
        layout = Layout(
            tuple(snapshot.facts["features"]), tuple(snapshot.facts["texts"])
        )
        return (
            Statistics(snapshot.table("ranges"), snapshot.table("categories")),
            layout,
        )

    def add(self, df: DataFrame, layout: Layout, **facts) -> None:
        """Update the statistics incrementally with new rows, without rereading earlier data."""
        statistics = Statistics.of(df, layout)
        if self.snapshots.latest:
            stored_statistics, stored_layout = self.read()
            if (stored_layout.features, stored_layout.texts) != (
                layout.features,
                layout.texts,
            ):
                raise DataError(
                    "the rows do not have the features of the stored statistics"
                )
            statistics = stored_statistics.merge(statistics)
        self.snapshots.add(
            vars(statistics), features=layout.features, texts=layout.texts, **facts
        )


def merge_delivery(
    spark: SparkSession, source: TableSource, delivery: str, store: str
) -> JobResult:
    """Idempotently merge a delivery (a named batch of raw rows) into the stored ``ranges`` and ``categories``.

    From the second delivery on, ``changes`` shows its effect on each feature, and the report lists the
    ``stale`` features that must be renormalized. Replaying a delivery returns the report of its first merge.
    """
    statistics_store = StatisticsStore(spark, store)
    snapshots = statistics_store.snapshots
    deliveries = snapshots.latest.facts["deliveries"] if snapshots.latest else []
    if delivery not in deliveries:
        deliveries = [*deliveries, delivery]
        statistics_store.add(*source.read(spark), deliveries=deliveries)
    tables = dict(vars(statistics_store.read()[0]))
    stale_features = []
    if version := deliveries.index(delivery):
        before = snapshots.find(version - 1)
        after = snapshots.find(version)
        if after.folder.table_path("changes"):
            tables["changes"] = after.folder.read_table("changes")
        else:
            changes_df = compare_statistics(
                statistics_store.read(before)[0], *statistics_store.read(after)
            )
            tables["changes"] = after.folder.write_table("changes", changes_df)
        stale_features = sorted(
            row.feature for row in tables["changes"].filter("stale").collect()
        )
    return JobResult(tables, {"deliveries": deliveries, "stale": stale_features})


def fit_from_statistics(spark: SparkSession, store: str, output: str) -> JobResult:
    """Write the same tables as ``fit_scale``, using the merged statistics in ``store`` instead of raw rows."""
    statistics_store = StatisticsStore(spark, store)
    job = Job(
        spark,
        output,
        "fit_from_statistics",
        snapshot=statistics_store.snapshots.current().folder.path,
    )
    write_fitted_statistics(job, *statistics_store.read())
    return job.finish()
