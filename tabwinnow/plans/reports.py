"""Jobs that write diagnostic reports on an input or a selection, for review before running the next job."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.functions.labels import NEGATIVE, POSITIVE
from tabwinnow.operators import (
    audits,
    condensing,
    neighbours,
    points,
    ranking,
    sampling,
    search,
    weighting,
)
from tabwinnow.operators.columns import pack_features
from tabwinnow.operators.prototypes import NEIGHBOURS
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.operators.redundancy import find_redundant_features
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.sources.delimited import count_fields
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.names import NamesSource, append_label_if_missing
from tabwinnow.sources.points import PointSource
from tabwinnow.sources.tables import TableSource


def _write_reports(
    job: Job, reports: Mapping[str, Callable[[], DataFrame]]
) -> JobResult:
    for name, build in reports.items():
        job.stage(name, build)
    return job.finish()


def check_files(
    spark: SparkSession,
    lines: LineSource,
    names: NamesSource,
    output: str,
    *,
    separator: str = ",",
    label: str = "class",
) -> JobResult:
    """Report the ``field_counts`` and inferred types (``columns``) of headerless files before loading them."""
    job = Job(
        spark,
        output,
        "check_files",
        lines=lines,
        names=names,
        separator=separator,
        label=label,
    )
    lines_df = lines.read(spark)
    columns = append_label_if_missing(names.read(spark), label)
    reports = {
        "field_counts": lambda: count_fields(lines_df, separator),
        "columns": lambda: audits.describe_columns(lines_df, columns, separator),
    }
    return _write_reports(job, reports)


def check_raw_table(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    negative: str = NEGATIVE,
    positive: str = POSITIVE,
) -> JobResult:
    """Report the label-to-class mapping (``labels``) and a feature ``profile`` before normalizing."""
    job = Job(
        spark,
        output,
        "check_raw_table",
        source=source,
        negative=negative,
        positive=positive,
    )
    df, layout = source.read(spark)
    reports = {
        "labels": lambda: audits.audit_labels(df, layout, negative, positive),
        "profile": lambda: audits.profile_features(df, layout),
    }
    return _write_reports(job, reports)


def check_scaled_table(
    spark: SparkSession, source: TableSource, output: str
) -> JobResult:
    """Audit a scaled table before weighting.

    Reports data quality issues (``columns``), the class ratio (``classes``), the threshold (``cut``) and
    row score quantiles (``scores``).
    """
    job = Job(spark, output, "check_scaled_table", source=source)
    df, layout = source.read(spark)
    packed_df = pack_features(df, layout)
    reports = {
        "columns": lambda: audits.check_scaled_table(df, layout),
        "classes": lambda: sampling.class_ratio(df, layout),
        "cut": lambda: weighting.compute_threshold(
            weighting.positive_sums(packed_df, layout), layout
        ),
        "scores": lambda: audits.row_score_quantiles(packed_df, layout),
    }
    return _write_reports(job, reports)


def check_search(
    spark: SparkSession,
    source: TableSource,
    cut: float,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Report invalid ``cells``, the current ``ranking`` and convergence of the update ``rules`` before resuming a search."""
    job = Job(spark, output, "check_search", source=source, cut=cut, seed=seed)
    saved_df, layout = source.read(spark)
    cells_df = weighting.pack_cells(saved_df, layout)
    reports = {
        "cells": lambda: audits.audit_saved_search(cells_df, layout, cut),
        "ranking": lambda: ranking.rank_by_weight_product(saved_df, layout, cut=cut),
        "rules": lambda: search.compare_rules(
            weighting.extract_values(cells_df, layout), layout, cut, seed=seed
        ),
    }
    return _write_reports(job, reports)


def rank_features(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    within: str | None = None,
    estimate: bool = False,
    error: float = 0.02,
    top: int = DEFAULT_TOP_N,
) -> JobResult:
    """Write the feature ``ranking`` of a full scaled table by converged weights, without balancing or searching.

    ``within`` ranks separately for each value of that passthrough column. ``estimate`` approximates the ranking in
    one scan, with an error bound of ``error`` times the row count times a feature's largest absolute log weight.
    """
    if within and estimate:
        raise ValueError("a ranking is either estimated or made within groups")
    job = Job(
        spark,
        output,
        "rank_features",
        source=source,
        within=within,
        estimate=estimate,
        error=error,
        top=top,
    )
    df, layout = source.read(spark)

    def build_ranking() -> DataFrame:
        if within:
            return ranking.rank_within_groups(
                pack_features(df, layout), layout, within, top
            )
        if estimate:
            return ranking.estimate_ranking(
                pack_features(df, layout), layout, error, top
            )
        return ranking.rank_features(pack_features(df, layout), layout, top)

    return _write_reports(job, {"ranking": build_ranking})


def check_ranking(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    runs: int = 20,
    top: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Check the stability and redundancy of a feature selection.

    Ranks features by class gap (``by_class``), under alternative thresholds (``cuts``) and across ``samples``.
    ``twins`` pairs each feature with its most correlated higher-ranked feature.
    """
    job = Job(
        spark, output, "check_ranking", source=source, runs=runs, top=top, seed=seed
    )
    df, layout = source.read(spark)
    packed_df = pack_features(df, layout)
    reports = {
        "by_class": lambda: ranking.rank_by_class_gap(packed_df, layout, top),
        "cuts": lambda: ranking.rank_under_cuts(packed_df, layout, top=top),
        "samples": lambda: ranking.rank_over_samples(
            packed_df, layout, runs, top, seed
        ),
        "twins": lambda: find_redundant_features(packed_df, layout, top),
    }
    return _write_reports(job, reports)


def check_points(
    spark: SparkSession, source: PointSource, held_out: PointSource, output: str
) -> JobResult:
    """Report label ``conflicts`` among vectors, and the effect that condensing would have on held-out ``recall``."""
    job = Job(spark, output, "check_points", source=source, held_out=held_out)
    dimensions = source.shared_dimensions(held_out)
    reports = {
        "conflicts": lambda: points.find_label_conflicts(source.read(spark)),
        "recall": lambda: condensing.evaluate_condensing(
            held_out.read_probes(spark), source.read(spark), dimensions
        ),
    }
    return _write_reports(job, reports)


def classify_points(
    spark: SparkSession,
    source: PointSource,
    probes: PointSource,
    output: str,
    *,
    k: int = NEIGHBOURS,
    slack: float = 0.0,
) -> JobResult:
    """Write k-NN ``predictions`` for the query points in ``probes``. A positive ``slack`` allows approximate neighbours."""
    job = Job(
        spark, output, "classify_points", source=source, probes=probes, k=k, slack=slack
    )
    dimensions = source.shared_dimensions(probes)
    query_df = probes.read_probes(spark, labelled=False)
    return _write_reports(
        job,
        {
            "predictions": lambda: neighbours.classify(
                query_df, source.read(spark), k, dimensions, slack
            )
        },
    )
