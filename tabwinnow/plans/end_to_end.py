"""End-to-end pipelines that chain jobs through persisted tables, so an interrupted run loses at most one stage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.errors import DataError
from tabwinnow.functions import fields, sql
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.functions.labels import NEGATIVE
from tabwinnow.layout import Layout
from tabwinnow.operators import points, prototypes, scaling, search, weighting
from tabwinnow.operators.columns import (
    binarize_label,
    pack_features,
    replace_columns,
    unpack_features,
)
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.operators.sampling import ClassCounts, undersample
from tabwinnow.operators.statistics import Statistics
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.plans.normalizing import write_fitted_statistics, write_normalized
from tabwinnow.plans.reduction import write_top_features
from tabwinnow.plans.weighting import run_weighting_and_ranking, run_mixed_weighting
from tabwinnow.sources.delimited import clear_null_markers, parse_named_lines
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.names import NamesSource, append_label_if_missing
from tabwinnow.sources.quoted import CsvSource
from tabwinnow.sources.tables import TableSource


def raw_to_ranking(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    formula: str = "minmax",
    negative: str = NEGATIVE,
    rule: str = "sequential",
    steps: int | None = None,
    top: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Normalize a raw table, then weight and rank its features, writing ``normalized``, ``weighted`` and ``ranking``.

    If ``steps`` is None, the converged weights of the sequential search are used.
    """
    scaling.validate_formula(formula)
    search.check_search(rule, steps)
    settings = {"rule": rule, "steps": steps, "top": top, "seed": seed}
    job = Job(
        spark,
        output,
        "raw_to_ranking",
        source=source,
        formula=formula,
        negative=negative,
        **settings,
    )
    scaled, layout = write_normalized(job, source, formula, negative)
    return job.finish(
        **run_weighting_and_ranking(
            job, scaled, layout, job.folder.table_path("normalized"), **settings
        )
    )


def prepare_mixed(
    spark: SparkSession,
    source: CsvSource,
    output: str,
    *,
    typed: bool = False,
    key: str | None = None,
    label: str = "class",
    formula: str = "minmax",
) -> JobResult:
    """Ingest CSV files with a header, quoted fields and a numeric label, then write normalized and weighted tables.

    The input is written to the ``typed`` table, with non-numeric labels set to null. If ``typed=True``, the source
    is already such a Parquet table. ``normalized`` has its categories indexed by descending frequency and every
    feature rescaled. ``weighted`` and ``products`` match the output of ``weigh_mixed_files`` at convergence.
    """
    scaling.validate_formula(formula)
    job = Job(
        spark,
        output,
        "prepare_mixed",
        source=source,
        typed=typed,
        key=key,
        label=label,
        formula=formula,
    )
    if not typed:
        numeric_label = fields.parse_decimal(f"STRING({sql.quote(label)})")
        job.stage(
            "typed", lambda: replace_columns(source.read(spark), {label: numeric_label})
        )
    path = source.path if typed else job.folder.table_path("typed")
    table, layout = TableSource(path, key, label).read(spark)

    def build_normalized() -> DataFrame:
        fit = scaling.Fit.of(table, layout)
        return scaling.rescale(*fit.indexer.apply(table, layout), fit.bounds, formula)

    settings = {
        "rule": "sequential",
        "gate": "value_sum",
        "accumulate": False,
        "steps": None,
        "seed": DEFAULT_SEED,
    }
    report = run_mixed_weighting(job, table, layout, path, **settings)
    job.stage("normalized", build_normalized)
    return job.finish(**report)


def raw_to_reduced_table(
    spark: SparkSession,
    lines: LineSource,
    names: NamesSource,
    output: str,
    *,
    separator: str = ",",
    missing: str | None = None,
    label: str = "class",
    negative: str = NEGATIVE,
    top: int = DEFAULT_TOP_N,
    share: float = prototypes.SELECTION_FRACTION,
    iterations: int = prototypes.ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Build a small training table, ``reduced``, from headerless files.

    Lines are deduplicated and parsed into ``typed``, with fields equal to ``missing`` read as null. The rows
    are then normalized and ``balanced``, projected to the ``top`` features, and reduced to a fraction ``share``
    by prototype selection. Rows missing a selected feature cannot be prototypes and are counted as incomplete.
    The stored ``dictionary`` and ``ranges`` can be used to apply the same scaling to new data.
    """
    parse_options = {
        "lines": lines,
        "names": names,
        "separator": separator,
        "missing": missing,
        "label": label,
    }
    settings = {
        "negative": negative,
        "top": top,
        "share": share,
        "iterations": iterations,
        "seed": seed,
    }
    job = Job(spark, output, "raw_to_reduced_table", **parse_options, **settings)

    def build_typed() -> DataFrame:
        distinct_lines = lines.read_distinct(spark)
        cleaned = (
            clear_null_markers(distinct_lines, missing, separator)
            if missing
            else distinct_lines
        )
        return parse_named_lines(
            cleaned, append_label_if_missing(names.read(spark), label), separator, label
        ).table

    raw = job.stage("typed", build_typed)
    layout = Layout.of(raw, raw.columns[0], label)
    fitted_tables = write_fitted_statistics(job, Statistics.of(raw, layout), layout)

    def build_balanced() -> DataFrame:
        binarized = binarize_label(raw, layout, negative)
        fit = scaling.Fit.from_tables(*fitted_tables)
        sample = undersample(
            binarized,
            layout,
            ClassCounts.of(binarized, layout).require_both().keep_fraction,
            seed,
        )
        return scaling.rescale(*fit.indexer.apply(sample, layout), fit.bounds)

    top_df, top_layout = write_top_features(
        job, job.stage("balanced", build_balanced), replace(layout, texts=()), top
    )
    if not top_layout.features:
        raise DataError(weighting.NO_THRESHOLD_MESSAGE)
    packed = pack_features(top_df, top_layout)
    num_complete, num_rows = packed.selectExpr(
        f"count_if({points.is_complete(top_layout)})", "count(*)"
    ).collect()[0]

    def build_reduced() -> DataFrame:
        vectors = points.labeled_vectors(packed, top_layout).toDF(*points.POINT_COLUMNS)
        selection = prototypes.hill_climb(
            vectors, prototypes.bucket_count(num_complete), share, iterations, seed=seed
        )
        columns = [
            f"point_id AS {top_layout.key_sql}",
            "features",
            f"INT(label) AS {top_layout.label_sql}",
        ]
        return unpack_features(
            selection.filter("selected").selectExpr(*columns), top_layout
        )

    job.stage("reduced", build_reduced)
    return job.finish(
        balanced_rows=num_rows,
        incomplete_rows=num_rows - num_complete,
        features=list(top_layout.features),
    )
