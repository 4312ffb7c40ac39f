"""Jobs that start, run and resume the search for cell weights."""

from collections.abc import Iterator
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tabwinnow.functions import numbers, sql
from tabwinnow.functions.cells import CELL_FIELDS
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.layout import Layout
from tabwinnow.limits import KIB
from tabwinnow.operators import ranking, search, weighting
from tabwinnow.operators.columns import pack_features, unpack_features
from tabwinnow.operators.encoding import index_keeping_originals
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.operators.search import DEFAULT_STEPS, SMALL_BATCHES
from tabwinnow.plans.job import Job, JobResult
from tabwinnow.session import with_default_settings
from tabwinnow.sources.delimited import parse_headed_lines
from tabwinnow.sources.lines import LineSource
from tabwinnow.sources.snapshots import SnapshotStore
from tabwinnow.sources.tables import TableSource, repartition_small_input

# Target bytes per task for small inputs. The search covers every row of mixed files, but few rows of a scaled table.
MIXED_BYTES_PER_TASK = 64 * KIB
SCALED_BYTES_PER_TASK = 512 * KIB


def _cell_write_options(layout: Layout) -> dict[str, str]:
    """Return Parquet write options that store cells compactly.

    Values and bracket bounds often repeat, so they keep dictionary encoding. It is disabled for random weights
    and their products, where it only adds overhead; those compress only with an entropy-coding codec.
    """
    random_columns = (
        f"{name}.{field}" for name in layout.features for field in ("weight", "res")
    )
    return {
        "compression": "zstd",
        **{f"parquet.enable.dictionary#{column}": "false" for column in random_columns},
    }


def weigh_features(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    rule: str = "sequential",
    steps: int = DEFAULT_STEPS,
    top: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Balance a scaled table, search for each cell's weight and rank the features by their weights.

    Writes the balanced rows to ``weighted``, with one cell per feature plus the row sums, and a ``ranking``
    computed from the stored weights. Reports the ``top`` features with their weight products.
    """
    search.check_search(rule, steps)
    settings = {"rule": rule, "steps": steps, "top": top, "seed": seed}
    job = Job(spark, output, "weigh_features", source=source, **settings)
    return job.finish(
        **run_weighting_and_ranking(job, *source.read(spark), source.path, **settings)
    )


def run_weighting_and_ranking(
    job: Job,
    df: DataFrame,
    layout: Layout,
    path: str,
    *,
    rule: str,
    steps: int | None,
    top: int,
    seed: int,
) -> dict:
    """Run the ``weighted`` and ``ranking`` stages of a job on the table at ``path``, and return the report.

    If ``steps`` is None, cells get the weights that the sequential search converges to.
    """

    @cache
    def get_balance_result() -> weighting.BalanceResult:
        return weighting.balance_and_find_threshold(
            pack_features(df, layout), layout, seed
        )

    def compute_balance_stats() -> dict:
        _, threshold, positive_count, negative_count = get_balance_result()
        return {
            "cut": weighting.require_threshold(threshold),
            "positives": positive_count,
            "negatives": negative_count,
        }

    report = job.note("balance", compute_balance_stats)
    threshold = report["cut"]

    def build_weighted() -> DataFrame:
        balanced_df = repartition_small_input(
            get_balance_result().rows, layout.key, path, SCALED_BYTES_PER_TASK
        )
        cells_df = search.weigh(balanced_df, layout, threshold, rule, steps, seed)
        return unpack_features(
            weighting.with_row_sums(cells_df, layout), layout, "cells"
        )

    with with_default_settings(df.sparkSession, SMALL_BATCHES):
        stored_df = job.stage(
            "weighted", build_weighted, options=_cell_write_options(layout)
        )
    # Lagged weights may not converge to their targets. They then vary randomly, so no rounding is needed to handle ties.
    ranking_options = (
        {"order": "log_product", "cut": threshold} if rule == "lagged" else {}
    )
    ranking_df = job.stage(
        "ranking",
        lambda: ranking.rank_by_weight_product(
            stored_df, layout, top, **ranking_options
        ),
    )
    return {**report, "selected": _collect_top_products(ranking_df)}


def _collect_top_products(ranking_df: DataFrame) -> list[dict]:
    selected_df = ranking_df.filter("selected").selectExpr(
        "rank", "feature", "product", "log_product"
    )
    return [row.asDict() for row in sorted(selected_df.collect())]


def weigh_mixed_files(
    spark: SparkSession,
    lines: LineSource,
    output: str,
    *,
    separator: str = "|",
    label: str = "class",
    rule: str = "null_on_tie",
    gate: str = "weighted_sum",
    accumulate: bool = True,
    steps: int = DEFAULT_STEPS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Compute cell weights for mixed-type files that each have a header row, without scaling or balancing.

    Categorical features are indexed by ascending frequency, and their cells keep the ``original`` string. The last
    column of ``weighted`` contains each row's scores; with ``accumulate``, the final score includes the initial one.
    ``products`` contains each feature's product of final weights.
    """
    search.check_search(rule, steps)
    settings = {
        "rule": rule,
        "gate": gate,
        "accumulate": accumulate,
        "steps": steps,
        "seed": seed,
    }
    job = Job(
        spark,
        output,
        "weigh_mixed_files",
        lines=lines,
        separator=separator,
        label=label,
        **settings,
    )
    typed_df = job.stage(
        "typed",
        lambda: parse_headed_lines(*lines.read_headed(spark), separator, label).table,
    )
    layout = Layout.of(typed_df, typed_df.columns[0], label)
    return job.finish(
        **run_mixed_weighting(
            job, typed_df, layout, job.folder.table_path("typed"), **settings
        )
    )


def weigh_mixed_table(
    spark: SparkSession,
    source: TableSource,
    output: str,
    *,
    rule: str = "null_on_tie",
    gate: str = "weighted_sum",
    accumulate: bool = True,
    steps: int = DEFAULT_STEPS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Compute cell weights like ``weigh_mixed_files``, but for a typed table with a numeric label."""
    search.check_search(rule, steps)
    settings = {
        "rule": rule,
        "gate": gate,
        "accumulate": accumulate,
        "steps": steps,
        "seed": seed,
    }
    job = Job(spark, output, "weigh_mixed_table", source=source, **settings)
    return job.finish(
        **run_mixed_weighting(job, *source.read(spark), source.path, **settings)
    )


def run_mixed_weighting(
    job: Job,
    typed: DataFrame,
    source_layout: Layout,
    path: str,
    *,
    rule: str,
    gate: str,
    accumulate: bool,
    steps: int | None,
    seed: int,
) -> dict:
    """Run the ``weighted`` and ``products`` stages of a job on the mixed-type table at ``path``, and return the report.

    If ``steps`` is None, cells get the weights that the sequential search converges to.
    """
    indexed_df, indexed_layout = index_keeping_originals(typed, source_layout, "rare")

    # Use fixed internal column names while the features are packed, to avoid collisions with names in the header.
    passthrough_aliases = [f"carried_{i}" for i in range(len(source_layout.carry))]
    layout = replace(
        indexed_layout,
        key="line_id",
        carry=(*passthrough_aliases, "originals"),
        label="class",
    )
    packed_df = pack_features(indexed_df, indexed_layout).toDF(
        "line_id", *layout.carry, "features", "class"
    )
    packed_df = repartition_small_input(
        packed_df, layout.key, path, MIXED_BYTES_PER_TASK
    )
    initial_df = weighting.with_row_sums(
        weighting.init_cells(packed_df, layout, seed), layout
    )

    def find_threshold() -> dict:
        candidate = weighting.collect_threshold(initial_df, layout, gate)
        # A fixed number of steps works with any threshold, but the convergence limit exists only for a positive one.
        return {
            "cut": weighting.require_threshold(
                candidate if steps is not None or (candidate or 0) > 0 else None
            )
        }

    threshold = job.note("cut", find_threshold)["cut"]
    final_score_expr = (
        f"{'weighted_sum + ' if accumulate else ''}{numbers.total('cells.res')}"
    )
    scores_expr = sql.struct(
        value_sum="value_sum",
        initial_score="weighted_sum",
        final_score=final_score_expr,
    )
    if steps is None:
        layout_with_sums = replace(
            layout, carry=(*layout.carry, "value_sum", "weighted_sum")
        )
        cells_df = search.weigh(
            weighting.extract_values(initial_df, layout_with_sums),
            layout_with_sums,
            threshold,
            rule,
            steps,
        )
    else:
        cells_df = search.search_weights(
            initial_df, layout, threshold, rule, steps, seed
        )
    weighted_df = cells_df.selectExpr(
        f"line_id AS {source_layout.key_sql}",
        *(
            f"{alias} AS {sql.quote(name)}"
            for alias, name in zip(passthrough_aliases, source_layout.carry)
        ),
        *_cell_columns_with_originals(source_layout),
        f"class AS {source_layout.label_sql}",
        f"{scores_expr} AS {sql.unique_name('scores', typed.columns)}",
    )
    with with_default_settings(typed.sparkSession, SMALL_BATCHES):
        stored_df = job.stage(
            "weighted", lambda: weighted_df, options=_cell_write_options(source_layout)
        )
    products_df = job.stage(
        "products",
        lambda: ranking.rank_by_weight_product(
            stored_df, source_layout, top=source_layout.width
        ),
    )
    return {"cut": threshold, "products": _collect_top_products(products_df)}


def _cell_columns_with_originals(layout: Layout) -> Iterator[str]:
    """Yield one column expression per packed cell. Categorical cells also include their string from ``originals``."""
    for position, name in enumerate(layout.features):
        cell_expr = f"cells[{position}]"
        if name in layout.texts:
            fields = {field: f"{cell_expr}.{field}" for field in CELL_FIELDS}
            cell_expr = sql.struct(
                **fields, original=f"originals[{layout.texts.index(name)}]"
            )
        yield f"{cell_expr} AS {sql.quote(name)}"


def start_search(
    spark: SparkSession, source: TableSource, output: str, *, seed: int = DEFAULT_SEED
) -> JobResult:
    """Write every row of a scaled table to ``weighted``, with initialized cells and row sums."""
    job = Job(spark, output, "start_search", source=source, seed=seed)
    df, layout = source.read(spark)

    def build_weighted() -> DataFrame:
        cells_df = weighting.init_cells(
            repartition_small_input(pack_features(df, layout), layout.key, source.path),
            layout,
            seed,
        )
        return unpack_features(
            weighting.with_row_sums(cells_df, layout), layout, "cells"
        )

    job.stage("weighted", build_weighted, options=_cell_write_options(layout))
    return job.finish()


def resume_search(
    spark: SparkSession,
    source: TableSource,
    cut: float,
    output: str,
    *,
    steps: int = DEFAULT_STEPS,
    save_every: int = 250,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Resume a search from its saved brackets, for ``steps`` more steps or until no bracket can shrink further.

    The state and completed step count are checkpointed under ``progress``, and an interrupted run resumes from the
    last complete checkpoint. The final cells are written to ``weighted``, in the layout of the saved table.
    Cells without a finite value, including null cells, are skipped and written unchanged.
    The result's ``progress`` table also flags brackets that were invalid and had to be ``restarted``.
    """
    if min(steps, save_every) < 1:
        raise ValueError("steps and save_every must be at least 1")
    job = Job(
        spark,
        output,
        "resume_search",
        source=source,
        cut=cut,
        steps=steps,
        save_every=save_every,
        seed=seed,
    )
    saved_df, layout = source.read(spark)
    job.begin()
    checkpoints = SnapshotStore(spark, f"{output}/progress")
    if checkpoints.latest:
        state_df = checkpoints.latest.table("cells")
        steps_done = checkpoints.latest.facts["steps_done"]
    else:
        cells_df = repartition_small_input(
            weighting.pack_cells(saved_df, layout), layout.key, source.path
        )
        state_df = search.reopen_brackets(cells_df, layout)
        steps_done = 0
    while steps_done == 0 or (
        steps_done < steps and search.has_open_brackets(state_df)
    ):
        steps_to_run = min(save_every, steps - steps_done)
        next_state_df = search.search_weights(
            state_df,
            layout,
            cut,
            "sequential",
            steps_to_run,
            seed,
            steps_done=steps_done,
        )
        steps_done += steps_to_run
        with with_default_settings(spark, SMALL_BATCHES):
            state_df = checkpoints.add(
                {"cells": next_state_df}, steps_done=steps_done
            ).table("cells")
    weighted_df = unpack_features(
        search.restore_skipped_cells(state_df, layout), layout, "cells"
    ).selectExpr(*map(sql.quote, saved_df.columns))
    job.stage("weighted", lambda: weighted_df, options=_cell_write_options(layout))
    result = job.finish(steps_done=steps_done)
    return JobResult({**result.tables, "progress": state_df}, result.report)
