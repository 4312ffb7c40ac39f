"""Operators that run the weight search.

Once the threshold ``cut`` is known, cells are independent, so the search needs no shuffle. A single step is a
plain SQL expression. Multiple steps run as a loop inside one Arrow stage, so the query plan does not grow with
the step count. Both implementations draw the same random numbers.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import cells, draws, numbers, sql
from tabwinnow.functions.cells import CELL_TYPE, CELL_FIELDS, UPDATE_RULES
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.kernels import bisection
from tabwinnow.layout import Layout
from tabwinnow.limits import MIB
from tabwinnow.operators import weighting

DEFAULT_STEPS = 1000

# A bracket this narrow, relative to its upper bound, has converged: it spans only a few doubles around the target.
CLOSED_WIDTH = 2e-15

# Each step makes several copies of the cells it updates, so batches are processed in blocks of this many cells.
BLOCK_CELLS = 1 << 16

# A Python worker holds whole input and output batches, and with wide rows Spark's default batches reach 64 MiB each.
# This config is read at execution time, not at planning time.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MIB)}


def check_search(rule: str, steps: int | None) -> None:
    """Validate the search parameters. ``steps=None`` requests the converged result."""
    cells.validate_rule(rule)
    if steps is None and rule != "sequential":
        raise ValueError(f"the {rule} rule has no known limit; give a number of steps")
    if steps is not None and steps < 0:
        raise ValueError(f"the number of steps cannot be {steps}")


def weigh(
    packed: DataFrame,
    layout: Layout,
    cut: float,
    rule: str = "sequential",
    steps: int | None = DEFAULT_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``cells`` of packed rows after a search from scratch, or at convergence if ``steps`` is None.

    The sequential rule gives missing values a null weight, since any weight drawn for them would be arbitrary.
    """
    check_search(rule, steps)
    if steps is None:
        return weighting.converged_cells(weighting.with_threshold(packed, cut), layout)
    weighted = search_weights(
        weighting.init_cells(packed, layout, seed), layout, cut, rule, steps, seed
    )
    if rule != "sequential":
        return weighted
    null_cell = cells.initial_cell(sql.double(None), sql.double(None))
    return weighted.withColumn(
        "cells",
        F.expr(f"transform(cells, cell -> IF(cell.value IS NULL, {null_cell}, cell))"),
    )


def step_cells(
    exploded: DataFrame,
    layout: Layout,
    cut: float,
    rule: str = "sequential",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Advance the output of :func:`~tabwinnow.operators.weighting.explode_cells` by one step.

    Use a different seed for each step; otherwise the same random draws are repeated.
    """
    draw = draws.uniform(seed, "search", layout.key_sql, "position")
    return exploded.withColumn(
        "cell", F.expr(cells.step_cell("cell", sql.double(cut), rule, draw))
    )


def search_weights(
    weighted: DataFrame,
    layout: Layout,
    cut: float,
    rule: str = "sequential",
    steps: int = DEFAULT_STEPS,
    seed: int = DEFAULT_SEED,
    steps_done: int = 0,
) -> DataFrame:
    """Advance packed ``cells`` by ``steps`` steps.

    A resumed search gives the same result as an uninterrupted one if ``steps_done`` is the number of steps
    already run. To minimize memory use on wide rows, compute the result with the ``SMALL_BATCHES`` config.
    """
    check_search(rule, steps)

    @F.arrow_udf(f"array<{CELL_TYPE}>")
    def search(rows: pa.Array, row_streams: pa.Array) -> pa.Array:
        input_fields = rows.flatten().flatten()
        streams = row_streams.flatten().to_numpy().view(np.uint64)
        result = np.empty((len(input_fields), len(streams)))
        for start in range(0, len(streams), BLOCK_CELLS):
            block = slice(start, start + BLOCK_CELLS)
            state = np.stack(
                [field[block].to_numpy(zero_copy_only=False) for field in input_fields]
            )
            result[:, block] = bisection.search(
                state,
                bisection.advance_streams(streams[block], steps_done),
                cut,
                rule,
                steps,
            )
        fields = [pa.array(field, from_pandas=True) for field in result]
        offsets = rows.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], pa.StructArray.from_arrays(fields, CELL_FIELDS)
        )

    return weighted.withColumn(
        "cells", search("cells", F.expr(_random_streams(layout, seed)))
    )


def _random_streams(layout: Layout, seed: int) -> str:
    stream = draws.keyed_hash(seed, "search", layout.key_sql, "position")
    return f"transform(sequence(0, {layout.width - 1}), position -> {stream})"


def reopen_brackets(weighted: DataFrame, layout: Layout) -> DataFrame:
    """Prepare saved ``cells`` for a search that starts with a random draw inside their brackets.

    Inverted bounds are swapped. A bracket with a bound that is null or outside [0, 1] is reset and flagged in the
    ``restarted`` array. Cells without a finite value are kept in ``set_aside`` for :func:`restore_skipped_cells`.
    """
    is_valid = "coalesce(cell.min >= 0 AND cell.min <= 1 AND cell.max >= 0 AND cell.max <= 1, false)"
    reopened_cell = cells.initial_cell(
        weight=sql.double(None),
        value=numbers.finite_or_null("cell.value"),
        low=f"IF({is_valid}, least(cell.min, cell.max), 0D)",
        high=f"IF({is_valid}, greatest(cell.min, cell.max), 1D)",
    )
    return weighted.selectExpr(
        *layout.around(f"transform(cells, cell -> {reopened_cell}) AS cells"),
        f"transform(cells, cell -> NOT {is_valid}) AS restarted",
        f"transform(cells, cell -> IF({numbers.is_finite('cell.value')}, NULL, cell)) AS set_aside",
    )


def restore_skipped_cells(reopened: DataFrame, layout: Layout) -> DataFrame:
    """Merge the cells that :func:`reopen_brackets` skipped back into ``cells`` after the search."""
    restored = "zip_with(cells, set_aside, (searched, saved) -> IF(searched.value IS NULL, saved, searched))"
    return reopened.selectExpr(*layout.around(f"{restored} AS cells"))


def has_open_brackets(weighted: DataFrame) -> bool:
    """Return whether further sequential steps could still narrow any cell's bracket."""
    is_open = f"cell.value IS NOT NULL AND cell.max - cell.min > cell.max * {sql.double(CLOSED_WIDTH)}"
    return bool(
        weighted.selectExpr(f"any(exists(cells, cell -> {is_open}))").collect()[0][0]
    )


def compare_rules(
    packed: DataFrame,
    layout: Layout,
    cut: float,
    eval_steps: Sequence[int] = (1, 2, 4, 8, 16, 32, 64, 128),
    tolerance: float = cells.TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run each ``rule`` from scratch on every finite value and report metrics at each ``step`` in ``eval_steps``.

    The metrics count all ``cells``, those ``converged`` to within ``tolerance`` of their target, the
    ``null_weights`` and the ``inverted`` brackets. Tasks emit only these counts.
    """
    eval_steps = sorted(set(eval_steps))
    metric_cols = ["cells", "converged", "null_weights", "inverted"]

    def compute_metrics(values: np.ndarray, streams: np.ndarray) -> pa.RecordBatch:
        counts = np.vstack(
            [
                bisection.trace_convergence(
                    values, streams, cut, rule, eval_steps, tolerance
                )
                for rule in UPDATE_RULES
            ]
        )
        steps = np.tile(np.int32(eval_steps), len(UPDATE_RULES))
        columns = [
            np.repeat(UPDATE_RULES, len(eval_steps)),
            steps,
            np.full(len(steps), len(values)),
            *counts.T,
        ]
        return pa.record_batch(columns, names=["rule", "step", *metric_cols])

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, streams = (
                column.flatten().to_numpy(zero_copy_only=False)
                for column in batch.columns
            )
            is_finite = np.isfinite(values)
            yield compute_metrics(values[is_finite], streams[is_finite].view(np.uint64))

    zeros = packed.sparkSession.createDataFrame(
        pa.table(compute_metrics(np.empty(0), np.empty(0, np.uint64)))
    )
    metrics = packed.selectExpr("features", _random_streams(layout, seed)).mapInArrow(
        evaluate_batches, zeros.schema
    )
    grouped = metrics.union(zeros.coalesce(1)).groupBy("rule", "step")
    return grouped.agg(*(F.expr(f"sum({name}) AS {name}") for name in metric_cols))
