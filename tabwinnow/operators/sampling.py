"""Deterministic sampling, and class balancing by undersampling the negative class.

Whether a row is sampled depends on the seed and its key, so sampling is a plain filter: it needs no shuffle,
and the result does not depend on row order or partitioning.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow import limits
from tabwinnow.errors import DataError
from tabwinnow.functions import draws, sql
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.layout import Layout
from tabwinnow.operators.columns import filter_by_class
from tabwinnow.operators.lookup import ENTRY_BYTES, Lookup, apply_lookups
from tabwinnow.sources.workspace import checkpoint_with_metrics

# In exact-size sampling, each histogram pass resolves this many more bits of the cutoff sort key.
HISTOGRAM_BITS = 14


class ClassCounts(NamedTuple):
    positives: int
    negatives: int

    @classmethod
    def of(cls, table: DataFrame, layout: Layout) -> "ClassCounts":
        return cls(
            *class_ratio(table, layout).select("positives", "negatives").collect()[0]
        )

    @property
    def keep_fraction(self) -> float:
        """The fraction of negatives to keep to balance the classes, or 1 if they do not outnumber the positives."""
        return (
            self.positives / self.negatives if self.positives < self.negatives else 1.0
        )

    def require_both(self) -> "ClassCounts":
        if not (self.positives and self.negatives):
            raise DataError(
                f"a class is missing: {self.positives} rows have class 1 and {self.negatives} have class 0"
            )
        return self


def class_ratio(table: DataFrame, layout: Layout) -> DataFrame:
    """Return one row with the class counts, their ``ratio`` and the ``keep_fraction`` used for balancing."""
    label = layout.label_sql
    counts = table.selectExpr(
        f"count_if({label} = 1) AS positives",
        f"count_if({label} = 0) AS negatives",
        "count(*) AS all_rows",
    )
    return counts.selectExpr(
        "positives",
        "negatives",
        "all_rows - positives - negatives AS others",
        "try_divide(positives, negatives) AS ratio",
        "try_divide(least(positives, negatives), negatives) AS keep_fraction",
    )


def bernoulli_sample(
    table: DataFrame, layout: Layout, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return table.filter(
        f"{draws.uniform(seed, 'sample', layout.key_sql)} < {sql.double(fraction)}"
    )


def undersample(
    table: DataFrame, layout: Layout, fraction: float | str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep class 1, sample class 0 at ``fraction`` (a number or a column name) and drop all other classes."""
    probability = (
        sql.quote(fraction) if isinstance(fraction, str) else sql.double(fraction)
    )
    is_sampled = f"{draws.uniform(seed, 'balance', layout.key_sql)} < {probability}"
    return filter_by_class(table, layout, 0, 1).filter(
        f"{layout.label_sql} = 1 OR {is_sampled}"
    )


def balance_classes(
    table: DataFrame, layout: Layout, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Undersample class 0 so that its expected row count matches class 1."""
    return undersample(table, layout, ClassCounts.of(table, layout).keep_fraction, seed)


def balance_exactly(
    table: DataFrame, layout: Layout, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep exactly as many negatives as there are positives, or all if there are fewer.

    Each negative gets a random sort key, and those with the lowest keys are kept. Only the cutoff has to be
    found, which needs just the row key and the label; the full rows are never sorted.
    """
    counts = ClassCounts.of(table, layout)
    if not 0 < counts.positives < counts.negatives:
        return undersample(table, layout, counts.keep_fraction, seed)
    sort_key = draws.ticket(seed, "balance", layout.key_sql)
    sort_keys = filter_by_class(table, layout, 0).selectExpr(
        f"{sort_key} AS ticket", f"{layout.key_sql} AS holder"
    )
    cutoff_sort_key, cutoff_row_key = _nth_sort_key(
        sort_keys, counts.positives, counts.negatives
    )
    positive_or_below_cutoff = F.expr(
        f"{layout.label_sql} = 1 OR {sort_key} < {cutoff_sort_key}"
    )
    passes_tiebreak = F.expr(f"{sort_key} = {cutoff_sort_key}") & (
        F.col(layout.key_sql) <= cutoff_row_key
    )
    return filter_by_class(table, layout, 0, 1).filter(
        positive_or_below_cutoff | passes_tiebreak
    )


def _nth_sort_key(sort_keys: DataFrame, rank: int, num_candidates: int) -> tuple:
    """Return the (sort key, row key) pair at the 1-based ``rank`` in ascending order.

    Uses radix selection: histograms over increasingly long bit prefixes narrow the candidates until they are
    few enough to sort.
    """
    max_sort_rows = limits.TASK_BYTES.of(sort_keys.sparkSession) // ENTRY_BYTES
    remaining_bits = draws.RANDOM_BITS
    while num_candidates > max_sort_rows and remaining_bits:
        remaining_bits = max(0, remaining_bits - HISTOGRAM_BITS)
        prefix = f"shiftright(ticket, {remaining_bits})"
        for leading_bits, bucket_size in sorted(
            sort_keys.groupBy(F.expr(prefix)).count().collect()
        ):
            if rank <= bucket_size:
                sort_keys = sort_keys.filter(f"{prefix} = {leading_bits}")
                num_candidates = bucket_size
                break
            rank -= bucket_size
    return tuple(sort_keys.orderBy("ticket", "holder").offset(rank - 1).first())


def balance_within_groups(
    table: DataFrame, layout: Layout, group: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes within each value of ``group``, including null, and add the group's ``keep_fraction``."""
    positives, negatives = (
        f"count_if({layout.label_sql} = {value})" for value in (1, 0)
    )
    fraction = (
        f"IF({positives} < {negatives}, {positives} / {negatives}, 1D) AS keep_fraction"
    )
    fractions, num_groups = checkpoint_with_metrics(
        table.groupBy(sql.quote(group)).agg(F.expr(fraction)), "count(*)"
    )
    joined = apply_lookups(
        table,
        [Lookup(group, "keep_fraction", fractions, num_groups * ENTRY_BYTES)],
        layout.key,
    )
    return undersample(joined, layout, "keep_fraction", seed)
