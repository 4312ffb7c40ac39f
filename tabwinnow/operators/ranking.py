"""Feature ranking by weight product, in ascending order.

Products over many rows underflow to 0, so features are compared by ``log_product``, the sum of the
logarithms. Cells are exploded directly into a partial aggregate: each task shuffles one row per feature,
and every window in this module spans one row per feature.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import cells, draws, numbers, sql
from tabwinnow.functions.draws import DEFAULT_SEED
from tabwinnow.layout import Layout
from tabwinnow.operators import weighting
from tabwinnow.operators.columns import (
    aggregate_features,
    explode_features,
    feature_name,
    filter_by_class,
)
from tabwinnow.operators.lookup import ENTRY_BYTES, Lookup, apply_lookups
from tabwinnow.operators.sampling import ClassCounts
from tabwinnow.sources.workspace import checkpoint_with_metrics

# Default number of features to select.
DEFAULT_TOP_N = 90

# Round so that floating-point summation order does not break ties between identical features.
BY_LOG_PRODUCT = "round(log_product, 6)"

# Products with a logarithm below this value are reported as 0.
LOG_UNDERFLOW = -700

# Histogram bins for the estimated ranking are 3% wide. The full range of doubles needs fewer than 50,000 bins.
BINS_PER_LOG_UNIT = 32


def add_rank(
    scores: DataFrame,
    order: str = BY_LOG_PRODUCT,
    top: int = DEFAULT_TOP_N,
    within: str | None = None,
) -> DataFrame:
    """Add a one-based ``rank``, with ties broken by column order, and flag the ``top`` features as ``selected``."""
    partition = f"PARTITION BY {within}" if within else ""
    ranked = scores.selectExpr(
        "*", f"row_number() OVER ({partition} ORDER BY {order}, position) AS rank"
    )
    return ranked.selectExpr("*", f"rank <= {top} AS selected")


def log_products(df: DataFrame, layout: Layout, *group_cols: str) -> DataFrame:
    """Compute the ``log_product`` of converged weights, ``filled`` and ``mean_value`` per ``feature`` and group.

    ``df`` must be packed and have a ``cut`` (threshold) column that is constant within each group.
    """
    totals = (
        explode_features(df, "features", *group_cols, "cut")
        .groupBy(*group_cols, "position")
        .agg(
            F.expr("max(cut) AS cut"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count({numbers.finite_or_null('value')}) AS filled"),
            F.expr(f"avg({numbers.finite_or_null('value')}) AS mean_value"),
            F.expr(f"sum({cells.log_weight('value', 'cut')}) AS log_product"),
        )
    )
    return totals.selectExpr("*", f"{feature_name(layout.features)} AS feature")


def rank_features(
    packed: DataFrame, layout: Layout, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank all features by their converged weights over all rows of class 0 or 1."""
    return add_rank(
        log_products(weighting.with_derived_threshold(packed, layout), layout), top=top
    )


def rank_by_weight_product(
    df: DataFrame,
    layout: Layout,
    top: int = DEFAULT_TOP_N,
    order: str = BY_LOG_PRODUCT,
    cut: float | None = None,
) -> DataFrame:
    """Rank features by the weights of a stored weighted table.

    Missing and negative weights are skipped. A zero weight makes the ``product`` exactly 0, so such
    features rank first, and features with no weights rank last. If the threshold ``cut`` is given,
    ``missed`` counts the cells above it whose weight did not converge.
    """
    fields = ("weight",) if cut is None else ("weight", "value")
    columns = [sql.quote(name) for name in layout.features]
    # Select struct fields explicitly so that nested schema pruning skips the rest.
    arrays = (
        f"{sql.array(f'{column}.{field}' for column in columns)} AS {field}"
        for field in fields
    )
    projected = df.selectExpr(f"{layout.label_sql} = 1 AS is_positive", *arrays)
    valid_df = (
        explode_features(projected, f"arrays_zip({', '.join(fields)})", "is_positive")
        .selectExpr(
            "is_positive", "position", "value.*", "ln(value.weight) AS log_weight"
        )
        .filter(f"weight >= 0 AND weight < {numbers.INFINITY}")
    )
    agg_exprs = {
        "weight_count": "count(*)",
        "zero_weights": "count_if(weight = 0)",
        "log_product": "sum(log_weight)",
        "positive_log_product": "sum(IF(is_positive, log_weight, 0))",
    }
    if cut is not None:
        not_converged = (
            f"abs(weight - {sql.double(cut)} / value) > {sql.double(cells.TOLERANCE)}"
        )
        agg_exprs["missed"] = (
            f"count_if(IF(value > {sql.double(cut)}, {not_converged}, false))"
        )
    product_expr = f"""CASE
        WHEN zero_weights > 0 OR log_product < {LOG_UNDERFLOW} THEN 0D
        WHEN weight_count > 0 THEN exp(log_product) END"""
    products = aggregate_features(valid_df, layout.features, agg_exprs).selectExpr(
        "*", f"{product_expr} AS product"
    )
    return add_rank(
        products,
        f"weight_count = 0, zero_weights = 0, IF(zero_weights = 0, {order}, 0)",
        top,
    )


def rank_by_class_gap(
    packed: DataFrame, layout: Layout, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank features by the difference in mean log weight between classes, largest absolute ``gap`` first."""
    per_class = log_products(
        weighting.with_derived_threshold(packed, layout), layout, layout.label_sql
    )
    means = per_class.groupBy("feature", "position").agg(
        F.expr(
            f"max(IF({layout.label_sql} = 1, try_divide(log_product, filled), NULL)) AS positive_mean"
        ),
        F.expr(
            f"max(IF({layout.label_sql} = 0, try_divide(log_product, filled), NULL)) AS negative_mean"
        ),
    )
    gaps = means.selectExpr("*", "positive_mean - negative_mean AS gap")
    return add_rank(gaps, "round(abs(gap), 9) DESC NULLS LAST", top)


def rank_within_groups(
    packed: DataFrame, layout: Layout, group_col: str, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank features for each non-null value of the passthrough column ``group_col``, using per-group thresholds."""
    quoted_col = sql.quote(group_col)
    df = filter_by_class(packed, layout, 0, 1).filter(f"{quoted_col} IS NOT NULL")
    sums = weighting.positive_sums(df, layout)
    thresholds = (
        sums.groupBy(quoted_col)
        .agg(F.expr(f"max(value_sum) / {layout.width} AS cut"))
        .filter("cut > 0")
    )
    thresholds, num_groups = checkpoint_with_metrics(thresholds, "count(*)")
    df = apply_lookups(
        df, [Lookup(group_col, "cut", thresholds, num_groups * ENTRY_BYTES)], layout.key
    )
    return add_rank(
        log_products(df.filter("cut IS NOT NULL"), layout, quoted_col),
        top=top,
        within=quoted_col,
    )


def rank_under_cuts(
    packed: DataFrame,
    layout: Layout,
    percents: Sequence[int] = (50, 75, 100, 125, 150),
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank features at each ``cut_percent`` of the table's threshold, in one pass with one logarithm per cell."""
    min_percent = min(percents)
    if min_percent <= 0:
        raise ValueError("every percentage of the cut must be above 0")
    values = explode_features(
        weighting.with_derived_threshold(packed, layout), "features", "cut"
    )
    values = values.selectExpr(
        "*",
        f"{cells.log_weight('value', f'(cut * {min_percent} / 100)')} AS lowest_log",
    )
    # Scaling the threshold by a factor adds log(factor) to each log weight, with the result capped at 0.
    score_structs = (
        sql.struct(
            cut_percent=str(percent),
            cut=f"max(cut) * {percent} / 100",
            log_product=f"sum(least(lowest_log + {sql.double(math.log(percent / min_percent))}, 0D))",
        )
        for percent in percents
    )
    totals = values.groupBy("position").agg(
        F.expr(f"{sql.array(score_structs)} AS outcomes")
    )
    scores = totals.selectExpr(
        "position", f"{feature_name(layout.features)} AS feature", "inline(outcomes)"
    )
    return add_rank(scores, top=top, within="cut_percent")


def rank_over_samples(
    packed: DataFrame,
    layout: Layout,
    runs: int = 20,
    top: int = DEFAULT_TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank features on ``runs`` class-balanced samples in one pass, and count each feature's ``times_selected``.

    Positive rows are the same in every run, so they are aggregated once, as run 0, and added to each run.
    """
    fraction = sql.double(ClassCounts.of(packed, layout).keep_fraction)
    all_runs = f"sequence(1, {runs})"
    sampled_runs = f"filter({all_runs}, run -> {draws.uniform(seed, 'balance', layout.key_sql, 'run')} < {fraction})"
    samples = weighting.with_derived_threshold(packed, layout).selectExpr(
        "features",
        "cut",
        f"explode(IF({layout.label_sql} = 1, array(0), {sampled_runs})) AS run",
    )
    partial_sums = log_products(samples, layout, "run").selectExpr(
        "feature",
        "position",
        "log_product",
        "IF(run = 0, 0, row_count) AS negatives",
        f"explode(IF(run = 0, {all_runs}, array(run))) AS counted_in",
    )
    totals = partial_sums.groupBy(
        F.expr("counted_in AS run"), "feature", "position"
    ).agg(
        F.expr("sum(negatives) AS negatives"), F.expr("sum(log_product) AS log_product")
    )
    times_selected = (
        "CAST(count_if(selected) OVER (PARTITION BY position) AS INT) AS times_selected"
    )
    return add_rank(totals, top=top, within="run").selectExpr("*", times_selected)


def estimate_ranking(
    packed: DataFrame, layout: Layout, error: float = 0.02, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Approximate :func:`rank_features` with one scan instead of two, without sampling.

    The scan computes the exact threshold and a histogram of each feature's log values, so only the bin containing
    the threshold adds error. Each ``log_product`` is off by at most ``error`` times the number of rows times the
    feature's largest absolute log weight. Features whose bin is too coarse for this bound are recomputed exactly.
    """
    df = filter_by_class(packed, layout, 0, 1)
    positive_sum = (
        f"IF({layout.label_sql} = 1, {numbers.total('features')}, NULL) AS value_sum"
    )
    values = explode_features(
        df.selectExpr("features", positive_sum), "features", "value_sum"
    )
    log_values = values.selectExpr("*", f"ln({numbers.finite_or_null('value')}) AS log")
    bins = log_values.groupBy(
        "position", F.expr(f"floor(log * {BINS_PER_LOG_UNIT}) AS bin")
    ).agg(
        F.expr("count(*) AS count"),
        F.expr("sum(log) AS logs"),
        F.expr("min(log) AS low"),
        F.expr("max(log) AS high"),
        F.expr("max(value_sum) AS top_sum"),
    )
    bins, threshold = checkpoint_with_metrics(bins, f"max(top_sum) / {layout.width}")

    # A bin's excess over ln(cut) is smallest if its values are all equal and largest if all are at its min or max.
    lower_bound = "greatest(logs - count * ln(cut), 0D)"
    upper_bound = "(logs - count * low) / (high - low) * (high - ln(cut))"
    excess_bounds = weighting.with_threshold(bins, threshold).selectExpr(
        "*",
        f"IF(high > ln(cut), {lower_bound}, 0D) AS least",
        f"IF(high > ln(cut), IF(low < ln(cut), {upper_bound}, {lower_bound}), 0D) AS most",
    )
    tolerance = f"{sql.double(error)} * sum(count) * greatest(max(high) - ln(cut), 0D)"
    estimates = excess_bounds.groupBy("position", "cut").agg(
        F.expr("least(0D - sum(least + most) / 2, 0D) AS log_product"),
        F.expr(f"sum(most - least) / 2 > {tolerance} AS too_coarse"),
    )
    estimates, to_recompute = checkpoint_with_metrics(
        estimates, "collect_list(IF(too_coarse, position, NULL))"
    )
    scores = estimates.filter("NOT too_coarse").drop("too_coarse")
    if to_recompute:
        projected = df.selectExpr(
            f"{sql.array(f'features[{position}]' for position in to_recompute)} AS features"
        )
        exact = log_products(weighting.with_threshold(projected, threshold), layout)
        scores = scores.union(
            exact.selectExpr(
                f"{sql.array(map(str, to_recompute))}[position]", "cut", "log_product"
            )
        )
    named_scores = scores.selectExpr(
        "position", f"{feature_name(layout.features)} AS feature", "cut", "log_product"
    )
    return add_rank(named_scores, top=top)
