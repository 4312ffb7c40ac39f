"""Redundant feature detection. Ranking scores features independently, so it selects duplicates together."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.functions import sql
from tabwinnow.layout import Layout
from tabwinnow.operators import ranking, weighting
from tabwinnow.operators.columns import aggregate_features, filter_by_class
from tabwinnow.operators.ranking import DEFAULT_TOP_N
from tabwinnow.sources.workspace import checkpoint

# Feature statistics over pairwise-complete rows, mapped to the aggregate that merges their partial results.
MOMENT_AGGREGATES = {
    "rows": "sum",
    "products": "sum",
    "total": "sum",
    "squares": "sum",
    "low": "min",
    "high": "max",
}


def find_redundant_features(
    packed: DataFrame, layout: Layout, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each ``feature`` with its ``rank`` and the ``closest`` higher-ranked feature by absolute correlation.

    ``correlation`` is the Pearson correlation over the ``shared_rows`` of class 0 or 1 where both features are finite.
    It is undefined if either is constant on those rows. Ties, to six decimal places, are broken by rank. If no
    threshold can be derived from the table, features are ranked in column order.
    """
    df = filter_by_class(packed, layout, 0, 1)
    scores = ranking.log_products(
        weighting.with_threshold(
            df, weighting.find_threshold(packed, layout) or np.inf
        ),
        layout,
    )
    stats = aggregate_features(
        scores,
        layout.features,
        {"log_product": "sum(log_product)", "mean": "sum(mean_value)"},
    )
    ranked = checkpoint(ranking.add_rank(stats, top=top))
    _, positions, names, means = zip(
        *sorted(ranked.select("rank", "position", "feature", "mean").collect())
    )

    pairs = _pair_moments(df, list(positions), np.array(means)).filter(
        "low < high AND other_low < other_high"
    )
    denominator = "sqrt(squares - total * total / rows) * sqrt(other_squares - other_total * other_total / rows)"
    correlation = (
        f"try_divide(products - total * other_total / rows, nanvl({denominator}, 0D))"
    )
    correlations = pairs.selectExpr("*", f"{correlation} AS r").filter("r IS NOT NULL")
    match_struct = sql.struct(
        closest=f"{sql.array(map(sql.text, names))}[other_rank - 1]",
        correlation="greatest(least(r, 1D), -1D)",
        shared_rows="BIGINT(rows)",
    )
    best_match = F.expr(
        f"max_by({match_struct}, struct(round(abs(r), 6), -other_rank)) AS partner"
    )
    feature_matches = F.broadcast(correlations.groupBy("rank").agg(best_match))
    return ranked.join(feature_matches, "rank", "left").select(
        "feature", "rank", "selected", "partner.*"
    )


def _pair_moments(
    df: DataFrame, positions_by_rank: list[int], means: np.ndarray
) -> DataFrame:
    """Compute :data:`MOMENT_AGGREGATES` for both features of each pair, keyed by ``rank`` and a smaller ``other_rank``.

    Each task pre-aggregates with matrix products and emits one row per pair, regardless of its input size.
    """
    pair_indices = np.tril_indices(len(positions_by_rank), -1)
    ufuncs = {"sum": np.add, "min": np.fmin, "max": np.fmax}
    columns = MOMENT_AGGREGATES | {
        f"other_{name}": MOMENT_AGGREGATES[name]
        for name in ("total", "squares", "low", "high")
    }

    def compute_batch_moments(values: np.ndarray) -> dict[str, np.ndarray]:
        is_finite = np.isfinite(values)
        centred = np.where(is_finite, values - means, 0)
        has_missing = ~is_finite.all(axis=1)
        missing = np.float64(~is_finite[has_missing])
        moments = {"products": centred.T @ centred}
        for name, terms in (
            ("rows", np.float64(is_finite)),
            ("total", centred),
            ("squares", centred**2),
        ):
            moments[name] = terms.sum(axis=0)[:, None] - terms[has_missing].T @ missing
        # Min and max are only used to detect constant features, so the complete rows are usually sufficient.
        for name in ("low", "high"):
            extrema = ufuncs[MOMENT_AGGREGATES[name]].reduce(
                values[~has_missing], initial=np.nan
            )
            moments[name] = extrema[:, None].repeat(len(extrema), axis=1)
        for feature in np.flatnonzero(~(moments["low"][:, 0] < moments["high"][:, 0])):
            row_mask = has_missing & is_finite[:, feature]
            pair_values = np.where(
                is_finite[row_mask], values[row_mask, feature, None], np.nan
            )
            for name in ("low", "high"):
                moments[name][feature] = ufuncs[MOMENT_AGGREGATES[name]].reduce(
                    np.vstack([moments[name][feature], pair_values])
                )
        return moments

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values = (
                batch["features"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            for name, matrix in compute_batch_moments(
                values[:, positions_by_rank]
            ).items():
                totals[name] = (
                    ufuncs[MOMENT_AGGREGATES[name]](totals[name], matrix)
                    if name in totals
                    else matrix
                )
        if totals:
            totals |= {f"other_{name}": matrix.T for name, matrix in totals.items()}
            ranks = {
                "rank": np.int32(pair_indices[0] + 1),
                "other_rank": np.int32(pair_indices[1] + 1),
            }
            yield pa.record_batch(
                ranks | {name: totals[name][pair_indices] for name in columns}
            )

    schema = ", ".join(
        ["rank int", "other_rank int", *(f"{name} double" for name in columns)]
    )
    partials = (
        df.select("features")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("rank", "other_rank")
    )
    return partials.agg(
        *(
            F.expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in columns.items()
        )
    )
