"""The weighted cell struct and its update rules.

A cell holds a feature's ``value``, its current ``weight``, ``res`` (a weight times the value) and the
bounds ``max`` and ``min`` of the bracket from which the next weight is sampled. The search is a randomized
bisection for ``weight * value = threshold``: a weight becomes the upper bound if its ``res`` is above the
threshold, and the lower bound if it is below. The rules differ in how the next weight is sampled:

``sequential``
    Samples from the narrowed bracket. Converges to :func:`converged_weight`.
``null_on_tie``
    Like ``sequential``, but permanently nulls the weight if ``res`` equals the threshold or is null.
``lagged``
    Computes every field from the previous state, so ``res`` lags the weight by one step. The bracket can
    end up excluding the target or having inverted bounds.
"""

from tabwinnow.functions import draws, numbers, sql

CELL_FIELDS = ("weight", "value", "res", "max", "min")
CELL_TYPE = "struct<" + ", ".join(f"{name}: double" for name in CELL_FIELDS) + ">"
UPDATE_RULES = ("sequential", "null_on_tie", "lagged")

# A weight within this distance of its target is considered converged.
TOLERANCE = 1e-6


def validate_rule(rule: str) -> None:
    if rule not in UPDATE_RULES:
        raise ValueError(f"the rule must be one of {UPDATE_RULES}, not {rule!r}")


def initial_cell(weight: str, value: str, low: str = "0D", high: str = "1D") -> str:
    """Build the initial cell for a search. The bracket defaults to [0, 1]."""
    return sql.struct(
        weight=weight, value=value, res=f"{weight} * {value}", max=high, min=low
    )


def sanitize_cell(cell: str) -> str:
    """Replace non-finite fields with null. A null cell becomes a struct of null fields."""
    return sql.struct(
        **{name: numbers.finite_or_null(f"{cell}.{name}") for name in CELL_FIELDS}
    )


def step_cell(cell: str, threshold: str, rule: str, random_value: str) -> str:
    """Apply one step of ``rule`` to the cell, given a uniform random value in [0, 1)."""
    validate_rule(rule)
    high = f"IF({cell}.res > {threshold}, {cell}.weight, {cell}.max)"
    low = f"IF({cell}.res < {threshold}, {cell}.weight, {cell}.min)"
    if rule == "lagged":
        weight = draws.between(f"{cell}.min", f"{cell}.max", random_value)
        res = f"{cell}.weight * {cell}.value"
        return sql.struct(
            weight=weight, value=f"{cell}.value", res=res, max=high, min=low
        )
    weight = draws.between(low, high, random_value)
    if rule == "null_on_tie":
        weight = f"IF({cell}.res != {threshold}, {weight}, NULL)"
    return initial_cell(weight, f"{cell}.value", low, high)


def converged_weight(value: str, threshold: str) -> str:
    """Return the weight the sequential search converges to for a positive threshold, or null for a missing value."""
    return f"IF({numbers.is_finite(value)}, IF({value} > {threshold}, {threshold} / {value}, 1D), NULL)"


def exceeds_threshold(value: str, threshold: str) -> str:
    """Check whether a value is finite and above the threshold, meaning its converged weight is below 1."""
    return f"({value} > {threshold} AND {value} < {numbers.INFINITY})"


def log_weight(value: str, threshold: str) -> str:
    """Return the natural log of the converged weight, or 0 for a missing value."""
    return f"IF({exceeds_threshold(value, threshold)}, ln({threshold} / {value}), 0D)"
