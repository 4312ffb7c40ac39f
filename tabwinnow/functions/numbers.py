"""Numeric expressions that treat NaN and infinite values as missing."""

import math
from collections.abc import Iterable

from tabwinnow.functions import sql

INFINITY = sql.double(math.inf)


def is_finite(value: str) -> str:
    """Check whether a value is finite. False for NaN, which Spark orders above infinity; null for null input."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def vector(columns: Iterable[str]) -> str:
    """Assemble the given columns into an array of doubles."""
    elements = [f"CAST({sql.quote(name)} AS DOUBLE)" for name in columns]
    return sql.array(elements) if elements else "CAST(array() AS ARRAY<DOUBLE>)"


def nullify_non_finite(values: str) -> str:
    """Replace the non-finite elements of an array of doubles with null."""
    return f"transform({values}, item -> {finite_or_null('item')})"


def all_finite(values: str) -> str:
    """Return true if every element of an array of doubles is finite, otherwise false or null."""
    return (
        f"(NOT coalesce(array_contains({values}, {sql.double(-math.inf)}), true)"
        f" AND array_max({values}) < {INFINITY})"
    )


def total(items: str, term: str = "item") -> str:
    """Sum ``term`` over each ``item`` of an array, from left to right.

    The result is null if any term is null or non-finite.
    """
    return f"aggregate({items}, 0D, (so_far, item) -> so_far + {term}, so_far -> {finite_or_null('so_far')})"
