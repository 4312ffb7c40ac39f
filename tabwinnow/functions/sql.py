"""Helpers for quoting SQL identifiers and building literals."""

import math
import re
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. ``$`` is also escaped because Spark substitutes ``${...}`` in SQL text."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def double(value: float | None) -> str:
    """Build a double literal that round-trips to exactly ``value``."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isfinite(value):
        return f"({float(value)!r}D)"
    return f"CAST('{value}' AS DOUBLE)"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it differs from every existing name, ignoring case as Spark does."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
