"""Parsing, type inference and validation for the fields of delimited lines."""

from collections.abc import Sequence

from tabwinnow.functions import sql

# Column types from narrowest to widest. A field's rank is 0 if it is empty, otherwise the
# 1-based position of the narrowest type that can represent it.
TYPES = ("int", "bigint", "double", "string")
TYPE_RANKS = {name: rank for rank, name in enumerate(TYPES, start=1)}

# Possessive quantifiers keep matching linear in the length of a field.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = (
    r" *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
)


def matches(value: str, pattern: str) -> str:
    """Check whether the entire value matches a regular expression."""
    anchored = rf"\A{pattern}\z"
    return f"({value} RLIKE {sql.text(anchored)})"


def escape(separator: str) -> str:
    """Validate a single-character separator and escape it for use in a regular expression."""
    if len(separator) != 1 or separator.isalnum() or separator in " +-.":
        raise ValueError(
            f"the separator must be one character that no number holds, not {separator!r}"
        )
    return "\\" + separator


def is_blank(line: str) -> str:
    return f"(trim({line}) = '')"


def field_count(line: str, separator: str) -> str:
    separator_bytes = f"octet_length({line}) - octet_length(replace({line}, {sql.text(separator)}, ''))"
    return f"CAST(({separator_bytes}) DIV {len(separator.encode())} + 1 AS INT)"


def split(line: str, separator: str, num_fields: int) -> str:
    """Split a line into its first ``num_fields`` fields, leaving any extra fields in one trailing element."""
    return f"split({line}, {sql.text(escape(separator))}, {num_fields + 1})"


def type_rank(field: str) -> str:
    as_bigint = f"try_cast({field} AS BIGINT)"
    return f"""CASE
        WHEN {field} = '' THEN 0
        WHEN {matches(field, INTEGER_PATTERN)} THEN CASE
            WHEN {as_bigint} IS NULL THEN {TYPE_RANKS["double"]}
            WHEN {as_bigint} BETWEEN {-(2**31)}L AND {2**31 - 1}L THEN {TYPE_RANKS["int"]}
            ELSE {TYPE_RANKS["bigint"]} END
        WHEN {matches(field, DECIMAL_PATTERN)} THEN {TYPE_RANKS["double"]}
        ELSE {TYPE_RANKS["string"]} END"""


def field_matches_type(field: str, position: str, types: Sequence[str]) -> str:
    """Check whether a field is empty or fits the type at its position. Returns null past the last column."""
    return f"({type_rank(field)} <= get({sql.array(str(TYPE_RANKS[name]) for name in types)}, {position}))"


def line_matches_schema_fast(line: str, separator: str, types: Sequence[str]) -> str:
    """Fast-path check that a line has exactly one valid field per column.

    Runs one regex match per line instead of one per field. Valid integers near the limit of their type are
    rejected, so a line that fails must still be validated field by field.
    """
    patterns = {
        "int": r"(?:[+-]?[0-9]{1,9})?+",
        "bigint": r"(?:[+-]?[0-9]{1,18})?+",
        "double": f"(?:{DECIMAL_PATTERN})?+",
        "string": f"[^{escape(separator)}]*+",
    }
    return matches(line, escape(separator).join(patterns[name] for name in types))


def parse_decimal(field: str) -> str:
    """Cast the field to double if it is a decimal number, otherwise return null."""
    return f"IF({matches(field, DECIMAL_PATTERN)}, CAST({field} AS DOUBLE), NULL)"
