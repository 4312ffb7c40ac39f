"""Parse lines of unquoted, delimited text into typed DataFrames.

Blank lines are skipped, empty or missing fields become null and extra fields are dropped. Strings keep their
case and whitespace. Type inference is stricter than in Spark's CSV reader: ``NaN``, ``1d`` and dates are
strings, not numbers, and inferred types do not depend on line order.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwinnow.errors import DataError
from tabwinnow.functions import fields, labels, numbers, sql
from tabwinnow.layout import Layout
from tabwinnow.sources.names import validate_names

# Ordered mapping of column name to one of ``fields.TYPES``.
ColumnTypes = Mapping[str, str]

# Numbers this short have low cardinality, so grouping them first is cheaper than pattern matching each one.
SHORT_FIELD_BYTES = 5


class InferredColumn(NamedTuple):
    column_type: str
    min_value: float | None = None
    max_value: float | None = None


class ParsedLines(NamedTuple):
    table: DataFrame
    layout: Layout
    columns: dict[str, InferredColumn]


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {fields.is_blank('line')}")


def clear_null_markers(
    lines: DataFrame, marker: str, separator: str = ","
) -> DataFrame:
    """Empty the fields that equal the null marker so it does not cause a column to be inferred as string."""
    non_separator = f"[^{fields.escape(separator)}]"
    marker_pattern = sql.text(
        f"(?<!{non_separator}){re.escape(marker)}(?!{non_separator})"
    )
    cleaned_line = f"IF(contains(line, {sql.text(marker)}), regexp_replace(line, {marker_pattern}, ''), line)"
    return lines.withColumn("line", F.expr(cleaned_line))


def count_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Count the non-blank ``lines`` for each ``field_count``."""
    counts_df = drop_blank_lines(lines).selectExpr(
        f"{fields.field_count('line', separator)} AS field_count"
    )
    return counts_df.groupBy("field_count").agg(F.expr("count(*) AS lines"))


def profile_fields(
    lines: DataFrame, num_columns: int, separator: str = ","
) -> DataFrame:
    """Run :func:`profile_records` on all non-blank lines. Position ``num_columns`` covers all extra fields."""
    return profile_records(
        drop_blank_lines(lines), fields.split("line", separator, num_columns)
    )


def profile_records(df: DataFrame, fields_expr: str) -> DataFrame:
    """Profile the fields at each ``position`` in one pass. ``fields_expr`` evaluates to each row's field array.

    ``present`` counts the records with a field at that position, ``filled`` the non-empty fields and
    ``non_numbers`` the non-numeric ones. ``column_type`` is the narrowest type that fits every value,
    and ``min_value`` and ``max_value`` give the range of the finite numeric values.
    """
    is_short = f"octet_length(field) <= {SHORT_FIELD_BYTES}"

    def to_number(field: str, rank: str) -> str:
        return f"IF({rank} BETWEEN 1 AND {fields.TYPE_RANKS['double']}, {numbers.finite_or_null(f'DOUBLE({field})')}, NULL)"

    partial_stats_df = (
        df.selectExpr(f"posexplode_outer({fields_expr}) AS (position, field)")
        .selectExpr("*", f"IF({is_short}, 0, {fields.type_rank('field')}) AS long_rank")
        .selectExpr(
            "*",
            f"IF({is_short}, field, '') AS short_field",
            f"{to_number('field', 'long_rank')} AS number",
        )
        .groupBy("position", "short_field", "long_rank")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("min(number) AS low"),
            F.expr("max(number) AS high"),
        )
        .selectExpr("*", f"{fields.type_rank('short_field')} AS short_rank")
        .selectExpr(
            "*",
            "long_rank + short_rank AS rank",
            f"{to_number('short_field', 'short_rank')} AS number",
        )
    )
    type_by_rank = sql.array(map(sql.text, ["string", *fields.TYPES]))
    return partial_stats_df.groupBy("position").agg(
        F.expr("sum(count) AS present"),
        F.expr("sum(IF(rank > 0, count, 0)) AS filled"),
        F.expr(
            f"sum(IF(rank = {fields.TYPE_RANKS['string']}, count, 0)) AS non_numbers"
        ),
        F.expr(f"{type_by_rank}[max(rank)] AS column_type"),
        F.expr("min(least(low, number)) + 0D AS min_value"),
        F.expr("max(greatest(high, number)) + 0D AS max_value"),
    )


def infer_columns(
    lines: DataFrame,
    names: Sequence[str],
    separator: str = ",",
    check_width: bool = False,
    bounds: bool = False,
) -> dict[str, InferredColumn]:
    """Infer the type of each named column from all lines. Columns with no values default to string.

    With ``check_width``, raise ``DataError`` unless the number of names equals the most common field count.
    With ``bounds``, also compute each column's numeric range in the same pass.
    """
    num_columns = len(names)
    present_counts = [0] * (num_columns + 1)
    columns = dict.fromkeys(names, InferredColumn("string"))
    stat_cols = InferredColumn._fields if bounds else ["column_type"]
    profile_df = profile_fields(lines, num_columns, separator).selectExpr(
        "position", "present", *stat_cols
    )
    for position, line_count, *stats in profile_df.collect():
        present_counts[position] = line_count
        if position < num_columns:
            columns[names[position]] = InferredColumn(*stats)
    matching_count = present_counts[num_columns - 1] - present_counts[num_columns]
    if check_width and matching_count * 2 < present_counts[0]:
        check_field_count(lines, num_columns, matching_count, separator)
    return columns


def check_field_count(
    lines: DataFrame, num_columns: int, matching_count: int, separator: str
) -> None:
    """Raise ``DataError`` if another field count is more common than ``num_columns`` (``matching_count`` lines)."""
    most_common = (
        count_fields(lines, separator).orderBy(F.desc("lines"), "field_count").first()
    )
    if most_common.lines > matching_count:
        raise DataError(
            f"there are {num_columns} names, but most lines have {most_common.field_count} fields"
        )


def parse_lines(
    lines: DataFrame,
    schema: ColumnTypes,
    separator: str = ",",
    passthrough_exprs: Sequence[str] = ("line_id",),
    known_to_fit: bool = False,
) -> DataFrame:
    """Select ``passthrough_exprs`` followed by one typed column per field. Supports streaming DataFrames.

    Fields that do not match their type become null. Set ``known_to_fit`` to skip that check when the schema
    was inferred from, or validated against, these same lines.
    """
    column_types = list(schema.values())
    split_expr = fields.split("line", separator, len(schema))
    cleaned = f"transform({split_expr}, field -> IF(field = '', NULL, field))"
    if not known_to_fit:
        is_valid = f"field != '' AND {fields.field_matches_type('field', 'position', column_types)}"
        validated = (
            f"transform({split_expr}, (field, position) -> IF({is_valid}, field, NULL))"
        )
        cleaned = f"IF({fields.line_matches_schema_fast('line', separator, column_types)}, {cleaned}, {validated})"
    cast_exprs = (
        f"CAST(get(line_fields, {position}) AS {column_type}) AS {sql.quote(name)}"
        for position, (name, column_type) in enumerate(schema.items())
    )
    records_df = drop_blank_lines(lines).selectExpr(
        *passthrough_exprs, f"{cleaned} AS line_fields"
    )
    return records_df.selectExpr(*map(sql.quote, records_df.columns[:-1]), *cast_exprs)


def parse_named_lines(
    lines: DataFrame,
    names: Sequence[str],
    separator: str = ",",
    label: str = "class",
    bounds: bool = False,
) -> ParsedLines:
    """Parse headerless lines, assigning column names by position. The label remains a string."""
    validate_names(names, label)
    columns = infer_columns(lines, names, separator, check_width=True, bounds=bounds)
    return _parse_inferred(lines, columns, separator, label)


def parse_headed_lines(
    header: str, lines: DataFrame, separator: str = "|", label: str = "class"
) -> ParsedLines:
    """Parse lines using the header's column names verbatim. Non-numeric labels become null."""
    names = header.split(separator)
    validate_names(names, label)
    df, layout, columns = _parse_inferred(
        lines, infer_columns(lines, names, separator), separator, label
    )
    return ParsedLines(
        df.withColumn(label, F.expr(fields.parse_decimal(layout.label_sql))),
        layout,
        columns,
    )


def _parse_inferred(
    lines: DataFrame, columns: dict[str, InferredColumn], separator: str, label: str
) -> ParsedLines:
    schema = {name: column.column_type for name, column in columns.items()} | {
        label: "string"
    }
    key_col = sql.unique_name("line_id", schema)
    df = parse_lines(
        lines, schema, separator, [f"line_id AS {key_col}"], known_to_fit=True
    )
    return ParsedLines(df, Layout.of(df, key_col, label), columns)


def validate_lines(
    lines: DataFrame,
    schema: ColumnTypes,
    separator: str = ",",
    label: str = "class",
    allowed_labels: Sequence[str] = (labels.POSITIVE, labels.NEGATIVE),
) -> DataFrame:
    """Validate each line against the declared schema, adding ``status`` and ``bad_column`` columns.

    The status is the first match among ``blank``, ``field_count``, ``bad_number``, ``bad_label``
    and ``ok``. For ``bad_number`` lines, ``bad_column`` names the first column with a type mismatch.
    """
    names = list(schema)
    column_types = list(schema.values())
    validate_names(names, label)
    split_expr = fields.split("line", separator, len(names))
    type_checks = f"transform({split_expr}, (field, position) -> {fields.field_matches_type('field', 'position', column_types)})"
    up_to_label = (
        f"substring_index(line, {sql.text(separator)}, {names.index(label) + 1})"
    )
    label_field = f"substring_index({up_to_label}, {sql.text(separator)}, -1)"
    label_status = f"IF({label_field} IN ({', '.join(map(sql.text, allowed_labels))}), 'ok', 'bad_label')"
    status = f"""CASE
        WHEN {fields.is_blank("line")} THEN 'blank'
        WHEN {fields.line_matches_schema_fast("line", separator, column_types)} THEN {label_status}
        WHEN {fields.field_count("line", separator)} != {len(names)} THEN 'field_count'
        WHEN array_contains({type_checks}, false) THEN 'bad_number'
        ELSE {label_status} END"""
    first_invalid_col = f"element_at({sql.array(map(sql.text, names))}, INT(array_position({type_checks}, false)))"
    validated_df = lines.selectExpr("*", f"{status} AS status")
    return validated_df.selectExpr(
        "*", f"IF(status = 'bad_number', {first_invalid_col}, NULL) AS bad_column"
    )
