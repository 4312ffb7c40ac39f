"""Shared DuckDB common table expressions (CTEs) over the protein contact tables."""

from tabwinnow.queries.dataset import PAIR_FEATURES, PAIR_TEXTS, PAIR_TYPES

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"
WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"
BINARY_CLASS = "CASE WHEN class = 'negative' THEN 0 ELSE 1 END"
RANK_ORDER = "round(log_product, 6), position"

SAVED_FEATURES = (
    "separation",
    "propensity",
    "exposure_i_3",
    "exposure_j_3",
    "density_i_3",
    "density_j_3",
    "profile_i_01",
    "profile_j_01",
)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def total(list_expr: str) -> str:
    """Build an expression that sums a list from left to right. The sum is null if any element is null."""
    return f"list_reduce({list_expr}, lambda a, b: a + b)"


def build_names_cte(file_name: str) -> str:
    """Build the ``names`` CTE: each column's position and name in a names file, with the label appended if absent."""
    return f"""
names AS (
    SELECT (generate_subscripts(listed, 1) - 1)::INT AS position, unnest(listed) AS name
    FROM (
        SELECT list_transform(string_split(content, ','), lambda piece: trim(piece, {WHITESPACE})) AS pieces,
               CASE WHEN list_contains(pieces, 'class') THEN pieces ELSE pieces || ['class'] END AS listed
        FROM name_files WHERE file_name = '{file_name}'))"""


DECLARED_COLUMNS_CTE = f"""
names AS (
    SELECT unnest(range({len(PAIR_TYPES)}))::INT AS position, unnest({list(PAIR_TYPES)}) AS name,
           unnest({list(PAIR_TYPES.values())}) AS declared)"""

_FIELDS_CTE = f"""
fields AS (
    SELECT copy, line_id, names.*, nullif(pieces[position + 1], '') AS field,
           CASE WHEN regexp_full_match(field, {DECIMAL_PATTERN}) THEN try_cast(trim(field) AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(field, {INTEGER_PATTERN}) THEN try_cast(field AS BIGINT) END AS whole
    FROM split JOIN names ON true),
typed AS (
    SELECT *, count(number) OVER columns = 0 OR count(field) OVER columns > count(number) OVER columns AS is_text
    FROM fields WINDOW columns AS (PARTITION BY position))"""

# One row per non-blank line and column of ``names``. ``copy`` distinguishes duplicate rows.
PAIR_FIELDS_CTE = f"""
split AS MATERIALIZED (
    SELECT row_number() OVER () AS copy, line_id, string_split(line, ',') AS pieces
    FROM pair_lines WHERE trim(line, ' ') != ''),
{_FIELDS_CTE}"""

MIXED_FIELDS_CTE = f"""
names AS (
    SELECT (generate_subscripts(header, 1) - 1)::INT AS position, unnest(header) AS name
    FROM (SELECT string_split(arg_min(line, line_id), '|') AS header FROM mixed_lines WHERE line_no = 0)),
split AS (
    SELECT line_id AS copy, line_id, string_split(line, '|') AS pieces
    FROM mixed_lines WHERE line_no > 0 AND trim(line, ' ') != ''),
{_FIELDS_CTE}"""

# Adds ``value`` to the mixed fields: the parsed number, or for strings the category index by ascending frequency.
MIXED_VALUES_CTE = """
dictionary AS (
    SELECT position, field, row_number() OVER (PARTITION BY position ORDER BY count(*), field) - 1 AS code
    FROM typed WHERE is_text AND field IS NOT NULL GROUP BY position, field),
indexed AS (
    SELECT *, CASE WHEN is_text THEN code ELSE number END AS value
    FROM typed LEFT JOIN dictionary USING (position, field))"""

MATCHES_DECLARED_TYPE = """CASE declared
    WHEN 'int' THEN try_cast(whole AS INT) IS NOT NULL
    WHEN 'bigint' THEN whole IS NOT NULL
    WHEN 'double' THEN number IS NOT NULL
    ELSE true END"""

# Unpivots residue_pairs to one row per input row and feature, with a finite ``number`` or a ``category``.
RAW_CELLS_CTE = f"""
raw_cells AS (
    SELECT row_id, class, coalesce(computed_at < TIMESTAMP '2024-03-22', false) AS is_old, position, feature,
           feature IN {PAIR_TEXTS} AS is_text, {finite_or_null("number")} AS number, category
    FROM (
        SELECT row_id, class, computed_at,
               unnest(range({len(PAIR_FEATURES)}))::INT AS position, unnest({list(PAIR_FEATURES)}) AS feature,
               unnest([{", ".join("NULL" if name in PAIR_TEXTS else name for name in PAIR_FEATURES)}]) AS number,
               unnest([{", ".join(name if name in PAIR_TEXTS else "NULL" for name in PAIR_FEATURES)}]) AS category
        FROM residue_pairs))"""


def fit(prefix: str, predicate: str = "true") -> str:
    """Build the ``<prefix>_dictionary`` and ``<prefix>_ranges`` CTEs, fitted on raw cells matching ``predicate``."""
    return f"""
{prefix}_dictionary AS (
    SELECT feature, category, count(*) AS row_count,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::DOUBLE AS frequent_index,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*), category) - 1)::DOUBLE AS rare_index
    FROM raw_cells WHERE category IS NOT NULL AND {predicate} GROUP BY feature, category),
{prefix}_ranges AS (
    SELECT feature, position, is_text, count(x) AS filled, min(x) + 0 AS min_value, max(x) + 0 AS max_value
    FROM (
        SELECT *, CASE WHEN {predicate} THEN coalesce(number, frequent_index) END AS x
        FROM raw_cells LEFT JOIN {prefix}_dictionary USING (feature, category))
    GROUP BY feature, position, is_text)"""


MIN_MAX_SCALED = "CASE WHEN min_value = max_value THEN x - x ELSE (x - min_value) / (max_value - min_value) END"


def scaled(
    table: str = "scaled_pairs", non_feature_cols: str = "row_id, protein_id, class"
) -> str:
    """Build the CTEs for a scaled table: its ``packed`` rows, ``threshold``, and the ``cells`` of classes 0 and 1."""
    return f"""
packed AS (
    SELECT *, {total("features")} AS value_sum
    FROM (
        SELECT {non_feature_cols},
               list_transform(list_value(*COLUMNS(* EXCLUDE ({non_feature_cols}))), lambda x: {finite_or_null("x")}) AS features
        FROM {table})),
feature_names AS (
    SELECT (row_number() OVER () - 1)::INT AS position, column_name AS feature
    FROM (DESCRIBE SELECT * EXCLUDE ({non_feature_cols}) FROM {table})),
threshold AS (SELECT max(value_sum / len(features)) AS cut FROM packed WHERE class = 1 AND value_sum > 0),
cells AS (
    SELECT * FROM (
        SELECT {non_feature_cols}, (FROM threshold) AS cut,
               (generate_subscripts(features, 1) - 1)::INT AS position, unnest(features) AS value
        FROM packed WHERE class IN (0, 1))
    JOIN feature_names USING (position))"""


LOG_WEIGHT = (
    "CASE WHEN value > cut THEN ln(cut / value) WHEN value IS NOT NULL THEN 0 END"
)

RANKING_CTE = f"""
ranking AS (
    SELECT *, (row_number() OVER (ORDER BY {RANK_ORDER}))::INT AS rank
    FROM (
        SELECT feature, position, cut, count(value) AS filled, coalesce(sum({LOG_WEIGHT}), 0) AS log_product
        FROM cells WHERE cut > 0 GROUP BY feature, position, cut))"""

# One row per cell of weighted_pairs, with non-finite fields set to null.
SAVED_CELLS_CTE = f"""
saved AS (
    SELECT row_id, class, position, feature, {finite_or_null("cell.weight")} AS weight, {finite_or_null("cell.value")} AS value,
           {finite_or_null("cell.res")} AS res, {finite_or_null("cell.max")} AS high, {finite_or_null("cell.min")} AS low, cell,
           CASE WHEN value > 0.5 THEN 0.5 / value WHEN value IS NOT NULL THEN 1 END AS target
    FROM (
        SELECT row_id, class, unnest(range({len(SAVED_FEATURES)})) AS position,
               unnest({list(SAVED_FEATURES)}) AS feature, unnest([{", ".join(SAVED_FEATURES)}]) AS cell
        FROM weighted_pairs))"""
