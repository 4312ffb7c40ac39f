"""DuckDB reference SQL for the loading queries."""

from tabwinnow.queries.dataset import PAIR_TEXTS, PAIR_TYPES
from tabwinnow.queries.dataset_sql import (
    DECLARED_COLUMNS_CTE,
    MATCHES_DECLARED_TYPE,
    MIXED_FIELDS_CTE,
    PAIR_FIELDS_CTE,
    SAVED_CELLS_CTE,
    WHITESPACE,
    build_names_cte,
)

_FEATURES_BY_TYPE = """
    list(number ORDER BY position) FILTER (name != 'class' AND NOT is_text) AS numbers,
    list(field ORDER BY position) FILTER (name != 'class' AND is_text) AS texts"""

INGEST_JOB = f"""
WITH {build_names_cte("features.txt")}, {PAIR_FIELDS_CTE}
SELECT line_id, {_FEATURES_BY_TYPE}, max(field) FILTER (name = 'class') AS class
FROM typed GROUP BY copy, line_id"""

DELIMITED_LOAD = f"""
WITH {MIXED_FIELDS_CTE}
SELECT line_id, {_FEATURES_BY_TYPE}, max(number) FILTER (name = 'class') AS class
FROM typed GROUP BY line_id"""

VALIDATED_LOAD = f"""
WITH {DECLARED_COLUMNS_CTE}, {PAIR_FIELDS_CTE},
misfits AS (
    SELECT line_id, arg_min(name, position) AS misfit
    FROM fields WHERE field IS NOT NULL AND NOT {MATCHES_DECLARED_TYPE} GROUP BY line_id)
SELECT line_id, file_name,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(string_split(line, ',')) != 121 THEN 'field_count'
            WHEN misfit IS NOT NULL THEN 'bad_number'
            WHEN string_split(line, ',')[121] NOT IN ('positive', 'negative') THEN 'bad_label'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'bad_number' THEN misfit END AS bad_column
FROM (SELECT DISTINCT * FROM pair_lines) LEFT JOIN misfits USING (line_id)"""

CSV_SCHEMA_INFERENCE = f"""
WITH {build_names_cte("columns.txt")}, {PAIR_FIELDS_CTE}
SELECT position, name, count(field) AS filled, count(field) - count(number) AS non_numbers,
       CASE WHEN filled = 0 OR non_numbers > 0 THEN 'string'
            WHEN count(try_cast(whole AS INT)) = filled THEN 'int'
            WHEN count(whole) = filled THEN 'bigint'
            ELSE 'double' END AS column_type
FROM fields GROUP BY position, name"""

NAMES_FILE_CHECK = f"""
WITH widths AS (SELECT len(string_split(line, ',')) AS width FROM pair_lines WHERE trim(line, ' ') != ''),
files AS (
    SELECT file_name,
           list_transform(string_split(content, ','), lambda piece: trim(piece, {WHITESPACE})) AS pieces,
           NOT list_contains(pieces, 'class') AS label_added,
           CASE WHEN label_added THEN pieces || ['class'] ELSE pieces END AS listed
    FROM name_files),
folded AS (
    SELECT *, [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               FOR name IN listed IF name != ''] AS given
    FROM files),
checked AS (
    SELECT file_name, len(listed)::INT AS name_count, label_added, (len(listed) - len(given))::INT AS empty_names,
           (len(given) - len(list_distinct(given)))::INT AS repeated_names,
           (SELECT count(*) FROM widths WHERE width = len(listed)) AS lines_equal,
           (SELECT count(*) FROM widths WHERE width < len(listed)) AS lines_shorter,
           (SELECT count(*) FROM widths WHERE width > len(listed)) AS lines_longer
    FROM folded)
SELECT *, empty_names = 0 AND repeated_names = 0 AND lines_equal > lines_shorter + lines_longer AS usable
FROM checked"""

NAMES_SCAN = f"""
WITH {build_names_cte("features.txt")}, {PAIR_FIELDS_CTE}
SELECT position, name, count(line_id) AS lines_ending_here
FROM names LEFT JOIN split ON len(pieces) = position + 1 GROUP BY position, name"""

_NAMED_FIELDS = ", ".join(
    f"nullif(pieces[{index}], '') AS {name}"
    for index, name in enumerate(PAIR_TYPES, start=1)
)

RENAME_BY_POSITION = f"""
SELECT line_id, {_NAMED_FIELDS}
FROM (SELECT line_id, string_split(line, ',') AS pieces FROM pair_lines WHERE trim(line, ' ') != '')"""

PARQUET_SCAN = "SELECT * FROM scaled_pairs"

PARQUET_SINK = f"WITH {SAVED_CELLS_CTE} SELECT row_id, feature, cell.* FROM saved"

SELECT_FEATURES = f"SELECT row_id, pair_id, protein_id, computed_at, {', '.join(PAIR_TEXTS)}, class FROM residue_pairs"
