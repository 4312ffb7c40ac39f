"""DuckDB reference SQL for the encoding, scaling and auditing queries."""

from tabwinnow.queries.dataset import PAIR_TEXTS
from tabwinnow.queries.dataset_sql import (
    BINARY_CLASS,
    MIN_MAX_SCALED,
    PAIR_FIELDS_CTE,
    RAW_CELLS_CTE,
    fit,
    build_names_cte,
)

NORMALIZE_JOB = f"""
WITH {build_names_cte("columns.txt")}, {PAIR_FIELDS_CTE},
dictionary AS (
    SELECT position, field, row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, field) - 1 AS code
    FROM typed WHERE is_text AND field IS NOT NULL GROUP BY position, field),
indexed AS (
    SELECT *, CASE WHEN is_text THEN code ELSE number END AS x FROM typed LEFT JOIN dictionary USING (position, field)),
ranged AS (
    SELECT *, min(x) OVER (PARTITION BY position) AS low, max(x) OVER (PARTITION BY position) AS high FROM indexed)
SELECT line_id, list((x - low / nullif(high, 0)) - low ORDER BY position) FILTER (name != 'class') AS features,
       CASE WHEN max(field) FILTER (name = 'class') = 'negative' THEN 0 ELSE 1 END AS class
FROM ranged GROUP BY copy, line_id"""

_FITTED_CELLS_CTE = """
fitted AS (
    SELECT row_id, class, is_old, position, number, category, coalesce(number, frequent_index) AS x,
           min_value, max_value
    FROM raw_cells LEFT JOIN own_dictionary USING (feature, category) JOIN own_ranges USING (position))"""

RESCALE = f"""
WITH {RAW_CELLS_CTE}, {fit("own")}, {_FITTED_CELLS_CTE}
SELECT row_id, list({MIN_MAX_SCALED} ORDER BY position) AS features, {BINARY_CLASS} AS class
FROM fitted GROUP BY row_id, fitted.class"""

NORMALIZE_NEW_ROWS = f"""
WITH {RAW_CELLS_CTE}, {fit("own", "is_old")}, {_FITTED_CELLS_CTE}
SELECT row_id, list({MIN_MAX_SCALED} ORDER BY position) AS features,
       (count(*) FILTER (category IS NOT NULL AND x IS NULL))::INT AS unseen,
       (count(*) FILTER (number < min_value OR number > max_value))::INT AS out_of_range,
       {BINARY_CLASS} AS class
FROM fitted WHERE NOT is_old GROUP BY row_id, fitted.class"""

BINARIZE_LABEL = f"SELECT row_id, {BINARY_CLASS} AS class FROM residue_pairs"

LABEL_AUDIT = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY class) AS class_share,
       raw_label IS NULL OR raw_label NOT IN ('positive', 'negative') AS suspect
FROM (SELECT class AS raw_label, {BINARY_CLASS} AS class, count(*) AS row_count FROM residue_pairs GROUP BY 1)"""

SCALED_TABLE_CHECK = """
SELECT column_name, count(*) - count(x) AS null_count, count(*) FILTER (NOT isfinite(x)) AS non_finite,
       count(*) FILTER (isfinite(x) AND x NOT BETWEEN 0 AND 1) AS out_of_range,
       count(DISTINCT x + 0) FILTER (isfinite(x)) < 2 AS is_constant,
       null_count + non_finite + out_of_range = 0 AND NOT is_constant AS passed
FROM (SELECT * EXCLUDE (row_id, protein_id) REPLACE (class::DOUBLE AS class) FROM scaled_pairs)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""

CATEGORY_DICTIONARY = f"WITH {RAW_CELLS_CTE}, {fit('own')} SELECT * FROM own_dictionary"

_INDEX_COLUMNS = ", ".join(
    f"max(frequent_index) FILTER (feature = '{name}') AS {name}" for name in PAIR_TEXTS
)

INDEX_FREQUENT_FIRST = f"""
WITH {RAW_CELLS_CTE}, {fit("own")}
SELECT row_id, {_INDEX_COLUMNS}
FROM raw_cells LEFT JOIN own_dictionary USING (feature, category) WHERE is_text GROUP BY row_id"""

FEATURE_RANGES = f"""
WITH {RAW_CELLS_CTE}, {fit("own")}
SELECT feature, position, CASE WHEN is_text THEN 'text' ELSE 'number' END AS kind, filled, min_value, max_value
FROM own_ranges"""

MERGE_FITTED_STATISTICS = f"""
WITH {RAW_CELLS_CTE}, {fit("old", "is_old")}, {fit("merged")},
changes AS (
    SELECT feature, count(*) FILTER (o.row_count IS NULL) AS added,
           count(*) FILTER (o.frequent_index != m.frequent_index) AS moved
    FROM merged_dictionary m LEFT JOIN old_dictionary o USING (feature, category) GROUP BY feature)
SELECT feature, o.min_value AS old_min, o.max_value AS old_max, m.min_value AS merged_min, m.max_value AS merged_max,
       m.filled, coalesce(added, 0) AS new_categories, coalesce(moved, 0) AS moved_categories,
       old_min IS DISTINCT FROM merged_min OR old_max IS DISTINCT FROM merged_max OR moved_categories > 0 AS stale
FROM old_ranges o JOIN merged_ranges m USING (feature) LEFT JOIN changes USING (feature)"""
