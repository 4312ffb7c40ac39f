"""DuckDB reference SQL for the sampling queries that involve no randomness."""

from tabwinnow.queries.dataset_sql import BINARY_CLASS

CLASS_RATIO = """
SELECT count(*) FILTER (class = 1) AS positives, count(*) FILTER (class = 0) AS negatives,
       count(*) - positives - negatives AS others, positives / nullif(negatives, 0) AS ratio,
       CASE WHEN ratio > 1 THEN 1 ELSE ratio END AS keep_fraction
FROM scaled_pairs"""

FILTER_BY_CLASS = "SELECT * FROM scaled_pairs WHERE class = 1"

UNION_ALL = f"""
SELECT row_id, protein_id, class FROM scaled_pairs
UNION ALL
SELECT row_id, protein_id, {BINARY_CLASS} FROM residue_pairs"""

SPLIT_BY_CLASS = (
    f"SELECT row_id, pair_id, protein_id, {BINARY_CLASS} AS class FROM residue_pairs"
)
