"""DuckDB reference SQL for the streaming queries' results after all input has been processed."""

from tabwinnow.queries.dataset_sql import (
    BINARY_CLASS,
    DECLARED_COLUMNS_CTE,
    MATCHES_DECLARED_TYPE,
    MIN_MAX_SCALED,
    PAIR_FIELDS_CTE,
    RANKING_CTE,
    RAW_CELLS_CTE,
    fit,
    scaled,
)

STREAM_INGEST = f"""
WITH {DECLARED_COLUMNS_CTE}, {PAIR_FIELDS_CTE}
SELECT DISTINCT line_id,
       list(CASE WHEN {MATCHES_DECLARED_TYPE} THEN number END ORDER BY position) FILTER (declared != 'string') AS numbers,
       list(field ORDER BY position) FILTER (declared = 'string' AND name != 'class') AS texts,
       max(field) FILTER (name = 'class') AS class
FROM fields GROUP BY copy, line_id"""

STREAM_UPSERT_PAIRS = """
SELECT pair_id, row_id, protein_id, computed_at, class, count(*) OVER (PARTITION BY pair_id) AS deliveries
FROM residue_pairs
QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY computed_at DESC NULLS LAST, row_id DESC) = 1"""

STREAM_CLASS_RATIO = f"""
SELECT computed_at::DATE AS computed_day, sum({BINARY_CLASS})::BIGINT AS positives,
       count(*) - positives AS negatives, positives / nullif(negatives, 0) AS ratio
FROM residue_pairs WHERE computed_at IS NOT NULL GROUP BY computed_day"""

STREAM_FITTED_STATISTICS = f"""
WITH {RAW_CELLS_CTE}, {fit("own")}
SELECT feature, filled, CASE WHEN NOT is_text THEN r.min_value END AS min_value,
       CASE WHEN NOT is_text THEN r.max_value END AS max_value,
       CASE WHEN is_text THEN coalesce(r.max_value + 1, 0)::BIGINT END AS categories, category AS top_category
FROM own_ranges r LEFT JOIN (SELECT * FROM own_dictionary WHERE frequent_index = 0) USING (feature)"""

STREAM_NORMALIZE = f"""
WITH {RAW_CELLS_CTE}, {fit("own")}, {DECLARED_COLUMNS_CTE}, {PAIR_FIELDS_CTE},
fitted AS (
    SELECT copy, line_id, fields.position, name, field, min_value, max_value,
           CASE WHEN is_text THEN frequent_index ELSE number END AS x
    FROM fields
    LEFT JOIN own_dictionary ON own_dictionary.feature = name AND category = field
    LEFT JOIN own_ranges ON own_ranges.feature = name)
SELECT line_id, list({MIN_MAX_SCALED} ORDER BY position) FILTER (name != 'class') AS features,
       CASE WHEN max(field) FILTER (name = 'class') = 'negative' THEN 0 ELSE 1 END AS class
FROM fitted GROUP BY copy, line_id"""

STREAM_FEATURE_RANKING = f"""
WITH {scaled()}, {RANKING_CTE}
SELECT feature, cut, filled, log_product, rank, rank <= 90 AS selected FROM ranking"""
