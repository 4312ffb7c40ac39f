"""DuckDB reference SQL for the ranking queries that do not use random sampling."""

from tabwinnow.queries.dataset_sql import (
    LOG_WEIGHT,
    MIXED_FIELDS_CTE,
    MIXED_VALUES_CTE,
    RANK_ORDER,
    RANKING_CTE,
    SAVED_CELLS_CTE,
    scaled,
    total,
)

WEIGHT_PRODUCT = f"""
WITH {SAVED_CELLS_CTE},
sums AS (
    SELECT feature, position, count(*) FILTER (weight >= 0) AS weight_count,
           count(*) FILTER (weight = 0) AS zero_weights,
           coalesce(sum(CASE WHEN weight > 0 THEN ln(weight) END), 0) AS log_product
    FROM saved GROUP BY feature, position)
SELECT feature, weight_count, zero_weights, log_product,
       CASE WHEN weight_count = 0 THEN NULL
            WHEN zero_weights > 0 OR log_product < -700 THEN 0
            ELSE exp(log_product) END AS product,
       (row_number() OVER (ORDER BY
            CASE WHEN zero_weights > 0 THEN '-inf'::DOUBLE WHEN weight_count > 0 THEN round(log_product, 6) END
            NULLS LAST, position))::INT AS rank
FROM sums"""

RANK_FEATURES = f"""
WITH {scaled()}, {RANKING_CTE}
SELECT feature, position, cut, log_product, rank FROM ranking WHERE rank <= 90"""

PROJECT_TOP_FEATURES = f"""
WITH {scaled("wide_pairs", "row_id, class")}, {RANKING_CTE}
SELECT row_id, list(value ORDER BY position) AS features, class
FROM cells JOIN ranking USING (position) WHERE rank <= 90 GROUP BY row_id, class"""

RANK_FEATURES_BY_CLASS = f"""
WITH {scaled()},
means AS (
    SELECT feature, position, avg({LOG_WEIGHT}) FILTER (class = 1) AS positive_mean,
           avg({LOG_WEIGHT}) FILTER (class = 0) AS negative_mean, positive_mean - negative_mean AS gap
    FROM cells WHERE cut > 0 GROUP BY feature, position)
SELECT * EXCLUDE (position), (row_number() OVER (ORDER BY round(abs(gap), 9) DESC NULLS LAST, position))::INT AS rank
FROM means"""

RANK_FEATURES_BY_PROTEIN = f"""
WITH {scaled()},
cuts AS (SELECT protein_id, max(value_sum) / 120 AS cut FROM packed WHERE class = 1 AND value_sum > 0 GROUP BY 1),
sums AS (
    SELECT protein_id, feature, position, cut, coalesce(sum({LOG_WEIGHT}), 0) AS log_product
    FROM (SELECT * EXCLUDE (cut) FROM cells) JOIN cuts USING (protein_id) GROUP BY protein_id, feature, position, cut)
SELECT * EXCLUDE (position), (row_number() OVER (PARTITION BY protein_id ORDER BY {RANK_ORDER}))::INT AS rank
FROM sums QUALIFY rank <= 90"""

CUT_SENSITIVITY = f"""
WITH {scaled()},
varied AS (
    SELECT cut_percent, feature, position, value, cut * cut_percent / 100 AS cut
    FROM (SELECT *, unnest([50, 75, 100, 125, 150]) AS cut_percent FROM cells WHERE cut > 0)),
sums AS (
    SELECT cut_percent, feature, position, cut, coalesce(sum({LOG_WEIGHT}), 0) AS log_product
    FROM varied GROUP BY cut_percent, feature, position, cut)
SELECT * EXCLUDE (position), (row_number() OVER (PARTITION BY cut_percent ORDER BY {RANK_ORDER}))::INT AS rank,
       rank <= 90 AS selected
FROM sums"""

MIXED_FEATURE_RANKING = f"""
WITH {MIXED_FIELDS_CTE}, {MIXED_VALUES_CTE},
line_sums AS (
    SELECT {total("list(value ORDER BY position) FILTER (name != 'class')")} AS value_sum,
           max(number) FILTER (name = 'class') AS class, count(*) - 1 AS width
    FROM indexed GROUP BY line_id),
cells AS (
    SELECT (dense_rank() OVER (ORDER BY indexed.position) - 1)::INT AS position, name AS feature, value,
           (SELECT max(value_sum / width) FROM line_sums WHERE class * value_sum > 0) AS cut
    FROM indexed WHERE name != 'class'),
{RANKING_CTE}
SELECT position, feature, cut, log_product, rank FROM ranking"""
