"""DuckDB reference SQL for the weighting queries. Completed searches use the weights they converge to."""

from tabwinnow.queries.dataset_sql import SAVED_CELLS_CTE, scaled, total

_BRACKETS_CTE = """
brackets AS (
    SELECT row_id, feature, value, target,
           NOT coalesce(saved.low BETWEEN 0 AND 1 AND saved.high BETWEEN 0 AND 1, false) AS restarted,
           CASE WHEN restarted THEN 0 ELSE least(saved.low, saved.high) END AS low,
           CASE WHEN restarted THEN 1 ELSE greatest(saved.low, saved.high) END AS high
    FROM saved)"""


def _row_sum_expr(term: str) -> str:
    return total(f"list({term} ORDER BY position)")


INIT_BRACKETS = f"WITH {SAVED_CELLS_CTE}, {_BRACKETS_CTE} SELECT row_id, feature, low, high, restarted FROM brackets"

RESUME_WEIGHT_SEARCH = f"""
WITH {SAVED_CELLS_CTE}, {_BRACKETS_CTE}
SELECT row_id, feature, restarted, greatest(low, least(high, target)) AS weight, weight * value AS res
FROM brackets WHERE value IS NOT NULL"""

WEIGHTED_VALUES = f"WITH {SAVED_CELLS_CTE} SELECT row_id, feature, weight, value, weight * value AS res FROM saved"

SEARCH_WEIGHTS = f"""
WITH {SAVED_CELLS_CTE}
SELECT row_id, feature, value, target AS weight, target * value AS res FROM saved WHERE value IS NOT NULL"""

FINAL_ROW_SCORE = f"""
WITH {SAVED_CELLS_CTE}
SELECT row_id, class, {_row_sum_expr("value")} AS value_sum, {_row_sum_expr("target * value")} AS final_score
FROM saved GROUP BY row_id, class"""

ROW_SUMS = f"""
WITH {SAVED_CELLS_CTE}
SELECT row_id, class, {_row_sum_expr("res")} AS weighted_sum, {_row_sum_expr("value")} AS value_sum,
       value_sum * class AS gated_sum
FROM saved GROUP BY row_id, class"""

ROW_SCORES = f"""
WITH {SAVED_CELLS_CTE}
SELECT row_id, {_row_sum_expr("value")} AS value_sum, {_row_sum_expr("res")} AS saved_sum,
       {_row_sum_expr("weight * value")} AS weighted_sum, saved_sum + weighted_sum AS accumulated_sum,
       value_sum * class AS gated_sum, coalesce(gated_sum > 0, false) AS passes_value_gate,
       coalesce(weighted_sum * class > 0, false) AS passes_weighted_gate
FROM saved GROUP BY row_id, class"""

GATE_POSITIVE_ROWS = f"""
WITH {scaled()}
SELECT row_id, protein_id, value_sum, class FROM packed WHERE value_sum * class > 0"""

CUT_THRESHOLD = f"""
WITH {scaled()}
SELECT count(*) AS passing_rows, max(value_sum) AS max_sum, max_sum / 120 AS cut,
       first(row_id ORDER BY value_sum DESC, row_id) AS top_row_id
FROM packed WHERE class = 1 AND value_sum > 0"""

CONVERGED_WEIGHTS = f"""
WITH {scaled()},
weighted AS (
    SELECT *, CASE WHEN value > cut THEN cut / value WHEN value IS NOT NULL THEN 1 END AS weight
    FROM cells WHERE cut > 0)
SELECT row_id, class, list(weight ORDER BY position) AS weights, {_row_sum_expr("weight * value")} AS final_score
FROM weighted GROUP BY row_id, class"""

SAVED_SEARCH_AUDIT = f"""
WITH {SAVED_CELLS_CTE}
SELECT feature, count(*) FILTER (whole) AS complete, count(*) FILTER (NOT whole) AS incomplete,
       count(*) FILTER (whole AND low > high) AS inverted,
       count(*) FILTER (whole AND target NOT BETWEEN least(low, high) AND greatest(low, high)) AS lost_target,
       count(*) FILTER (whole AND res != weight * value) AS stale_res,
       count(*) FILTER (whole AND res = 0.5) AS exact_hits,
       avg(abs(high - low)) FILTER (whole) AS mean_width
FROM (SELECT *, list_count([weight, value, res, high, low]) = 5 AS whole FROM saved)
GROUP BY feature"""
