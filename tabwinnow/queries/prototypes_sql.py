"""Brute-force DuckDB reference SQL for the point queries that use neither random sampling nor iteration."""

from tabwinnow.queries.dataset_sql import scaled

_IS_VALID_VECTOR = (
    "len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8"
)
_TRAINING_CTE = f"training AS (SELECT * FROM labeled_points WHERE isfinite(label) AND {_IS_VALID_VECTOR})"
_COORDINATE_DIFFS = [
    f"(probe.features[{axis}] - training.features[{axis}])" for axis in range(1, 9)
]

LABELED_VECTORS = f"""
WITH {scaled()}
SELECT row_id, class::DOUBLE AS label, features FROM packed WHERE class IS NOT NULL AND list_count(features) = 120"""

CONFLICTING_POINTS = f"""
WITH {_TRAINING_CTE},
per_label AS (
    SELECT [x + 0 FOR x IN features] AS vector, label, count(*) AS copies, min(point_id) AS first_copy
    FROM training GROUP BY vector, label)
SELECT min(first_copy) AS first_point_id, sum(copies)::BIGINT AS point_count, count(*) AS label_count,
       first(label ORDER BY copies DESC, label) AS majority_label,
       (sum(copies) - max(copies))::BIGINT AS unavoidable_errors
FROM per_label GROUP BY vector HAVING count(*) > 1"""

KNN_CLASSIFY = f"""
WITH {_TRAINING_CTE},
nearest AS (
    SELECT probe.point_id,
           min({{'squared': {" + ".join(f"{diff} * {diff}" for diff in _COORDINATE_DIFFS)},
                'id': training.point_id, 'label': training.label}}, 3) AS found
    FROM (SELECT * FROM probe_points WHERE {_IS_VALID_VECTOR}) probe JOIN training ON true GROUP BY probe.point_id),
votes AS (
    SELECT point_id, voter.label, count(*) AS support
    FROM (SELECT point_id, unnest(found) AS voter FROM nearest) GROUP BY ALL)
SELECT point_id, [voter.id FOR voter IN found] AS neighbour_ids, sqrt(found[-1].squared) AS farthest_distance, predicted
FROM nearest
JOIN (SELECT point_id, first(label ORDER BY support DESC, label) AS predicted FROM votes GROUP BY 1) USING (point_id)"""
