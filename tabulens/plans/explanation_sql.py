"""DuckDB SQL implementations of scoring and gain importance for saved models."""

from tabulens.sources.datasets import WAFER_SENSORS

WAFER_SCORES = f"""
WITH RECURSIVE readings AS MATERIALIZED (
    SELECT wafer_id, unnest({list(WAFER_SENSORS)}) AS feature,
        unnest([{", ".join(WAFER_SENSORS)}]) AS v
    FROM wafers
), nodes AS MATERIALIZED (SELECT * FROM tree_nodes WHERE model = 'wafer_boost'),
visits(wafer_id, tree_no, node_no) AS (
    SELECT wafer_id, unnest((SELECT list(DISTINCT tree_no) FROM nodes)), 0 FROM wafers
    UNION ALL
    SELECT wafer_id, tree_no, if(if(isfinite(v), v <= split_value, missing_left), left_no, right_no)
    FROM visits JOIN nodes USING (tree_no, node_no) JOIN readings USING (wafer_id, feature)
)
SELECT wafer_id, intercept + sum(leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS prob,
    (prob >= threshold)::INT AS predicted, if(predicted = 1, 'Fail', 'Pass') AS status
FROM visits JOIN nodes USING (tree_no, node_no) JOIN stored_models USING (model)
WHERE left_no < 0 GROUP BY wafer_id, intercept, threshold
"""

GAIN_IMPORTANCE = """
WITH listed AS (
    SELECT model, unnest(features) AS feature, unnest(range(len(features))) AS feature_no
    FROM stored_models
), scored AS (
    SELECT model, feature, feature_no, count(gain) AS n_splits, coalesce(avg(gain), 0) AS score
    FROM listed LEFT JOIN (SELECT * FROM tree_nodes WHERE left_no >= 0) USING (model, feature)
    GROUP BY ALL
)
SELECT model, feature, n_splits,
    coalesce(score / nullif(sum(score) OVER (PARTITION BY model), 0), 0) AS importance,
    (row_number() OVER (PARTITION BY model ORDER BY score DESC, feature_no))::INT AS rank
FROM scored
"""
