"""DuckDB reference query for the result that the streaming daily metrics converge to."""

DAILY_METRICS = """
WITH scores AS (
    SELECT DISTINCT score_id, model, label, prob >= threshold AS alarm,
        DATE '1970-01-01' + floor(epoch(scored_at) / 86400)::INT AS day
    FROM holdout_scores JOIN candidates USING (model)
    WHERE label IN (0, 1) AND isfinite(prob) AND prob BETWEEN 0 AND 1
)
SELECT model, day,
    count(*) FILTER (label = 1 AND alarm) AS tp,
    count(*) FILTER (label = 0 AND alarm) AS fp,
    count(*) FILTER (label = 1 AND NOT alarm) AS fn,
    count(*) FILTER (label = 0 AND NOT alarm) AS tn,
    if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM scores GROUP BY model, day
"""
