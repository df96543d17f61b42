"""DuckDB SQL equivalents of the evaluation jobs."""

_SCORES_CTE = """
scores AS (
    SELECT DISTINCT score_id, model, fold, label, prob FROM holdout_scores
    WHERE label IN (0, 1) AND isfinite(prob) AND prob BETWEEN 0 AND 1
)"""

_CONFUSION_COLUMNS = """
count(*) FILTER (label = 1 AND prob >= threshold) AS tp,
count(*) FILTER (label = 0 AND prob >= threshold) AS fp,
count(*) FILTER (label = 1 AND prob < threshold) AS fn,
count(*) FILTER (label = 0 AND prob < threshold) AS tn"""

_METRIC_COLUMNS = """
if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""

_COUNTS_CTE = f"""{_SCORES_CTE}, counts AS (
    SELECT model, experiment, round_no, threshold, {_CONFUSION_COLUMNS}
    FROM scores JOIN candidates USING (model) GROUP BY ALL
)"""

_CURVES_CTE = """
steps AS (
    SELECT model, prob AS threshold, count(*) FILTER (label = 1) AS fails,
        count(*) FILTER (label = 0) AS passes
    FROM scores GROUP BY ALL
    UNION ALL SELECT DISTINCT model, 'inf'::DOUBLE, 0, 0 FROM scores
), curves AS (
    SELECT *, row_number() OVER downwards - 1 AS point,
        (sum(fails) OVER downwards)::BIGINT AS tp, (sum(passes) OVER downwards)::BIGINT AS fp,
        nullif(sum(fails) OVER whole, 0) AS all_fails,
        nullif(sum(passes) OVER whole, 0) AS all_passes
    FROM steps
    WINDOW whole AS (PARTITION BY model), downwards AS (PARTITION BY model ORDER BY threshold DESC)
)"""


def _build_recall_thresholds_sql(by: str) -> str:
    return f"""
    WITH {_SCORES_CTE}, tried AS (
        SELECT {by}, label, prob,
            if(step = 499, 0.99, 0.01 + step * (0.98::DOUBLE / 499)) AS threshold
        FROM (SELECT *, unnest(range(500)) AS step FROM scores)
    ), measured AS (
        SELECT {by}, threshold, {_METRIC_COLUMNS}, recall >= 0.95 AS target_met
        FROM (SELECT {by}, threshold, {_CONFUSION_COLUMNS} FROM tried GROUP BY ALL)
    )
    SELECT {by}, threshold, target_met, recall, "precision", f1 FROM measured
    QUALIFY row_number() OVER (
        PARTITION BY {by} ORDER BY if(target_met, f1, -1) DESC, threshold
    ) = 1
    """


CONFUSION_MATRICES = f"""
WITH {_COUNTS_CTE}
SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n
FROM counts
"""

CLASSIFICATION_REPORTS = f"""
WITH {_COUNTS_CTE}, classes AS (
    SELECT model, entry, {_METRIC_COLUMNS}, tp + fn AS support,
        (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (
        SELECT model, '1' AS entry, tp, fp, fn, tn FROM counts
        UNION ALL SELECT model, '0', tn, fn, fp, tp FROM counts
    )
)
SELECT model, entry, "precision", recall, f1, support, accuracy FROM classes
UNION ALL
SELECT model, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model, accuracy
UNION ALL
SELECT model, 'weighted_avg', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT,
    accuracy
FROM classes GROUP BY model, accuracy
"""

ROC_CURVES = f"""
WITH {_SCORES_CTE}, {_CURVES_CTE}
SELECT model, point, threshold, tp, fp, tp / all_fails AS tpr, fp / all_passes AS fpr FROM curves
"""

YOUDEN_THRESHOLDS = f"""
WITH {_SCORES_CTE}, {_CURVES_CTE}, best AS (
    SELECT *, all_fails - tp AS fn FROM curves WHERE all_fails > 0 AND all_passes > 0
    QUALIFY row_number() OVER (
        PARTITION BY model ORDER BY tp * all_passes - fp * all_fails DESC, threshold DESC
    ) = 1
)
SELECT model, threshold, tp / all_fails - fp / all_passes AS j, {_METRIC_COLUMNS} FROM best
"""

RECALL_THRESHOLDS = _build_recall_thresholds_sql("model")

FOLD_THRESHOLDS = f"""
SELECT model, fold, threshold, recall, median(threshold) OVER folds AS median_threshold,
    avg(recall) OVER folds AS mean_recall
FROM ({_build_recall_thresholds_sql("model, fold")}) WHERE fold IS NOT NULL
WINDOW folds AS (PARTITION BY model)
"""

WINNERS = f"""
WITH {_COUNTS_CTE}, measured AS (SELECT *, {_METRIC_COLUMNS}, recall >= 0.95 AS target_met FROM counts)
SELECT experiment, model, round_no, threshold, recall, f1, target_met FROM measured
QUALIFY row_number() OVER (
    PARTITION BY experiment
    ORDER BY target_met DESC, if(target_met, f1, recall) DESC, round_no, model
) = 1
"""

MODEL_COMPARISON = f"""
WITH {_COUNTS_CTE}, {_CURVES_CTE}, areas AS (
    SELECT model, sum(fails * (all_passes - fp + passes / 2) / all_fails / all_passes) AS auc
    FROM curves GROUP BY model
)
SELECT model, experiment, threshold, tp + fp + fn + tn AS n, tp + fn AS n_fail, {_METRIC_COLUMNS}, auc
FROM counts JOIN areas USING (model)
"""
