"""Model evaluation jobs based on prediction scores for holdout samples.

`holdout_scores` contains the scores, and `candidates` registers each model's experiment and
threshold. Jobs that require a threshold only evaluate registered models.
"""

from pyspark.sql import DataFrame, SparkSession

from tabulens.operators import metrics
from tabulens.operators.roc import Ranking, auc_approx
from tabulens.operators.thresholds import fold_thresholds, recall_threshold
from tabulens.runtime import Lookup, materialize, run_concurrently
from tabulens.sources.datasets import load_valid_scores
from tabulens.sources.tables import ResultFolder, load_table

MODEL_KEY = ["model"]


def _compute_registered_model_counts(
    spark: SparkSession, data_dir: str, scores: DataFrame
) -> DataFrame:
    """Return each registered model's metadata and confusion counts at its registered threshold."""
    model_cols = ["model", "experiment", "round_no", "threshold"]
    model_lookup = Lookup.of(
        load_table(spark, data_dir, "candidates").select(*model_cols)
    )
    return metrics.confusion_counts(model_lookup.attach(scores, MODEL_KEY), model_cols)


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_registered_model_counts(
        spark, data_dir, load_valid_scores(spark, data_dir)
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_load_confusion_counts(spark, data_dir), MODEL_KEY)


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with averages and accuracy."""
    return metrics.classification_report(
        _load_confusion_counts(spark, data_dir), MODEL_KEY
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each model's recall and F1 from 1000 resamples."""
    return metrics.bootstrap_intervals(
        _load_confusion_counts(spark, data_dir), MODEL_KEY
    )


def select_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model for each experiment.

    Picks the highest F1 among models with at least 95% recall, falling back to the highest recall
    if no model meets that target.
    """
    counts_df = _load_confusion_counts(spark, data_dir)
    best_models_df = metrics.select_best_models(
        counts_df, ["experiment"], ["round_no", "model"]
    )
    return best_models_df.select(
        "experiment", "model", "round_no", "threshold", "recall", "f1", "target_met"
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return Ranking.of(load_valid_scores(spark, data_dir), MODEL_KEY).curve()


def youden_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's threshold that maximizes Youden's J, with metrics at that threshold."""
    return Ranking.of(load_valid_scores(spark, data_dir), MODEL_KEY).youden()


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without ranking its scores."""
    return auc_approx(materialize(load_valid_scores(spark, data_dir)), MODEL_KEY)


def recall_target_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's threshold that maximizes F1 subject to at least 95% recall."""
    return recall_threshold(load_valid_scores(spark, data_dir), MODEL_KEY)


def fold_median_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall threshold per validation fold and the median across folds."""
    return fold_thresholds(
        load_valid_scores(spark, data_dir, with_fold=True), MODEL_KEY
    )


def model_comparison_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare models by exact AUC and by recall, precision and F1 at their registered thresholds.

    Also writes the `class_reports`, `confusion_matrices` and `roc_curves` tables.
    """
    scores_df = materialize(load_valid_scores(spark, data_dir))
    counts_df, ranking = run_concurrently(
        spark,
        lambda: materialize(
            _compute_registered_model_counts(spark, data_dir, scores_df)
        ),
        lambda: Ranking.of(scores_df, MODEL_KEY),
    )
    ResultFolder.of(spark, output_dir, "model_comparison").write_all(
        {
            "class_reports": metrics.classification_report(counts_df, MODEL_KEY),
            "confusion_matrices": metrics.confusion_matrix(counts_df, MODEL_KEY),
            "roc_curves": Lookup.of(counts_df.select(*MODEL_KEY)).attach(
                ranking.curve(), MODEL_KEY
            ),
        }
    )
    report_df = metrics.with_classification_metrics(counts_df).join(
        ranking.auc(), MODEL_KEY
    )
    count_exprs = ["tp + fp + fn + tn AS n", "tp + fn AS n_fail"]
    return report_df.selectExpr(
        "model",
        "experiment",
        "threshold",
        *count_exprs,
        "recall",
        "precision",
        "f1",
        "auc"
    )
