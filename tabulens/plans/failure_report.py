"""Reporting for a completed failure-detector training run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.special import sigmoid
from tabulens.models.ensemble import TreeModel
from tabulens.models.importance import compare_to_null_distribution, gain_importance
from tabulens.models.scoring import predict_label
from tabulens.operators import attributions, metrics, profile
from tabulens.operators.ordering import row_positions
from tabulens.operators.pruning import PRUNING_RULES
from tabulens.operators.roc import Ranking
from tabulens.operators.selection import union_by_name
from tabulens.plans.explanation import ModelInputs
from tabulens.runtime import Lookup, materialize, run_concurrently
from tabulens.sources.datasets import IS_VALID_SCORE
from tabulens.sources.saved_run import SavedRun
from tabulens.sources.sensor_exports import label_to_status
from tabulens.sources.tables import ResultFolder

_ROUND_KEY = ["round_name"]
# Scale factor that converts missing-value fractions to integer counts for binning.
_SHARE_RESOLUTION = 10**12


def sensor_results_report(
    spark: SparkSession, run_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full report for a training run from its saved tables, without refitting.

    Returns one row per `section`, `item` and `measure`, with either a `value` or a `text`. The
    sections cover the baseline versus the best model, training history, confidence intervals,
    feature importances, cleaning steps and an explanation of each test unit. Chart data is written
    to `roc_curves`, `cards`, `waterfalls`, `forces` and `attribution_summary`.
    """
    run = SavedRun.load(spark, run_dir)
    output = ResultFolder.of(spark, output_dir, "sensor_results")
    evaluation_sections, explanation_sections = run_concurrently(
        spark,
        lambda: _build_evaluation_sections(run, output),
        lambda: _build_explanation_sections(run, output),
    )
    return union_by_name(
        [*evaluation_sections, *explanation_sections, *_build_data_sections(run)]
    )


def _build_evaluation_sections(run: SavedRun, output: ResultFolder) -> list[DataFrame]:
    """Build the evaluation sections from the deduplicated test scores, and write `roc_curves`."""
    history_df = run.folder.read("run_rounds")
    labels_df = run.folder.read("run_units").select("unit_id", "label")
    valid_scores_df = (
        run.folder.read("run_scores")
        .distinct()
        .join(labels_df, "unit_id")
        .where(IS_VALID_SCORE)
    )
    threshold_lookup = Lookup.of(history_df.select("round_name", "threshold"))
    scores_df = materialize(threshold_lookup.attach(valid_scores_df, _ROUND_KEY))
    counts = materialize(metrics.confusion_counts(scores_df, _ROUND_KEY))
    ranking = Ranking.of(scores_df, _ROUND_KEY)
    output.write("roc_curves", ranking.curve())

    metrics_df = metrics.with_classification_metrics(counts).join(
        ranking.auc(), _ROUND_KEY
    )
    round_log_df = materialize(
        history_df.join(metrics_df.drop("tp", "fp", "fn", "tn"), _ROUND_KEY, "left")
    )
    winner_counts = counts.join(round_log_df.where("winner"), _ROUND_KEY, "left_semi")
    folds_df = round_log_df.selectExpr(
        "*", "posexplode(fold_thresholds) AS (fold, own)"
    ).selectExpr(
        "round_name", "fold", "own AS threshold", "fold_recalls[fold] AS recall"
    )
    class_reports_df = metrics.classification_report(counts, _ROUND_KEY)
    confusion_df = metrics.confusion_matrix(counts, _ROUND_KEY)
    return [
        _unpivot_to_section(
            "model_comparison",
            round_log_df.where("winner OR round_name = 'R0'"),
            _ROUND_KEY,
        ),
        _unpivot_to_section("round_log", round_log_df, _ROUND_KEY),
        _unpivot_to_section("class_reports", class_reports_df, ["round_name", "entry"]),
        _unpivot_to_section(
            "confusion_matrices", confusion_df, ["round_name", "actual", "predicted"]
        ),
        _unpivot_to_section("fold_thresholds", folds_df, ["round_name", "fold"]),
        _unpivot_to_section(
            "intervals",
            metrics.bootstrap_intervals(winner_counts, _ROUND_KEY),
            _ROUND_KEY,
        ),
    ]


def _build_explanation_sections(run: SavedRun, output: ResultFolder) -> list[DataFrame]:
    """Build the best model's global and per-unit explanation sections, and write the chart data."""
    units_df = run.folder.read("run_units").withColumnRenamed("z", "features")
    explained_df = materialize(ModelInputs(run.model, units_df).explained("log_odds"))
    charts = output.write_all(_build_unit_charts(explained_df, run.model))

    gain_df = gain_importance(
        run.folder.read("run_model"), run.folder.read("run_nodes")
    )
    null_importance_df = run.folder.read("run_sensors").selectExpr(
        "sensor AS feature", "null_importances"
    )
    actual_df = gain_df.selectExpr("feature", "importance AS actual_importance")
    significance_df = materialize(
        compare_to_null_distribution(actual_df.join(null_importance_df, "feature"))
    )
    significant_count_df = significance_df.selectExpr(
        "count_if(is_significant) AS n_significant"
    )
    shap_importance_df = attributions.importance(explained_df, run.model.features)
    return [
        _unpivot_to_section("attribution_importance", shap_importance_df, ["feature"]),
        _unpivot_to_section("gain_importance", gain_df, ["feature"]),
        _unpivot_to_section("null_importance", significance_df, ["feature"]),
        _unpivot_to_section("significance", significant_count_df, []),
        _unpivot_to_section("test_units", charts["cards"], ["unit_id"]),
    ]


def _build_unit_charts(
    explained_df: DataFrame, model: TreeModel
) -> dict[str, DataFrame]:
    feature_names = model.features
    unit_key = ["unit_id"]
    cards_df = explained_df.withColumn("prob", sigmoid(F.col("log_odds"))).select(
        "unit_id",
        label_to_status("label").alias("actual"),
        label_to_status(predict_label(model)).alias("predicted"),
        "prob",
        attributions.top_positive_feature(feature_names).alias("top_sensor"),
    )
    return {
        "cards": row_positions(cards_df, unit_key, "row_index"),
        "waterfalls": attributions.waterfalls(
            explained_df, feature_names, model.base_value, unit_key
        ),
        "forces": attributions.compute_force_plot_data(
            explained_df, feature_names, unit_key, "fail", "pass"
        ),
        "attribution_summary": attributions.summary_by_value(
            explained_df, feature_names
        ),
    }


def _build_data_sections(run: SavedRun) -> list[DataFrame]:
    """Build the class balance, sensor pruning and missing-value sections."""
    train_counts = run.folder.read("run_model").selectExpr(
        "stack(2, 'train', train_pass, train_fail, 'train_oversampled', train_pass,"
        " train_fail + train_synthetic) AS (part, n_pass, n_fail)"
    )
    test_counts = profile.class_balance(run.folder.read("run_units"))
    class_counts = train_counts.union(
        test_counts.selectExpr("'test'", "n_pass", "n_fail")
    )
    class_balance_df = class_counts.withColumn(
        "imbalance_ratio", F.try_divide("n_pass", "n_fail")
    )

    sensors_df = run.folder.read("run_sensors")
    rules = ("raw", *PRUNING_RULES)
    steps = (
        F.struct(
            F.lit(step).alias("step"),
            F.lit(rule).alias("rule"),
            F.count_if(F.col("verdict") == rule).alias("n_dropped"),
            F.count_if(~F.col("verdict").isin(*rules[: step + 1])).alias("n_remaining"),
        )
        for step, rule in enumerate(rules)
    )
    funnel_df = sensors_df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
    missing_df = sensors_df.selectExpr(
        f"bigint(round(missing_fraction * {_SHARE_RESOLUTION})) AS missing_count",
        "missing_fraction AS missing_pct",
    )
    return [
        _unpivot_to_section("class_counts", class_balance_df, ["part"]),
        _unpivot_to_section("funnel", funnel_df, ["rule"]),
        _unpivot_to_section(
            "missing_histogram", profile.missing_histogram(missing_df), ["bin"]
        ),
    ]


def _unpivot_to_section(section: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot scalar columns into report rows. Array columns appear only in the saved tables."""
    stack_args = [
        (
            f"'{name}', double(NULL), {name}"
            if dtype == "string"
            else f"'{name}', double({name}), NULL"
        )
        for name, dtype in df.dtypes
        if name not in keys and not dtype.startswith("array")
    ]
    item_expr = (
        f"concat_ws('/', {', '.join(f'string({key})' for key in keys)})"
        if keys
        else "'all'"
    )
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, value, text)"
    )
    unpivoted_df = df.selectExpr(
        f"'{section}' AS section", f"{item_expr} AS item", stack_expr
    )
    return unpivoted_df.withColumn("text", F.expr("string(text)"))
