"""Train a failure detector on the raw sensor exports, targeting 95% recall.

Each training round changes one factor and builds on the best result so far. Rounds are compared
on the test set, so their metrics are somewhat optimistic; only the cross-validated thresholds are
independent of the test set.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.models import tuning
from tabulens.models.boosting import FIT_ROWS
from tabulens.models.experiments import (
    QUALITY_SCHEMA,
    PreparedData,
    Trial,
    best_by,
    best_sampler,
)
from tabulens.models.importance import NULL_RUNS, gain_importance, null_importance
from tabulens.models.learners import BoostedClassifier
from tabulens.models.logistic import Logistic
from tabulens.operators import attributions, metrics
from tabulens.operators.information import (
    TOP_FEATURES,
    most_informative,
    mutual_information,
)
from tabulens.operators.roc import Ranking
from tabulens.operators.selection import union_by_name
from tabulens.plans.explanation import ModelInputs
from tabulens.plans.sensors import save_exploration
from tabulens.runtime import (
    collect_bounded,
    create_local_dataframe,
    map_concurrently,
    materialize,
    run_concurrently,
)
from tabulens.sources.model_store import (
    MODELS_SCHEMA,
    get_model_folder,
    models_to_tables,
    read_model_tables,
    save_model,
)
from tabulens.sources.sensor_exports import SENSOR_NAMES
from tabulens.sources.tables import ResultFolder

DETECTOR_MODEL_NAME = "sensor_failure"
EXPLORATION_FOLDER = "exploration"

STRATEGIES = {
    "R0": "Logistic regression as the baseline",
    "R1": "Boosting, tuned on a narrow grid",
    "R2": "Boosting, tuned on a wide grid",
    "R3": "As R2, on the most informative sensors",
    "R4a": "The better recall of R2 and R3, after Borderline-SMOTE",
    "R4b": "The better recall of R2 and R3, after ADASYN",
    "R5": "The better F1 of R2 and R3 at a cross-validated threshold",
    "R6a": "A refined search with the best sensors and oversampler",
    "R6b": "As R6a, at a cross-validated threshold",
}
FINALISTS = ("R5", "R6a", "R6b")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchBudgets:
    """Random-search candidate counts, parameter grids and the number of null-importance refits.

    The narrow search is an exhaustive grid search. Each candidate is trained on at most `fit_rows`
    labelled rows per fold, and the best candidate of each search is refitted on all rows.
    """

    wide: int = tuning.WIDE_BUDGET
    refined: int = tuning.REFINED_BUDGET
    null_runs: int = NULL_RUNS
    fit_rows: int = FIT_ROWS
    narrow_grid: tuning.Grid = field(default_factory=lambda: tuning.NARROW_GRID)
    wide_grid: tuning.Grid = field(default_factory=lambda: tuning.WIDE_GRID)
    grid_around: Callable[[BoostedClassifier], tuning.Grid] = tuning.refined_grid


FULL_BUDGETS = SearchBudgets()


def sensor_failure_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budgets: SearchBudgets = FULL_BUDGETS,
    sampler: str = "smote",
) -> DataFrame:
    """Train a failure detector in successive rounds, then select, explain and save the best model.

    Returns one row per training round. The output folder is a `SavedRun`, used for reporting and
    for scoring new units. Its `run_model` table stays empty until all other tables are written.
    """
    output = ResultFolder.of(spark, output_dir, "sensor_failure_training")
    output.write("run_model", create_local_dataframe(spark, [], MODELS_SCHEMA))
    exploration_folder = output.subfolder(EXPLORATION_FOLDER)
    sensor_names = save_exploration(data_dir, exploration_folder).names
    cleaned_df = exploration_folder.read("cleaned").selectExpr(
        "line_no AS row_id", "label", "features"
    )
    data = PreparedData.of(cleaned_df, sensor_names, sampler)
    output.write_all(
        {"class_counts": data.class_counts(), "scaling": data.scaling.to_table(spark)}
    )

    trials = run_trials(
        data, data.on(_select_informative_sensors(output, data)), budgets
    )
    winner = _select_best_trial(output, _save_evaluation(output, trials))
    logger.info("%s wins with %s", winner, trials[winner].quality)
    _save_best_model(output, trials[winner], budgets.null_runs)

    round_log_df = output.write("round_log", _build_trial_log(spark, trials, winner))
    _save_run(output, trials[winner].data)
    return round_log_df.drop("strategy", "sampler", "threshold_method")


def run_trials(
    data: PreparedData, top_features_data: PreparedData, budgets: SearchBudgets
) -> dict[str, Trial]:
    """Run the trials in `STRATEGIES`, executing independent ones concurrently."""
    narrow_candidates = tuning.candidates(BoostedClassifier(), budgets.narrow_grid)
    baseline_trial, narrow_trial, wide_trials = run_concurrently(
        data.spark,
        lambda: Trial.fitted(data, Logistic()),
        lambda: Trial.tuned(data, narrow_candidates, fit_rows=budgets.fit_rows),
        lambda: _run_wide_search_trials(data, top_features_data, budgets),
    )
    return {"R0": baseline_trial, "R1": narrow_trial, **wide_trials}


def _run_wide_search_trials(
    data: PreparedData, top_features_data: PreparedData, budgets: SearchBudgets
) -> dict[str, Trial]:
    spark = data.spark
    wide_candidates = tuning.candidates(
        BoostedClassifier(), budgets.wide_grid, budgets.wide
    )
    all_features_trial, top_features_trial = map_concurrently(
        spark,
        lambda dataset: Trial.tuned(
            dataset, wide_candidates, fit_rows=budgets.fit_rows
        ),
        [data, top_features_data],
    )

    def run_refinement_trials() -> dict[str, Trial | None]:
        best_recall_trial = best_by("recall", all_features_trial, top_features_trial)
        borderline_trial, adasyn_trial = run_concurrently(
            spark,
            lambda: best_recall_trial.with_sampler("borderline"),
            lambda: best_recall_trial.with_sampler("adasyn"),
        )
        best_auc_trial = best_by("auc", all_features_trial, top_features_trial)
        sampler = best_sampler(
            all_features_trial, borderline_trial, adasyn_trial
        ).data.sampler
        grid = budgets.grid_around(best_auc_trial.learner)
        refined_candidates = tuning.candidates(
            best_auc_trial.learner, grid, budgets.refined
        )
        refined_trial = Trial.tuned(
            best_auc_trial.data.resampled(sampler),
            refined_candidates,
            fit_rows=budgets.fit_rows,
        )
        validated_trial = refined_trial.at_validated_threshold()
        return {
            "R4a": borderline_trial,
            "R4b": adasyn_trial,
            "R6a": refined_trial,
            "R6b": validated_trial,
        }

    *validated_trials, refinement_trials = run_concurrently(
        spark,
        all_features_trial.at_validated_threshold,
        top_features_trial.at_validated_threshold,
        run_refinement_trials,
    )
    trials = {
        "R2": all_features_trial,
        "R3": top_features_trial,
        "R5": best_by("f1", *validated_trials),
        **refinement_trials,
    }
    return {name: trials[name] for name in STRATEGIES if trials.get(name) is not None}


def _select_informative_sensors(output: ResultFolder, data: PreparedData) -> list[str]:
    """Return the top sensors by mutual information, or all sensors if none is informative.

    Writes each sensor's score to `information`.
    """
    scores_df = output.write("information", mutual_information(data.train, data.names))
    top_sensors_df = most_informative(scores_df).select("rank", "feature")
    ranked_rows = sorted(collect_bounded(top_sensors_df, TOP_FEATURES, "sensors"))
    return [row.feature for row in ranked_rows] or list(data.names)


def _select_best_trial(output: ResultFolder, counts: DataFrame) -> str:
    """Select the best finalist by confusion counts, write its `intervals` and return its name."""
    finalist_counts = counts.where(F.col("round_name").isin(*FINALISTS))
    winner = metrics.select_best_models(
        finalist_counts, by=[], tie_breakers=["round_name"]
    )
    intervals_df = output.write(
        "intervals", metrics.bootstrap_intervals(winner, ["round_name"])
    )
    return intervals_df.first().round_name


def _union_rounds(dfs_by_round: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias("round_name"), "*")
        for name, df in dfs_by_round.items()
    )


def _build_trial_log(
    spark: SparkSession, trials: Mapping[str, Trial], winner: str
) -> DataFrame:
    rows = [
        (
            name,
            STRATEGIES[name],
            trial.data.sampler,
            "youden" if trial.validation is None else "cross_validated",
            len(trial.data.names),
            json.dumps(asdict(trial.learner)),
            *trial.quality,
            name == winner,
        )
        for name, trial in trials.items()
    ]
    schema = (
        "round_name string, strategy string, sampler string, threshold_method string,"
        f" n_features int, params string, {QUALITY_SCHEMA}, winner boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def _save_evaluation(output: ResultFolder, trials: Mapping[str, Trial]) -> DataFrame:
    """Write each trial's test scores and evaluation tables, and return the confusion counts."""
    round_key = ["round_name"]
    scores_by_round = {
        name: trial.scores.withColumn("threshold", F.lit(trial.quality.threshold))
        for name, trial in trials.items()
    }
    scores_df = output.write(
        "test_scores",
        _union_rounds(scores_by_round).withColumnRenamed("row_id", "line_no"),
    )
    counts = materialize(metrics.confusion_counts(scores_df, round_key))
    searches = {
        name: t.search.to_table(output.spark) for name, t in trials.items() if t.search
    }
    folds = {name: t.validation.folds for name, t in trials.items() if t.validation}
    output.write_all(
        {
            "class_reports": metrics.classification_report(counts, round_key),
            "confusion_matrices": metrics.confusion_matrix(counts, round_key),
            "roc_curves": Ranking.of(scores_df, round_key).curve(),
            "searches": _union_rounds(searches),
            "fold_thresholds": _union_rounds(folds),
        }
    )
    return counts


def _save_best_model(output: ResultFolder, winner: Trial, null_runs: int) -> None:
    """Save the best model with its features and threshold, then explain the saved model."""
    spark = output.spark
    threshold = winner.quality.threshold
    final_model = replace(
        winner.model,
        name=DETECTOR_MODEL_NAME,
        dataset="sensor_lines",
        threshold=threshold,
    )
    model = save_model(output, final_model)
    test_df = winner.data.test.withColumnRenamed("row_id", "line_no")
    explained_df = output.write(
        "attributions", ModelInputs(model, test_df).explained("log_odds")
    )
    training_set = winner.data.training_set(winner.learner)
    output.write_all(
        {
            "best_params": tuning.settings_table(spark, winner.learner),
            "attribution_importance": attributions.importance(
                explained_df, model.features
            ),
            "gain_importance": gain_importance(*models_to_tables(spark, [model])),
            "null_importance": null_importance(
                winner.learner, training_set, null_runs, model
            ),
        }
    )


def _save_run(output: ResultFolder, winner_data: PreparedData) -> None:
    """Build and write the `SavedRun` tables from the previously written outputs."""
    model_df, nodes_df = read_model_tables(output.spark, get_model_folder(output.path))
    round_no = (
        F.array_position(literal_array(STRATEGIES, "string"), F.col("round_name")) - 1
    )
    score_id = F.col("line_no") * len(STRATEGIES) + round_no
    scores_df = output.read("test_scores").select(
        score_id, "round_name", "line_no", "prob"
    )
    output.write_all(
        {
            "run_nodes": nodes_df,
            "run_sensors": _build_sensor_table(output),
            "run_rounds": _build_history_table(output).withColumn(
                "round_no", round_no.cast("int")
            ),
            "run_units": winner_data.test.selectExpr(
                "row_id AS unit_id", "label", "features AS z"
            ),
            "run_scores": scores_df.toDF("score_id", "round_name", "unit_id", "prob"),
        }
    )
    train_counts = winner_data.oversampled.selectExpr(
        "count_if(label = 0 AND NOT synthetic) AS train_pass",
        "count_if(label = 1 AND NOT synthetic) AS train_fail",
        "count_if(synthetic) AS train_synthetic",
    )
    counts = {
        name: F.lit(n).cast("bigint")
        for name, n in train_counts.first().asDict().items()
    }
    output.write("run_model", model_df.withColumns(counts))


def _build_sensor_table(output: ResultFolder) -> DataFrame:
    """Return each sensor's pruning result, fill value, scaling parameters and null importances.

    Dropped sensors get neutral defaults: fill value 0, mean 0 and scale 1.
    """
    exploration_folder = output.subfolder(EXPLORATION_FOLDER)
    feature_stats_df = output.read("scaling").join(
        output.read("null_importance"), "feature", "left"
    )
    sensor_no = (
        F.array_position(literal_array(SENSOR_NAMES, "string"), F.col("sensor")) - 1
    )
    return (
        exploration_folder.read("verdicts")
        .join(exploration_folder.read("missing"), "sensor")
        .join(feature_stats_df.withColumnRenamed("feature", "sensor"), "sensor", "left")
        .withColumn("sensor_no", sensor_no.cast("int"))
        .selectExpr(
            "sensor",
            "sensor_no",
            "verdict",
            "missing_pct AS missing_fraction",
            "if(verdict = 'kept', fill_value, 0D) AS fill_value",
            "coalesce(mean, 0D) AS mean",
            "if(scale > 0, scale, 1D) AS scale",
            "coalesce(null_importances, array()) AS null_importances",
        )
    )


def _build_history_table(output: ResultFolder) -> DataFrame:
    sorted_folds = F.expr(
        "sort_array(collect_list(struct(fold, threshold, recall))) AS folds"
    )
    folds_df = output.read("fold_thresholds").groupBy("round_name").agg(sorted_folds)
    round_log_df = output.read("round_log").join(folds_df, "round_name", "left")
    return round_log_df.selectExpr(
        "round_name",
        "strategy AS description",
        "params",
        "n_features",
        "threshold",
        "winner",
        "coalesce(folds.threshold, array()) AS fold_thresholds",
        "coalesce(folds.recall, array()) AS fold_recalls",
    )
