"""Compare jobs with their SQL equivalents on corrupted tables and check their physical plans."""

import pytest

from tabulens.plans import (
    comparisons,
    comparisons_sql,
    distributions,
    distributions_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
    sensors,
    sensors_sql,
)
from tabulens.runtime import map_concurrently
from tests.comparing import assert_same_rows, physical_plan, run_sql

SQL_BY_JOB = {
    profiling.dataset_summary_report: profiling_sql.DATASET_SUMMARY,
    profiling.filter_by_value: profiling_sql.FILTERED_PASSENGERS,
    profiling.row_at_position: profiling_sql.CARS_AT_POSITIONS,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    profiling.column_cardinality: profiling_sql.COLUMN_CARDINALITY,
    profiling.grouped_stats_transposed: profiling_sql.AGE_BY_CLASS,
    comparisons.order_value_anova: comparisons_sql.ORDER_VALUE_F_STATISTIC,
    comparisons.group_difference_report: comparisons_sql.ORIGIN_DIFFERENCES,
    comparisons.anova_all_pairs: comparisons_sql.PASSENGER_F_STATISTICS,
    comparisons.anova_group_check: comparisons_sql.PASSENGER_GROUP_VERDICTS,
    comparisons.interaction_means: comparisons_sql.INTERACTION_MEANS,
    comparisons.car_correlations: comparisons_sql.CAR_CORRELATIONS,
    distributions.violin_density: distributions_sql.MPG_VIOLINS,
    distributions.violin_box_stats: distributions_sql.FARE_BOXES,
    distributions.split_violin_density: distributions_sql.AGE_VIOLINS,
    distributions.density_share: distributions_sql.ORIGIN_SHARES,
    distributions.pair_plot_cells: distributions_sql.PAIR_PLOT_CELLS,
    distributions.pair_plot_marginals: distributions_sql.PAIR_PLOT_MARGINALS,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_reports: evaluation_sql.CLASSIFICATION_REPORTS,
    evaluation.roc_curves: evaluation_sql.ROC_CURVES,
    evaluation.youden_thresholds: evaluation_sql.YOUDEN_THRESHOLDS,
    evaluation.recall_target_thresholds: evaluation_sql.RECALL_THRESHOLDS,
    evaluation.fold_median_thresholds: evaluation_sql.FOLD_THRESHOLDS,
    evaluation.select_winners: evaluation_sql.WINNERS,
    evaluation.model_comparison_report: evaluation_sql.MODEL_COMPARISON,
    sensors.sensor_ingest: sensors_sql.UNITS,
    sensors.sensor_describe: sensors_sql.SENSOR_STATISTICS,
    sensors.sensor_missing_profile: sensors_sql.MISSING_PROFILE,
    sensors.sensor_missing_histogram: sensors_sql.MISSING_HISTOGRAM,
    sensors.class_balance: sensors_sql.CLASS_BALANCE,
    sensors.sensor_correlation_matrix: sensors_sql.SENSOR_CORRELATIONS,
    sensors.sensor_pruning: sensors_sql.SENSOR_VERDICTS,
    sensors.sensor_clean_features: sensors_sql.CLEANED_UNITS,
    features.passenger_impute: features_sql.FILLED_PASSENGERS,
    features.passenger_features: features_sql.PASSENGER_FEATURES,
    features.car_features: features_sql.CAR_FEATURES,
    features.wafer_standardize: features_sql.STANDARDIZED_WAFERS,
    sampling.ordered_folds: sampling_sql.ORDERED_CAR_FOLDS,
    sampling.ordered_stratified_folds: sampling_sql.ORDERED_PASSENGER_FOLDS,
    explanation.score_wafers: explanation_sql.WAFER_SCORES,
    explanation.model_gain_importance: explanation_sql.GAIN_IMPORTANCE,
}

for_each_job = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def runs(spark, damaged_dir):
    def run_job(job):
        result_df = job(spark, damaged_dir).drop("p_value", "significant")
        return result_df.toArrow(), physical_plan(result_df)

    return dict(zip(SQL_BY_JOB, map_concurrently(spark, run_job, SQL_BY_JOB)))


@for_each_job
def test_result_equals_sql(runs, damaged_dir, job):
    rows, _ = runs[job]
    assert rows.num_rows > 0
    assert_same_rows(rows, run_sql(SQL_BY_JOB[job], damaged_dir))


@for_each_job
def test_plan_has_no_cross_join_or_row_wise_python_udf(runs, job):
    _, plan = runs[job]
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
