"""Batch scoring and explanation jobs for saved tree models. No model is refitted.

Models are loaded from `model_dir`, which defaults to the data directory and can also point to the
`model` folder of a training job's output. Jobs that accept `ids` explain only those rows, or all
rows by default.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import get_name_at
from tabulens.functions.scalars import finite
from tabulens.functions.special import sigmoid
from tabulens.models import dependence, shapley
from tabulens.models.ensemble import TreeModel
from tabulens.models.importance import gain_importance
from tabulens.models.scoring import predict_label, raw_output, split_pattern
from tabulens.operators import attributions, metrics
from tabulens.operators.encoding import Encoding
from tabulens.operators.ordering import get_row_positions_for_ids, row_positions
from tabulens.operators.selection import union_by_name, filter_by_ids
from tabulens.plans.features import FilledPassengers
from tabulens.runtime import (
    Lookup,
    materialize,
    run_concurrently,
    repartition_if_small,
    compute_num_tasks,
)
from tabulens.sources.model_store import load_model, read_model_tables
from tabulens.sources.sensor_exports import label_to_status
from tabulens.sources.tables import ResultFolder, load_table

CAR_MODEL = "car_boost"
PASSENGER_MODEL = "passenger_forest"
WAFER_MODEL = "wafer_boost"

SHORT_WATERFALL_BARS = 10

_PATTERNS_PER_TASK = 20_000


@dataclass(frozen=True)
class ModelInputs:
    """A model paired with stored input rows that contain its `features` array."""

    model: TreeModel
    rows: DataFrame

    @classmethod
    def of(cls, model: TreeModel, df: DataFrame, *keep: str) -> "ModelInputs":
        """Rebuild the model's features from `df`, raising if a required column is missing."""
        features = Encoding.from_names(df, model.features).array()
        return cls(model, df.select(*keep, features.alias("features")))

    def explained(self, output: str = "raw_output") -> DataFrame:
        """Add the raw model output (named by `output`), `attributions` and `base_value` columns.

        Spark prunes any of the three columns that are not used downstream.
        """
        return repartition_if_small(self.rows).withColumns(
            {
                output: raw_output(self.model),
                "attributions": shapley.attributions(self.model),
                "base_value": F.lit(self.model.base_value),
            }
        )

    def explained_by_pattern(self, output: str = "raw_output") -> DataFrame:
        """Like `explained`, but evaluate each distinct split pattern once. For large models."""
        df = materialize(self.rows.withColumn("_pattern", split_pattern(self.model)))
        deduped_df = materialize(
            df.select("_pattern", "features").dropDuplicates(["_pattern"])
        )
        num_tasks = compute_num_tasks(
            df.sparkSession, deduped_df.count(), _PATTERNS_PER_TASK
        )
        # Sorting groups rows that share decision paths in many trees, which speeds up each batch.
        sorted_df = deduped_df.repartitionByRange(
            num_tasks, "_pattern"
        ).sortWithinPartitions("_pattern")
        explained_df = (
            ModelInputs(self.model, materialize(sorted_df))
            .explained(output)
            .drop("features")
        )
        lookup = Lookup.stored(explained_df, 12 * F.size("_pattern") + 192)
        return lookup.attach(df, ["_pattern"]).drop("_pattern")

    def decided(self) -> DataFrame:
        """Like `explained`, with `log_odds`, `prob` and `predicted` for a boosted classifier."""
        scored_df = self.explained("log_odds").withColumn(
            "prob", sigmoid(F.col("log_odds"))
        )
        return scored_df.withColumn("predicted", predict_label(self.model))

    def only(self, ids: Sequence[int] | None) -> "ModelInputs":
        """Filter to the rows whose first column is in `ids`."""
        return ModelInputs(
            self.model, filter_by_ids(self.rows, self.rows.columns[0], ids)
        )

    def waterfalls(
        self, id_column: str, num_bars: int = attributions.WATERFALL_BARS
    ) -> DataFrame:
        feature_names = self.model.features
        base_value = self.model.base_value
        return attributions.waterfalls(
            self.explained(), feature_names, base_value, [id_column], num_bars
        )

    def summary_by_value(self) -> DataFrame:
        explained_df = materialize(self.explained().select("features", "attributions"))
        return attributions.summary_by_value(explained_df, self.model.features)


def _load_car_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelInputs:
    model, cars = run_concurrently(
        spark,
        lambda: load_model(spark, model_dir or data_dir, CAR_MODEL),
        lambda: load_table(spark, data_dir, "cars"),
    )
    return ModelInputs.of(model, cars, "car_id", "mpg")


def _load_passenger_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelInputs:
    model, passengers = run_concurrently(
        spark,
        lambda: load_model(spark, model_dir or data_dir, PASSENGER_MODEL),
        lambda: FilledPassengers.load(spark, data_dir).rows,
    )
    return ModelInputs.of(model, passengers, "passenger_id", "label")


def _load_wafer_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelInputs:
    model, wafers = run_concurrently(
        spark,
        lambda: load_model(spark, model_dir or data_dir, WAFER_MODEL),
        lambda: load_table(spark, data_dir, "wafers"),
    )
    return ModelInputs.of(model, wafers, "wafer_id", "label")


def _build_importance_section(explained_df: DataFrame, model: TreeModel) -> DataFrame:
    importance_df = attributions.importance(explained_df, model.features)
    return importance_df.selectExpr(
        "'importance' AS section", "feature AS item", "importance AS value"
    )


def car_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute fuel-economy Shapley values per car and feature, and write `attributions`."""
    inputs = _load_car_inputs(spark, data_dir, model_dir)
    exploded_df = attributions.explode_attributions(
        inputs.explained("prediction"), ["car_id", "base_value"]
    )
    feature = get_name_at(inputs.model.features, "feature_no").alias("feature")
    result_df = exploded_df.select(
        "car_id", feature, "feature_value", "attribution", "base_value"
    )
    return ResultFolder.of(spark, output_dir, "car_attributions").write(
        "attributions", result_df
    )


def car_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Report regression metrics and feature importance for the fuel-economy model.

    Writes each car's prediction, residual and attributions to `predictions`.
    """
    inputs = _load_car_inputs(spark, data_dir, model_dir)
    residual = finite("mpg") - F.col("prediction")
    explained_df = (
        inputs.explained("prediction").withColumn("residual", residual).drop("features")
    )
    predictions_df = ResultFolder.of(spark, output_dir, "car_model").write(
        "predictions", explained_df
    )
    metrics_df = metrics.regression_metrics(
        predictions_df, "mpg", "prediction"
    ).unpivot([], None, "item", "value")
    sections = [
        metrics_df.selectExpr("'metric' AS section", "*"),
        _build_importance_section(predictions_df, inputs.model),
    ]
    return union_by_name(sections)


def car_attribution_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize fuel-economy attributions by feature value."""
    return _load_car_inputs(spark, data_dir, model_dir).summary_by_value()


def car_waterfalls(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build waterfall plot data from the base value to each car's predicted fuel economy."""
    return (
        _load_car_inputs(spark, data_dir, model_dir)
        .only(ids)
        .waterfalls("car_id", SHORT_WATERFALL_BARS)
    )


def ice_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    feature: str = "weight",
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compute each car's individual conditional expectation (ICE) curve over a feature grid."""
    inputs = _load_car_inputs(spark, data_dir, model_dir)
    grid = dependence.build_feature_grids(inputs.rows, inputs.model, [feature])[feature]
    low, high = (float(grid[0]), float(grid[-1])) if len(grid) else (None, None)
    return repartition_if_small(inputs.only(ids).rows).select(
        "car_id",
        F.lit(low).cast("double").alias("grid_low"),
        F.lit(high).cast("double").alias("grid_high"),
        dependence.ice_curve(inputs.model, feature, grid).alias("predictions"),
    )


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the partial dependence of predicted fuel economy on each feature."""
    inputs = _load_car_inputs(spark, data_dir, model_dir)
    return dependence.partial_dependence(inputs.rows, inputs.model, features)


def car_partial_dependence_2d(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first: str = "weight",
    second: str = "model_year",
) -> DataFrame:
    """Compute the partial dependence of predicted fuel economy on a pair of features."""
    inputs = _load_car_inputs(spark, data_dir, model_dir)
    return dependence.partial_dependence_2d(inputs.rows, inputs.model, first, second)


def passenger_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the forest's Shapley values per passenger and class, and write `attributions`."""
    explained_df = _load_passenger_inputs(spark, data_dir, model_dir).explained("prob")
    result_df = attributions.expand_to_both_classes(explained_df, ["passenger_id"])
    return ResultFolder.of(spark, output_dir, "passenger_attributions").write(
        "attributions", result_df
    )


def passenger_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Report per-class metrics and feature importance for the survival classifier.

    Writes each passenger's prediction and attributions to `predictions`.
    """
    inputs = _load_passenger_inputs(spark, data_dir, model_dir)
    explained_df = inputs.explained("prob").withColumn(
        "predicted", predict_label(inputs.model)
    )
    output = ResultFolder.of(spark, output_dir, "passenger_model")
    predictions_df = output.write("predictions", explained_df.drop("features"))

    counts = metrics.confusion_counts(predictions_df, is_positive="predicted = 1")
    class_metrics_df = metrics.classification_report(counts).withColumnRenamed(
        "entry", "section"
    )
    accuracy_df = counts.select(
        F.lit("overall").alias("section"), metrics.accuracy().alias("accuracy")
    )
    return union_by_name(
        [
            class_metrics_df.unpivot(
                "section", [*metrics.METRIC_NAMES, "support"], "item", "value"
            ),
            accuracy_df.unpivot("section", "accuracy", "item", "value"),
            _build_importance_section(predictions_df, inputs.model),
        ]
    )


def passenger_attribution_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize survival-probability attributions by feature value."""
    return _load_passenger_inputs(spark, data_dir, model_dir).summary_by_value()


def passenger_waterfalls(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build waterfall plot data from the base value to each passenger's survival probability."""
    inputs = _load_passenger_inputs(spark, data_dir, model_dir).only(ids)
    return inputs.waterfalls("passenger_id", SHORT_WATERFALL_BARS)


def passenger_partial_dependence_2d(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    first: str = "age",
    second: str = "family_size",
) -> DataFrame:
    """Compute the partial dependence of survival probability on a pair of features."""
    inputs = _load_passenger_inputs(spark, data_dir, model_dir)
    dependence_df = dependence.partial_dependence_2d(
        inputs.rows, inputs.model, first, second
    )
    return dependence_df.withColumnRenamed("mean_prediction", "mean_prob")


def score_wafers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each wafer's failure probability and status at the saved threshold to `scores`."""
    scored_df = _load_wafer_inputs(spark, data_dir, model_dir).decided()
    status = label_to_status("predicted").alias("status")
    result_df = scored_df.select("wafer_id", "log_odds", "prob", "predicted", status)
    return ResultFolder.of(spark, output_dir, "wafer_scores").write("scores", result_df)


def prediction_cards(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each labelled wafer's actual and predicted status, probability and attributions."""
    inputs = _load_wafer_inputs(spark, data_dir, model_dir)
    labelled_df = inputs.rows.where("label IN (0, 1)")
    if ids is None:
        indexed_df = row_positions(labelled_df, ["wafer_id"], "row_index")
    else:
        indexed_df = get_row_positions_for_ids(
            labelled_df, "wafer_id", ids, "row_index"
        )
    cards_df = ModelInputs(inputs.model, indexed_df).decided()
    return cards_df.select(
        "wafer_id",
        "row_index",
        label_to_status("label").alias("actual"),
        label_to_status("predicted").alias("predicted"),
        "prob",
        "base_value",
        "attributions",
    )


def attribution_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the failure model's top 20 sensors by attribution importance."""
    inputs = _load_wafer_inputs(spark, data_dir, model_dir)
    explained_df = inputs.explained("log_odds")
    return attributions.importance(
        explained_df, inputs.model.features, attributions.TOP_FEATURES
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize the attributions of the top 20 sensors by sensor reading."""
    return _load_wafer_inputs(spark, data_dir, model_dir).summary_by_value()


def attribution_waterfalls(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build 15-bar waterfall plot data from the base value to each wafer's failure log-odds."""
    return (
        _load_wafer_inputs(spark, data_dir, model_dir).only(ids).waterfalls("wafer_id")
    )


def attribution_forces(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build force plot data per wafer, grouping sensor contributions by fail or pass direction."""
    inputs = _load_wafer_inputs(spark, data_dir, model_dir).only(ids)
    explained_df = inputs.explained("log_odds")
    keep = ["wafer_id", "log_odds"]
    force_plot_df = attributions.compute_force_plot_data(
        explained_df, inputs.model.features, keep, "fail", "pass"
    )
    return force_plot_df.select(
        "wafer_id", "direction", "features", "running", "total", "log_odds"
    )


def model_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean split gain."""
    return gain_importance(*read_model_tables(spark, data_dir))
