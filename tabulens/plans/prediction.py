"""Batch inference jobs that apply a saved model to new rows. No training or labels are required.

Saved artifacts are loaded from `model_dir` or `run_dir`, which default to `data_dir`. Input tables
that are missing the model's feature columns are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.scalars import finite, snap_to_zero
from tabulens.models.scoring import predict_label
from tabulens.operators import attributions
from tabulens.operators.imputation import Imputation
from tabulens.operators.selection import filter_by_ids
from tabulens.plans.explanation import CAR_MODEL, PASSENGER_MODEL, ModelInputs
from tabulens.plans.features import FilledPassengers, with_family_size
from tabulens.sources import sensor_exports
from tabulens.sources.model_store import load_model
from tabulens.sources.saved_run import SavedRun
from tabulens.sources.sensor_exports import label_to_status
from tabulens.sources.tables import ResultFolder, load_table

_ZERO_TOLERANCE = 1e-9


def predict_mpg(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each car's mpg, with a residual where the actual is known. Writes `predictions`."""
    cars = load_table(spark, data_dir, "cars")
    actual_mpg = finite("mpg") if "mpg" in cars.columns else F.lit(None).cast("double")
    model = load_model(spark, model_dir or data_dir, CAR_MODEL)
    inputs = ModelInputs.of(model, cars.withColumn("mpg", actual_mpg), "car_id", "mpg")
    residual = snap_to_zero(F.expr("mpg - prediction"), _ZERO_TOLERANCE).alias(
        "residual"
    )
    predictions = inputs.explained("prediction").select(
        "car_id", "prediction", residual
    )
    return ResultFolder.of(spark, output_dir, "predict_mpg").write(
        "predictions", predictions
    )


def predict_survival(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    imputation_dir: str | None = None,
) -> DataFrame:
    """Predict each passenger's survival probability and label. Writes `predictions`.

    Missing values are imputed using the `imputation` table a training run wrote to
    `imputation_dir`. If omitted, the imputation is fitted on labelled passengers, as in training.
    """
    model = load_model(spark, model_dir or data_dir, PASSENGER_MODEL)
    if imputation_dir:
        imputation = Imputation.from_table(
            load_table(spark, imputation_dir, "imputation")
        )
    else:
        imputation = FilledPassengers.load(spark, data_dir).imputation
    passengers = with_family_size(
        imputation.transform(load_table(spark, data_dir, "passengers"))
    )
    scored = ModelInputs.of(model, passengers, "passenger_id").explained("prob")
    predictions = scored.select(
        "passenger_id", "prob", predict_label(model).alias("predicted")
    )
    return ResultFolder.of(spark, output_dir, "predict_survival").write(
        "predictions", predictions
    )


def score_sensor_units(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a raw sensor export using a saved run's cleaning, scaling, model and threshold.

    Writes `scores`, and a `quarantine` table of invalid lines with their rejection reasons,
    deduplicated by `line_no`.
    """
    lines = load_table(spark, data_dir, "sensor_lines")
    scored = _score_units(SavedRun.load(spark, run_dir or data_dir), lines)
    columns = ["line_no", "station", "n_filled", "log_odds", "prob", "predicted"]
    rejected = lines.withColumn(
        "reason", sensor_exports.sensor_rejection_reason()
    ).dropna(subset="reason")
    tables = {
        "scores": scored.select(*columns, label_to_status("predicted").alias("status")),
        "quarantine": rejected.dropDuplicates(["line_no"]),
    }
    return ResultFolder.of(spark, output_dir, "score_sensor_units").write_all(tables)[
        "scores"
    ]


def explain_sensor_units(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    line_nos: Sequence[int] | None = None,
) -> DataFrame:
    """Explain a saved run's predictions for the raw export units in `line_nos` (default: all).

    Returns each unit's actual and predicted status, top contributing sensors, and total
    attributions towards fail and pass. The `line_nos` filter is pushed down to the file scans,
    so explaining a few units is cheap.
    """
    run = SavedRun.load(spark, run_dir or data_dir)
    sensor_lines, label_lines = (
        filter_by_ids(load_table(spark, data_dir, name), "line_no", line_nos)
        for name in ("sensor_lines", "label_lines")
    )
    explanations = attributions.summarize_top_features(
        _score_units(run, sensor_lines), run.model.features
    )
    total_columns = {"other": "other", "push_fail": "upward", "push_pass": "downward"}
    feature_values = F.transform(
        "feature_values", lambda x: snap_to_zero(x, _ZERO_TOLERANCE)
    )
    return explanations.join(
        sensor_exports.get_valid_labels(label_lines), "line_no", "left"
    ).select(
        "line_no",
        label_to_status("label").alias("actual"),
        label_to_status("predicted").alias("predicted"),
        "prob",
        "base_value",
        "features",
        feature_values.alias("feature_values"),
        "attributions",
        *(
            snap_to_zero(source, _ZERO_TOLERANCE).alias(name)
            for name, source in total_columns.items()
        ),
    )


def _score_units(run: SavedRun, sensor_lines: DataFrame) -> DataFrame:
    valid_lines = sensor_exports.get_valid_sensor_lines(sensor_lines)
    parsed = valid_lines.withColumn("readings", sensor_exports.readings())
    features_df = run.with_features(parsed).select(
        "line_no", "station", "n_filled", "features"
    )
    return ModelInputs(run.model, features_df).decided()
