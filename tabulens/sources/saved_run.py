"""Load a completed failure-model training run for scoring, explanation and reporting.

A run consists of six tables: `run_model`, `run_nodes`, `run_sensors`, `run_rounds`, `run_units`
and `run_scores`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array, null_count, select_elements
from tabulens.models.ensemble import TreeModel
from tabulens.runtime import MAX_FEATURES, collect_bounded
from tabulens.sources.model_store import model_from_tables
from tabulens.sources.tables import ResultFolder

_SENSOR_STRUCT = (
    "struct<sensor_no: int, fill_value: double, mean: double, scale: double>"
)


@dataclass(frozen=True)
class SavedRun:
    """A training run's output `folder` and its best `model`, including the decision threshold."""

    folder: ResultFolder
    model: TreeModel

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> "SavedRun":
        """Load a run, rejecting it as incomplete if `run_model`, written last, is empty."""
        folder = ResultFolder(spark, run_dir)
        model_rows = collect_bounded(folder.read("run_model"), 1, "winning models")
        if not model_rows:
            raise ValueError(f"The training run in {run_dir} has not finished.")
        return cls(folder, model_from_tables(model_rows[0], folder.read("run_nodes")))

    def with_features(self, units: DataFrame) -> DataFrame:
        """Add the model's imputed and scaled `features`, plus `n_filled`, from raw `readings`."""
        sensor_rows = collect_bounded(
            self.folder.read("run_sensors"), MAX_FEATURES, "sensors"
        )
        sensors_by_name = {row.sensor: row.asDict() for row in sensor_rows}
        sensors = [sensors_by_name[name] for name in self.model.features]
        selected = select_elements(
            "readings", (sensor["sensor_no"] for sensor in sensors)
        )

        def impute_and_scale(reading: Column, sensor: Column) -> Column:
            return (
                F.coalesce(reading, sensor["fill_value"]) - sensor["mean"]
            ) / sensor["scale"]

        features = F.zip_with(
            selected, literal_array(sensors, _SENSOR_STRUCT), impute_and_scale
        )
        return units.withColumns(
            {"features": features, "n_filled": null_count(selected)}
        )
