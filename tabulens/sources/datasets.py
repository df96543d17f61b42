"""Loaders and row validity filters for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import finite_array
from tabulens.functions.scalars import recode
from tabulens.operators.selection import require_columns
from tabulens.runtime import repartition_if_small
from tabulens.sources.sensor_exports import join_exports
from tabulens.sources.tables import load_table

CAR_NUMERIC_FEATURES = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)
CAR_MEASURES = ("mpg", *CAR_NUMERIC_FEATURES)

WAFER_SENSORS = tuple(f"sensor_{number}" for number in range(40))

ALIVE_TO_LABEL = {"yes": 1, "no": 0}

IS_VALID_SCORE = "label IN (0, 1) AND prob >= 0 AND prob <= 1"


def load_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load passengers whose `alive` is exactly "yes" or "no", and encode it as `label`."""
    passengers = load_table(spark, data_dir, "passengers")
    require_columns(passengers, ["passenger_id", "alive"])
    valid_passengers = passengers.where(F.col("alive").isin(*ALIVE_TO_LABEL))
    return valid_passengers.withColumn("label", recode("alive", ALIVE_TO_LABEL))


def load_labelled_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wafers with a valid binary label."""
    return load_table(spark, data_dir, "wafers").where("label IN (0, 1)")


def load_wafer_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled wafers as `row_id`, `label` and raw `features`."""
    features = finite_array(WAFER_SENSORS).alias("features")
    wafers = load_labelled_wafers(spark, data_dir)
    return repartition_if_small(
        wafers.select(F.col("wafer_id").alias("row_id"), "label", features), reused=True
    )


def load_sensor_units(
    spark: SparkSession, data_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Load units with a valid line in both exports, or those saved in `ingest_dir` if given."""
    if ingest_dir:
        return load_table(spark, ingest_dir, "units")
    exports = (
        load_table(spark, data_dir, name) for name in ("sensor_lines", "label_lines")
    )
    return join_exports(*exports)


def load_valid_scores(
    spark: SparkSession, data_dir: str, with_fold: bool = False
) -> DataFrame:
    """Load deduplicated holdout scores with a valid label and probability.

    Redelivered rows are exact duplicates, so DISTINCT removes them without a sort.
    """
    columns = ["score_id", "model", "label", "prob", *(["fold"] if with_fold else [])]
    scores = load_table(spark, data_dir, "holdout_scores").where(IS_VALID_SCORE)
    return scores.select(*columns).distinct().drop("score_id")
