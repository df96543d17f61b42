"""Jobs that build model features from raw tables and save the fitted transforms for inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import get_name_at
from tabulens.operators import information
from tabulens.operators.encoding import Encoding
from tabulens.operators.imputation import Imputation
from tabulens.operators.pruning import Pruning
from tabulens.operators.scaling import Scaling
from tabulens.operators.selection import melt_array, require_columns
from tabulens.runtime import materialize
from tabulens.sources.datasets import (
    CAR_NUMERIC_FEATURES,
    WAFER_SENSORS,
    load_labelled_passengers,
    load_wafer_examples,
)
from tabulens.sources.tables import ResultFolder, load_table

# Passenger columns allowed as model features. The others are redundant or leak the target.
PASSENGER_NUMERIC_FEATURES = ("age", "sibsp", "parch", "fare", "family_size")
PASSENGER_TEXT_FEATURES = ("sex", "class", "embark_town")


def with_family_size(passengers: DataFrame) -> DataFrame:
    """Add `family_size` (relatives aboard plus one), which is null if either count is missing."""
    require_columns(passengers, ["sibsp", "parch"])
    return passengers.withColumn("family_size", F.expr("double(sibsp) + parch + 1"))


@dataclass(frozen=True)
class FilledPassengers:
    """Labelled passengers with missing values imputed and `family_size` added."""

    rows: DataFrame
    imputation: Imputation

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "FilledPassengers":
        passengers = load_labelled_passengers(spark, data_dir)
        imputation = Imputation.fit(
            passengers,
            median=["age"],
            mode=["embarked"],
            constant={"embark_town": "Unknown"},
        )
        return cls(with_family_size(imputation.transform(passengers)), imputation)

    def fit_encoding(self, output: ResultFolder) -> Encoding:
        """Fit the categorical encoding and write the `encoding` and `imputation` tables."""
        encoding = Encoding.fit(
            self.rows, PASSENGER_NUMERIC_FEATURES, PASSENGER_TEXT_FEATURES
        )
        transforms = {"imputation": self.imputation, "encoding": encoding}
        output.write_all(
            {
                name: transform.to_table(output.spark)
                for name, transform in transforms.items()
            }
        )
        return encoding


def fit_car_encoding(cars: DataFrame, output: ResultFolder) -> Encoding:
    """Fit the car feature encoding, with `origin` as a categorical, and write `encoding`."""
    encoding = Encoding.fit(cars, CAR_NUMERIC_FEATURES, ["origin"])
    output.write("encoding", encoding.to_table(output.spark))
    return encoding


def standardized_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labelled wafers with `row_id`, `label` and standardized `features`."""
    wafers = load_wafer_examples(spark, data_dir)
    scaling = Scaling.fit(wafers, "features", WAFER_SENSORS)
    return materialize(wafers.withColumn("features", scaling.standardized("features")))


def passenger_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled passengers with `age`, `embarked` and `embark_town` imputed."""
    imputed_df = FilledPassengers.load(spark, data_dir).rows
    return imputed_df.select("passenger_id", "alive", "age", "embarked", "embark_town")


def passenger_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the numeric training table for survival, and write `imputation` and `encoding`."""
    passengers = FilledPassengers.load(spark, data_dir)
    encoding = passengers.fit_encoding(
        ResultFolder.of(spark, output_dir, "passenger_features")
    )
    return passengers.rows.select(
        "passenger_id", "label", encoding.array().alias("features")
    )


def car_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per car and feature, with `origin` one-hot encoded, and write `encoding`."""
    cars = load_table(spark, data_dir, "cars")
    encoding = fit_car_encoding(
        cars, ResultFolder.of(spark, output_dir, "car_features")
    )
    melted_df = melt_array(
        cars.withColumn("features", encoding.array()), "features", keep=["car_id"]
    )
    feature = get_name_at(encoding.names, "feature_no").alias("feature")
    return melted_df.select("car_id", "feature_no", feature, "value")


def wafer_standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and standardize the sensor readings of labelled wafers, and write `scaling`."""
    wafers = load_wafer_examples(spark, data_dir)
    scaling = Scaling.fit(wafers, "features", WAFER_SENSORS)
    ResultFolder.of(spark, output_dir, "wafer_scaling").write(
        "scaling", scaling.to_table(spark)
    )
    z_scores = scaling.standardized("features").alias("z")
    return wafers.select(F.col("row_id").alias("wafer_id"), "label", z_scores)


def wafer_pruning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sensor's pruning result, and write retained sensors' `scaling` for inference."""
    pruning = Pruning.fit(
        load_wafer_examples(spark, data_dir), "features", WAFER_SENSORS
    )
    output = ResultFolder.of(spark, output_dir, "wafer_pruning")
    output.write("scaling", pruning.scaling.to_table(spark))
    return pruning.audit(spark)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each wafer sensor and the failure label, in nats."""
    wafers = standardized_wafers(spark, data_dir)
    return information.mutual_information(wafers, WAFER_SENSORS).select("feature", "mi")
