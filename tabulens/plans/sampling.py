"""Deterministic jobs for train/test splits, fold assignment, label permutation and oversampling.

`sampler` is one of smote, borderline or adasyn. If the minority class has millions of rows, append
`_approx` to the sampler name, or pass `recall`, to use approximate nearest neighbour search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.models.experiments import PreparedData
from tabulens.models.importance import NULL_RUNS
from tabulens.operators import oversampling, splitting
from tabulens.operators.selection import drop_missing
from tabulens.plans.features import standardized_wafers
from tabulens.sources.datasets import (
    WAFER_SENSORS,
    load_labelled_passengers,
    load_labelled_wafers,
    load_wafer_examples,
)
from tabulens.sources.tables import ResultFolder, load_table

REGRESSION_FOLDS = 3

_LINEAGE_COLUMNS = ("parent_id", "neighbour_id", "gap", "features AS z")


def prepare_wafers(
    spark: SparkSession, data_dir: str, sampler: str = "smote"
) -> PreparedData:
    """Split and scale labelled wafers. Only the training set fits the scaler and is oversampled."""
    return PreparedData.of(load_wafer_examples(spark, data_dir), WAFER_SENSORS, sampler)


def _load_wafer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_wafers(spark, data_dir).select("wafer_id", "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled wafers 80/20, preserving exact class proportions."""
    return splitting.stratified_split(_load_wafer_labels(spark, data_dir), "wafer_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled wafers to five stratified folds."""
    return splitting.stratified_folds(_load_wafer_labels(spark, data_dir), "wafer_id")


def ordered_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cars with a known mpg to three contiguous folds, ordered by ID."""
    cars = drop_missing(load_table(spark, data_dir, "cars"), ["mpg"]).select("car_id")
    return splitting.ordered_folds(cars, "car_id", REGRESSION_FOLDS)


def ordered_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled passengers to five stratified folds, ordered by ID."""
    passengers = load_labelled_passengers(spark, data_dir).select(
        "passenger_id", "label"
    )
    return splitting.ordered_folds(
        passengers, "passenger_id", splitting.NUM_FOLDS, "label"
    )


def permute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 20 independent permutations of the wafer labels for training null models."""
    labels = _load_wafer_labels(spark, data_dir)
    permuted = splitting.permute_labels(labels, "wafer_id", range(NULL_RUNS))
    return permuted.select("run", "wafer_id", "label", "shuffled_label")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the standardized wafers by oversampling the minority class with SMOTE."""
    oversampled = oversampling.smote(standardized_wafers(spark, data_dir))
    return oversampled.selectExpr("synthetic", "row_id", "label", *_LINEAGE_COLUMNS)


def smote_oversample_approx(
    spark: SparkSession, data_dir: str, recall: float = oversampling.APPROXIMATE_RECALL
) -> DataFrame:
    """Run SMOTE with approximate nearest neighbours and return only the synthetic wafers."""
    oversampled = oversampling.smote(
        standardized_wafers(spark, data_dir), recall=recall
    )
    return oversampled.where("synthetic").selectExpr(
        "row_id", "label", *_LINEAGE_COLUMNS
    )


def borderline_smote_oversample(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Oversample the standardized wafers from minority samples near the class boundary."""
    oversampled = oversampling.borderline_smote(
        standardized_wafers(spark, data_dir), recall=recall
    )
    return oversampled.selectExpr(
        "synthetic", "row_id", "label", *_LINEAGE_COLUMNS, "borderline"
    )


def adasyn_oversample(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Oversample standardized wafers, favouring minority samples with more majority neighbours."""
    oversampled = oversampling.adasyn(
        standardized_wafers(spark, data_dir), recall=recall
    )
    wafer_id_expr = "coalesce(parent_id, row_id) AS wafer_id"
    return oversampled.selectExpr(
        wafer_id_expr, "copy_no", "label", *_LINEAGE_COLUMNS
    ).drop("parent_id")


def borderline_smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate Borderline-SMOTE for tables too large for exact nearest neighbour search."""
    return borderline_smote_oversample(spark, data_dir, oversampling.APPROXIMATE_RECALL)


def adasyn_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate ADASYN for tables too large for exact nearest neighbour search."""
    return adasyn_oversample(spark, data_dir, oversampling.APPROXIMATE_RECALL)


def train_test_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sampler: str = "smote",
) -> DataFrame:
    """Split and scale the wafers and oversample the training set, as every training run does.

    Writes `train`, `test`, `class_counts` and `scaling`.
    """
    data = prepare_wafers(spark, data_dir, sampler)
    saved_tables = ResultFolder.of(spark, output_dir, "train_test").write_all(
        {
            "train": data.oversampled.withColumn("split", F.lit("train")),
            "test": data.test.withColumns(
                {"split": F.lit("test"), "synthetic": F.lit(False)}
            ),
            "class_counts": data.class_counts(),
            "scaling": data.scaling.to_table(spark),
        }
    )
    combined = saved_tables["train"].unionByName(
        saved_tables["test"], allowMissingColumns=True
    )
    return combined.selectExpr(
        "synthetic", "row_id", "split", "label", *_LINEAGE_COLUMNS
    )
