"""Streaming jobs that clean, score and explain wafers. Nothing is fitted on the stream."""

from pyspark.sql import DataFrame, SparkSession

from tabulens.functions.arrays import finite_array, null_count
from tabulens.models.scoring import predict_label, prediction
from tabulens.models.shapley import attributions
from tabulens.operators.attributions import top_positive_feature
from tabulens.operators.encoding import Encoding
from tabulens.operators.scaling import Scaling
from tabulens.sources.datasets import WAFER_SENSORS
from tabulens.sources.model_store import load_model
from tabulens.sources.tables import ResultFolder, load_table
from tabulens.streaming.arrivals import (
    FILES_PER_BATCH,
    create_append_writer,
    run_available_now,
    read_parquet_stream,
    read_output,
)

WAFERS_SCHEMA = ", ".join(
    ["wafer_id bigint", *(f"{name} double" for name in WAFER_SENSORS)]
)


def clean_arriving_wafers(
    spark: SparkSession,
    wafer_dir: str,
    cleaning_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply the `scaling` saved in `cleaning_dir` to new wafers and return the `cleaned` table.

    `z` holds the imputed and standardized readings of the selected sensors, and `n_filled` counts
    the imputed values.
    """
    output = ResultFolder.of(spark, output_dir, "cleaned")
    scaling = Scaling.from_table(load_table(spark, cleaning_dir, "scaling"))
    wafers = read_parquet_stream(spark, wafer_dir, WAFERS_SCHEMA, files_per_batch)
    cleaned = wafers.withColumn("readings", finite_array(WAFER_SENSORS)).select(
        "wafer_id",
        scaling.standardized("readings").alias("z"),
        null_count(scaling.chosen("readings")).alias("n_filled"),
    )
    run_available_now(spark, create_append_writer(cleaned, output, "cleaned"))
    return read_output(output, "cleaned", cleaned)


def explain_arriving_wafers(
    spark: SparkSession,
    wafer_dir: str,
    model_dir: str,
    output_dir: str,
    model_name: str = "wafer_boost",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score and explain new wafers with a stored model and return the `explained` table.

    `top_feature` is the sensor with the largest positive attribution towards failure.
    """
    output = ResultFolder.of(spark, output_dir, "explained")
    model = load_model(spark, model_dir, model_name)
    wafers = read_parquet_stream(spark, wafer_dir, WAFERS_SCHEMA, files_per_batch)
    explained = (
        wafers.withColumn(
            "features", Encoding.from_names(wafers, model.features).array()
        )
        .withColumns({"prob": prediction(model), "attributions": attributions(model)})
        .select(
            "wafer_id",
            "prob",
            predict_label(model).alias("predicted"),
            "attributions",
            top_positive_feature(model.features).alias("top_feature"),
        )
    )
    run_available_now(spark, create_append_writer(explained, output, "explained"))
    return read_output(output, "explained", explained)
