"""Incrementally update each model's daily classification metrics as scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.operators.metrics import confusion_columns, with_classification_metrics
from tabulens.runtime import Lookup, materialize
from tabulens.sources.datasets import IS_VALID_SCORE
from tabulens.sources.tables import ResultFolder, load_table, table_path
from tabulens.streaming.arrivals import (
    FILES_PER_BATCH,
    run_available_now,
    read_parquet_stream,
    read_output,
    create_checkpointed_writer,
)

SCORES_SCHEMA = (
    "score_id bigint, model string, label int, prob double, scored_at timestamp"
)

_UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"


def track_daily_metrics(
    spark: SparkSession,
    score_dir: str,
    register_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return `daily_metrics`: confusion counts and metrics per model and UTC day.

    Models and thresholds come from the `candidates` table in `register_dir`. Scores are
    deduplicated by `score_id`, and late scores are assigned to their event-time day.
    """
    output = ResultFolder.of(spark, output_dir, "daily_metrics")
    thresholds = load_table(spark, register_dir, "candidates").select(
        "model", "threshold"
    )
    scores = read_parquet_stream(spark, score_dir, SCORES_SCHEMA, files_per_batch)
    confusion_counts = (
        Lookup.of(thresholds)
        .attach(scores.where(IS_VALID_SCORE).dropDuplicates(["score_id"]), ["model"])
        .withColumns(
            {"day": F.expr(_UTC_DAY_EXPR), "batch_time": F.current_timestamp()}
        )
        .groupBy("model", "day")
        .agg(*confusion_columns(), F.expr("max(batch_time) AS changed_at"))
    )
    metrics = with_classification_metrics(confusion_counts)

    def upsert_batch(totals: DataFrame, _batch_id: int) -> None:
        _replace_changed_days(totals, table_path(output.path, "daily_metrics"))

    writer = create_checkpointed_writer(metrics, output, "daily_metrics").outputMode(
        "complete"
    )
    run_available_now(spark, writer.foreachBatch(upsert_batch))
    output_metrics = metrics.drop("changed_at")
    return read_output(output, "daily_metrics", output_metrics).select(
        *output_metrics.columns
    )


def _replace_changed_days(totals: DataFrame, path: str) -> None:
    """Overwrite the most recently changed `day` partitions with their running totals.

    Partitions are rewritten in full without reading the target, so batch replays are idempotent.
    """
    totals = materialize(totals.withColumn("changed_at", F.unix_micros("changed_at")))
    max_changed_at = totals.agg(F.max("changed_at")).first()[0]
    changed_days = totals.where(F.col("changed_at") == F.lit(max_changed_at)).select(
        "day"
    )
    updates = (
        totals.join(changed_days, "day", "left_semi")
        .drop("changed_at")
        .repartition("day")
    )
    writer = updates.write.partitionBy("day").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
