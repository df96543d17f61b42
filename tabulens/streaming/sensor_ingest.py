"""Ingest sensor lines and their labels with a stream-stream join.

Either side may arrive first, and both may contain duplicates. The streams are deduplicated and
then joined, entirely in the JVM and with state stored on disk.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.sources import sensor_exports
from tabulens.sources.tables import ResultFolder, load_table
from tabulens.streaming.arrivals import (
    FILES_PER_BATCH,
    create_append_writer,
    run_available_now,
    read_parquet_stream,
    read_output,
)

SENSOR_LINES_SCHEMA = "line_no bigint, station string, line string"
LABEL_LINES_SCHEMA = "line_no bigint, line string"


def ingest_arriving_lines(
    spark: SparkSession,
    sensor_dir: str,
    label_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_delay: str | None = None,
) -> DataFrame:
    """Write each unit once both of its lines have arrived, and return all parsed units so far.

    Units go to the `outcome=paired` partition of the `lines` table. Invalid lines are deduplicated
    and written to `outcome=quarantined` with a rejection reason.

    By default there is no watermark, so every valid line stays in state. If all records for a unit
    arrive within a known interval, set `max_delay` (e.g. "30 days") to evict older state.
    """

    def read_export_stream(
        folder: str, schema: str, rejection_reason: Column
    ) -> DataFrame:
        lines = read_parquet_stream(spark, folder, schema, files_per_batch)
        timestamped = lines.withColumn(
            "arrived", F.col("_metadata.file_modification_time")
        )
        validated = timestamped.withColumn("reason", rejection_reason)
        return validated.withWatermark("arrived", max_delay) if max_delay else validated

    def deduplicate(lines: DataFrame, *keys: str) -> DataFrame:
        drop_duplicates = (
            lines.dropDuplicatesWithinWatermark if max_delay else lines.dropDuplicates
        )
        return drop_duplicates(list(keys))

    exports = [
        read_export_stream(
            sensor_dir, SENSOR_LINES_SCHEMA, sensor_exports.sensor_rejection_reason()
        ),
        read_export_stream(
            label_dir, LABEL_LINES_SCHEMA, sensor_exports.label_rejection_reason()
        ),
    ]
    sensor_lines, label_lines = (
        deduplicate(df.where("reason IS NULL"), "line_no") for df in exports
    )
    labels = label_lines.select(
        F.col("line_no").alias("unit"),
        F.col("arrived").alias("labelled"),
        sensor_exports.parse_label("line").alias("label"),
    )
    join_condition = F.expr("line_no = unit")
    if max_delay:
        delay = f"INTERVAL {max_delay}"
        join_condition &= F.expr(
            f"labelled >= arrived - {delay} AND labelled <= arrived + {delay}"
        )
    paired = sensor_exports.with_readings(sensor_lines.join(labels, join_condition))

    all_lines = exports[0].unionByName(exports[1], allowMissingColumns=True)
    quarantined = deduplicate(
        all_lines.where("reason IS NOT NULL"), "line_no", "reason"
    )
    outcomes = paired.selectExpr(
        *sensor_exports.UNIT_COLUMNS, "'paired' AS outcome"
    ).unionByName(
        quarantined.selectExpr(
            "line_no", "station", "reason", "line", "'quarantined' AS outcome"
        ),
        allowMissingColumns=True,
    )

    output = ResultFolder.of(spark, output_dir, "lines")
    run_available_now(
        spark, create_append_writer(outcomes, output, "lines").partitionBy("outcome")
    )
    units = read_output(output, "lines", outcomes).where("outcome = 'paired'")
    return units.select(*sensor_exports.UNIT_COLUMNS)


def read_quarantined_lines(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """Read the invalid lines that `ingest_arriving_lines` quarantined in `ingest_dir`."""
    quarantined = load_table(spark, ingest_dir, "lines").where("reason IS NOT NULL")
    return quarantined.select("line_no", "reason", "line")
