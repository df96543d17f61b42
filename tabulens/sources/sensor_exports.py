"""Parse raw production-line exports, with one sensor line and one label line per unit.

Both exports are keyed by `line_no` and may contain duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import null_count
from tabulens.functions.fields import has_more_fields_than, parse_numbers, split_fields
from tabulens.functions.scalars import recode
from tabulens.sources.text_files import join_by_row_index, read_lines, read_matrix

SENSOR_COUNT = 590
SENSOR_NAMES = tuple(f"Sensor_{number}" for number in range(SENSOR_COUNT))

# Map the verdict (first field of a label line) to a binary label, and the label to a status.
VERDICT_TO_LABEL = {"-1": 0, "1": 1}
LABEL_TO_STATUS = {0: "Pass", 1: "Fail"}

UNIT_COLUMNS = ("line_no", "station", "label", "status", "readings", "missing_count")


def parse_label(line: Column | str) -> Column:
    """Parse the binary label from a label line, returning null if the line is invalid."""
    return recode(F.get(split_fields(line), 0), VERDICT_TO_LABEL)


def label_to_status(label: Column | str) -> Column:
    return recode(label, LABEL_TO_STATUS)


def sensor_rejection_reason(width: int = SENSOR_COUNT) -> Column:
    """Return the rejection reason for a sensor `line`, or null if it is valid."""
    reason = F.when(has_more_fields_than("line", width), "too_many_fields")
    return reason.when(~has_more_fields_than("line", 0), "empty_sensor_line")


def label_rejection_reason() -> Column:
    """Return the rejection reason for a label `line`, or null if it is valid."""
    return F.when(parse_label("line").isNull(), "unknown_verdict")


def get_valid_sensor_lines(
    sensor_lines: DataFrame, width: int = SENSOR_COUNT
) -> DataFrame:
    """Return valid sensor lines, deduplicated by `line_no`."""
    return sensor_lines.where(sensor_rejection_reason(width).isNull()).dropDuplicates(
        ["line_no"]
    )


def get_valid_labels(label_lines: DataFrame) -> DataFrame:
    """Return `line_no` and `label` for valid label lines, deduplicated by `line_no`."""
    labels = label_lines.select("line_no", parse_label("line").alias("label"))
    return labels.dropna().dropDuplicates(["line_no"])


def readings(width: int = SENSOR_COUNT) -> Column:
    """Parse a valid sensor `line` into a numeric array, right-padded with nulls to `width`."""
    padding = F.array_repeat(F.lit(None).cast("double"), width)
    return F.slice(F.concat(parse_numbers("line"), padding), 1, width)


def with_readings(df: DataFrame, width: int = SENSOR_COUNT) -> DataFrame:
    """Add `status`, `readings` and `missing_count` from `label` and a valid sensor `line`."""
    parsed = df.withColumns(
        {"status": label_to_status("label"), "readings": readings(width)}
    )
    return parsed.withColumn("missing_count", null_count("readings"))


def join_exports(
    sensor_lines: DataFrame, label_lines: DataFrame, width: int = SENSOR_COUNT
) -> DataFrame:
    """Return one parsed row per unit with a valid line in both exports, null-padding short lines.

    Sensor lines are parsed after the join, so only their compact raw text is shuffled, and only
    when it is needed.
    """
    joined = get_valid_sensor_lines(sensor_lines, width).join(
        get_valid_labels(label_lines), "line_no"
    )
    return with_readings(joined, width).select(*UNIT_COLUMNS)


def build_quarantine_table(
    sensor_lines: DataFrame, label_lines: DataFrame, width: int = SENSOR_COUNT
) -> DataFrame:
    """Return each invalid or unmatched `line_no` with its `reason` and any invalid raw lines."""

    def validate_lines(
        lines: DataFrame, rejection_reason: Column, source: str
    ) -> DataFrame:
        invalid_line = F.when(rejection_reason.isNotNull(), F.col("line"))
        result = F.struct(
            rejection_reason.alias("fault"), invalid_line.alias("line")
        ).alias(source)
        return lines.select("line_no", result).dropDuplicates(["line_no"])

    joined = validate_lines(
        sensor_lines, sensor_rejection_reason(width), "sensor"
    ).join(
        validate_lines(label_lines, label_rejection_reason(), "label"),
        "line_no",
        "full",
    )
    reason_expr = (
        "coalesce(sensor.fault, label.fault, CASE WHEN sensor IS NULL THEN 'no_sensor_line'"
        " WHEN label IS NULL THEN 'no_label_line' END) AS reason"
    )
    line_exprs = ["sensor.line AS sensor_line", "label.line AS label_line"]
    return joined.selectExpr("line_no", reason_expr, *line_exprs).where(
        "reason IS NOT NULL"
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a label file with no key column as `row_index` and `label`."""
    return read_lines(spark, path).select(
        "row_index", parse_label("line").alias("label")
    )


def read_sensor_files(
    spark: SparkSession, sensor_path: str, label_path: str
) -> DataFrame:
    """Join sensor and label files by line position into `row_index`, `label` and `readings`."""
    return join_by_row_index(
        read_labels(spark, label_path), read_matrix(spark, sensor_path)
    )
