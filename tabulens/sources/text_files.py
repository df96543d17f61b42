"""Readers for plain text files whose rows are identified only by line position."""

from pyspark.sql import DataFrame, SparkSession

from tabulens.functions.fields import parse_numbers
from tabulens.operators.ordering import number_presorted_rows
from tabulens.runtime import run_concurrently


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with a zero-based `row_index` that is independent of input splits.

    Files in a folder are concatenated in file name order.
    """
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
    )
    return number_presorted_rows(lines, ["file", "offset"], "row_index").select(
        "row_index", "line"
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, whitespace-delimited numeric file as `row_index` and `readings`."""
    return read_lines(spark, path).select(
        "row_index", parse_numbers("line").alias("readings")
    )


def join_by_row_index(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two DataFrames on `row_index`, raising ValueError if their row counts differ."""
    n_left, n_right = run_concurrently(left.sparkSession, left.count, right.count)
    if n_left != n_right:
        raise ValueError(
            f"Cannot pair a file of {n_left} lines with one of {n_right} lines."
        )
    return left.join(right, "row_index")
