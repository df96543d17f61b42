"""Data profiling jobs. The first column of each dataset is treated as its ID column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType

from tabulens.operators import profile
from tabulens.operators.quantiles import summarize
from tabulens.operators.selection import (
    NUMERIC,
    union_by_name,
    get_columns_by_role,
    filter_equals,
    get_rows_at_positions,
)
from tabulens.runtime import map_concurrently
from tabulens.sources.tables import load_table

DATASETS = ("cars", "passengers", "wafers")
PASSENGER_FILTERS = {"class": "First", "alone": "True", "age": "30.0", "sibsp": "2"}
CLASS_COLUMNS = {
    "First": "first_class",
    "Second": "second_class",
    "Third": "third_class",
}
LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _load_without_id(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    df = load_table(spark, data_dir, dataset)
    return df.drop(df.columns[0])


def _with_dataset_name(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), "*")


def dataset_summary_report(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Report the type, role, latest description and numeric statistics of each dataset column."""

    def profile_dataset(dataset: str) -> DataFrame:
        df = _load_without_id(spark, data_dir, dataset)
        stats = profile.describe(df, get_columns_by_role(df, NUMERIC))
        return _with_dataset_name(
            profile.table_profile(df).join(stats, "column_name", "left"), dataset
        )

    join_keys = ["dataset", "column_name"]
    grouped_notes = load_table(spark, data_dir, "column_notes").groupBy(*join_keys)
    latest_notes = grouped_notes.agg(
        F.max_by("description", "note_id").alias("description")
    )
    report = union_by_name(map_concurrently(spark, profile_dataset, datasets)).join(
        latest_notes, join_keys, "left"
    )
    leading_columns = [*join_keys, "data_type", "role", "description"]
    return report.select(
        *leading_columns,
        *(name for name in report.columns if name not in leading_columns)
    )


def filter_by_value(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "passengers",
    filters: Mapping[str, str] = PASSENGER_FILTERS,
) -> DataFrame:
    """Union the rows matching each equality filter, given as a column name and a string value."""
    df = load_table(spark, data_dir, dataset)
    return union_by_name(
        filter_equals(df, column, value).select(
            F.lit(column).alias("filter_column"), "*"
        )
        for column, value in filters.items()
    )


def row_at_position(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Return the rows at `positions` when ordered by ID (default: first, middle and last)."""
    df = load_table(spark, data_dir, dataset)
    id_column = df.columns[0]
    return get_rows_at_positions(
        df, id_column, lambda n: positions or (0, (n - 1) // 2, n - 1)
    )


def value_counts(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] = ("cars", "passengers")
) -> DataFrame:
    """Return value counts for each string, boolean and integer column, ranked by frequency."""

    def count_values(dataset: str) -> DataFrame:
        df = _load_without_id(spark, data_dir, dataset)
        discrete_types = (StringType, BooleanType, IntegralType)
        columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, discrete_types)
        ]
        return _with_dataset_name(profile.value_counts(df, columns), dataset)

    return profile.rank_by_frequency(
        union_by_name(map(count_values, datasets)), ["dataset", "column_name"]
    )


def column_cardinality(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Count the distinct values in each column and flag constant and binary columns."""
    tables = {
        dataset: _load_without_id(spark, data_dir, dataset) for dataset in datasets
    }
    return union_by_name(
        _with_dataset_name(profile.cardinality(df, df.columns), dataset)
        for dataset, df in tables.items()
    )


def grouped_stats_transposed(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "passengers",
    by: str = "class",
    value: str = "age",
    groups: Mapping[str, str] = CLASS_COLUMNS,
) -> DataFrame:
    """Pivot rounded summary statistics to one column per group (default: age by ticket class)."""
    df = load_table(spark, data_dir, dataset).where(F.col(by).isin(*groups))
    return profile.pivot_group_stats(summarize(df, [by], value), by, groups)


def describe_approx(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "lineitem",
    columns: Sequence[str] = LINE_ITEM_MEASURES,
) -> DataFrame:
    """Summarize numeric columns in a single scan, with a percentile rank error of at most 0.1%."""
    return profile.describe_approx(load_table(spark, data_dir, dataset), columns)
