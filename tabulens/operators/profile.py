"""Data profiling: schema, summary statistics, cardinality, missing values and class balance."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabulens.functions.arrays import finite_array, literal_array, get_name_at
from tabulens.functions.scalars import as_text, finite, quoted
from tabulens.operators.ordering import row_positions, top_k
from tabulens.operators.quantiles import PERCENTILES, moment_columns, summarize
from tabulens.operators.selection import (
    union_by_name,
    drop_missing,
    melt_array,
    get_column_role,
)
from tabulens.runtime import create_local_dataframe, materialize
from tabulens.session import temporary_settings

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

# Maps `summarize` output columns to their headings in a group report.
REPORT_HEADINGS = {
    "n": "Count",
    "mean": "Mean",
    "std": "STD",
    "q1": "Q1",
    "median": "Q2",
    "q3": "Q3",
}


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: `column_name`, `data_type`, `role` and the table's `n_rows`."""
    columns = [
        {
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "role": get_column_role(field.dataType),
        }
        for field in df.schema
    ]
    metadata = literal_array(
        columns, "struct<column_name:string,data_type:string,role:string>"
    )
    return df.agg(F.expr("count(*) AS n_rows")).select(F.inline(metadata), "n_rows")


def describe(
    df: DataFrame, names: Sequence[str], percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Compute count, mean, sample std, min, max and exact percentiles for each column.

    Only finite values are included.
    """
    packed_df = df.select(finite_array(names).alias("packed"))
    stats_df = describe_features(packed_df, "packed", names, percentiles)
    return stats_df.withColumnRenamed("feature", "column_name")


def describe_features(
    df: DataFrame,
    array_col: str,
    names: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute the `describe` statistics for each `feature` in an array column."""
    stats_df = summarize(
        melt_array(df, array_col), ["feature_no"], "value", percentiles
    )
    reindexed_df = reindex_by_feature(stats_df, names).fillna({"n": 0})
    return reindexed_df.select(
        "feature", "n", "mean", "std", "min_value", *percentiles, "max_value"
    )


def describe_approx(
    df: DataFrame,
    names: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `describe` in a single scan, with percentile ranks accurate to `rank_error`."""
    finite_cols = {f"_column_{i}": finite(name) for i, name in enumerate(names)}
    fractions = literal_array(percentiles.values(), "double")
    accuracy = round(2 / rank_error)
    stats_structs = (
        F.struct(
            *moment_columns(col),
            F.percentile_approx(col, fractions, accuracy).alias("at"),
        )
        for col in finite_cols
    )
    stats_df = melt_array(
        df.withColumns(finite_cols).agg(F.array(*stats_structs).alias("all")), "all"
    )
    named_df = stats_df.select(
        get_name_at(names, "feature_no").alias("column_name"), "value.*"
    )
    return named_df.selectExpr(
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        *(f"at[{i}] AS {quoted(name)}" for i, name in enumerate(percentiles)),
        "max_value",
    )


def _reindex_by_column(df: DataFrame, names: Sequence[str]) -> DataFrame:
    columns_df = create_local_dataframe(
        df.sparkSession, zip(names), "column_name string"
    )
    return columns_df.join(df, "column_name", "left")


def reindex_by_feature(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the `feature` name for each `feature_no`, with null rows for features not in `df`."""
    features_df = create_local_dataframe(
        df.sparkSession, enumerate(names), "feature_no int, feature string"
    )
    return features_df.join(df, "feature_no", "left")


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return a column's distinct non-missing values as strings in `value`."""
    distinct_df = drop_missing(df.select(quoted(name)), [name]).distinct()
    return distinct_df.select(as_text(name, df.schema[name].dataType).alias("value"))


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the row count `n` per `column_name` and non-missing `value`, formatted as a string."""
    strings_df = df.select(
        *(as_text(name, df.schema[name].dataType).alias(name) for name in names)
    )
    unpivoted_df = strings_df.unpivot([], None, "column_name", "value").dropna(
        subset=["value"]
    )
    return unpivoted_df.groupBy("column_name", "value").agg(F.expr("count(*) AS n"))


def rank_by_frequency(
    counts_df: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Add a one-based `rank` to `value_counts`, by descending count and then code point order."""
    ranked_df = row_positions(counts_df, [F.desc("n"), "value"], "rank", by)
    return ranked_df.withColumn("rank", F.expr("rank + 1"))


def cardinality(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count distinct non-missing values per column, and flag constant and binary columns."""
    names_by_type: dict[DataType, list[str]] = defaultdict(list)
    for name in names:
        names_by_type[df.schema[name].dataType].append(quoted(name))
    distinct_df = union_by_name(
        drop_missing(df.unpivot([], same_type_cols, "column_name", "value"), ["value"])
        .distinct()
        .select("column_name")
        for same_type_cols in names_by_type.values()
    )
    return _reindex_by_column(
        distinct_df.groupBy("column_name").count(), names
    ).selectExpr(
        "column_name",
        "coalesce(count, 0) AS n_distinct",
        "coalesce(count, 0) <= 1 AS is_constant",
        "count <=> 2 AS is_binary",
    )


def feature_cardinality_approx(
    df: DataFrame, array_col: str, names: Sequence[str]
) -> DataFrame:
    """Estimate `n_distinct` per array element in one scan; `is_constant` is exact."""
    hash_expr = "CASE WHEN value IS NOT NULL THEN xxhash64(value + 0D) END"
    aggregated_df = (
        melt_array(df, array_col)
        .groupBy("feature_no")
        .agg(
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_PRECISION})) AS n"
            ),
            F.expr("min(value) = max(value) AS is_constant"),
        )
    )
    # Fit one sketch per feature under the threshold to avoid a fallback to sort-based aggregation.
    agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(len(names) + 1)
    }
    with temporary_settings(df.sparkSession, agg_conf):
        estimates_df = materialize(aggregated_df)
    return reindex_by_feature(estimates_df, names).selectExpr(
        "feature",
        "coalesce(n, 0) AS n_distinct",
        "coalesce(is_constant, true) AS is_constant",
    )


def missing_profile(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Rank an array's elements by `missing_count`; `missing_pct` is a fraction from 0 to 1."""
    counts_df = (
        melt_array(df, array_col)
        .groupBy("feature_no")
        .agg(F.expr("count(*) - count(value) AS gaps"), F.expr("count(*) AS n"))
    )
    profile_df = reindex_by_feature(counts_df, names).selectExpr(
        "feature_no",
        "feature",
        "coalesce(gaps, 0) AS missing_count",
        "gaps / n AS missing_pct",
    )
    return top_k(profile_df, [F.desc("missing_count"), "feature_no"], len(names)).drop(
        "feature_no"
    )


def missing_histogram(profile_df: DataFrame, bins: int = 30) -> DataFrame:
    """Bin the missing percentages of a `missing_profile`, for features with missing values.

    Bins are assigned from integer counts, so a percentage on an edge always falls in the upper bin.
    If all percentages are equal, the range extends 0.5 percentage points to either side.
    """
    missing_stats_df = profile_df.where("missing_count > 0").agg(
        F.expr("collect_list(missing_count) AS counts"),
        F.expr("min(missing_count) AS fewest"),
        F.expr("max(missing_count) - min(missing_count) AS reach"),
        F.expr("100 * min(missing_pct) AS lowest"),
        F.expr("100 * max(missing_pct) AS highest"),
    )
    binned_df = missing_stats_df.where("size(counts) > 0").selectExpr(
        "if(reach = 0, lowest - 0.5D, lowest) AS start",
        f"if(reach = 0, 1D, highest - lowest) / {bins} AS width",
        f"transform(counts, c -> if(reach = 0, {bins // 2},"
        f" least({bins - 1}, (c - fewest) * {bins} div reach))) AS places",
    )
    return binned_df.withColumn(
        "bin", F.expr(f"explode(sequence(0, {bins - 1}))")
    ).selectExpr(
        "bin",
        "start + bin * width AS low_pct",
        "start + (bin + 1) * width AS high_pct",
        "size(filter(places, place -> place = bin)) AS n_features",
        "size(places) AS n_with_missing",
    )


def class_balance(
    df: DataFrame, by: Sequence[str] = (), with_total: bool = False
) -> DataFrame:
    """Count `label` 0 as `n_pass` and 1 as `n_fail`, and compute their `imbalance_ratio`.

    `with_total` adds a grand total row with null keys, which also counts input rows with null keys.
    """
    counts_df = df.groupBy(*by).agg(
        F.expr("count_if(label = 0) AS n_pass"), F.expr("count_if(label = 1) AS n_fail")
    )
    if with_total:
        counts_df = materialize(counts_df)
        total_df = counts_df.selectExpr(
            *(f"coalesce(sum({col}), 0) AS {col}" for col in ("n_pass", "n_fail"))
        )
        balance_df = counts_df.dropna().unionByName(total_df, allowMissingColumns=True)
    else:
        balance_df = counts_df.dropna()
    return balance_df.withColumn("imbalance_ratio", F.try_divide("n_pass", "n_fail"))


def pivot_group_stats(
    stats_df: DataFrame, group_col: str, columns: Mapping[str, str], decimals: int = 3
) -> DataFrame:
    """Pivot the output of `summarize` into a report with one row per `statistic`.

    `columns` maps each reported group to its output column. Values are rounded half to even.
    """
    groups_df = create_local_dataframe(
        stats_df.sparkSession, columns.items(), f"{group_col} string, _column string"
    )
    group_stats_df = (
        groups_df.join(stats_df, group_col, "left")
        .fillna({"n": 0})
        .withColumnsRenamed(REPORT_HEADINGS)
    )
    unpivoted_df = group_stats_df.unpivot(
        "_column", list(REPORT_HEADINGS.values()), "statistic", "figure"
    )
    pivot_exprs = (
        F.max(F.when(F.col("_column") == name, F.bround("figure", decimals))).alias(
            name
        )
        for name in columns.values()
    )
    return unpivoted_df.groupBy("statistic").agg(*pivot_exprs)
