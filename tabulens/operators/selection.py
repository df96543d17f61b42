"""Select columns by role and filter rows by value or position."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tabulens.functions.arrays import literal_array
from tabulens.functions.scalars import as_text, finite, finite_sql, quoted
from tabulens.operators.quantiles import (
    with_constant_group_key,
    count_min_max_columns,
    find_values_at_ranks,
)
from tabulens.runtime import Lookup, collect_bounded, create_local_dataframe

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"


def get_column_role(data_type: DataType) -> str:
    """Classify a type as numeric, categorical (strings) or other (e.g. booleans, timestamps)."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else OTHER


def get_columns_by_role(
    df: DataFrame, role: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns with the given role, in schema order."""
    return [
        field.name
        for field in df.schema
        if get_column_role(field.dataType) == role and field.name not in exclude
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing all required columns that are missing, if any."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")


def select_features(
    df: DataFrame,
    target: str,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select the target and the features in `keep` (all by default), excluding any in `drop`."""
    candidates = df.columns if keep is None else keep
    columns = [
        target,
        *(name for name in candidates if name != target and name not in drop),
    ]
    require_columns(df, columns)
    return df.select(*map(quoted, columns))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or a non-finite numeric value in any of the given columns."""
    numeric_columns = get_columns_by_role(df, NUMERIC)
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"{finite_sql(name)} IS NOT NULL" for name in columns if name in numeric_columns
    ]
    return df.where(" AND ".join(predicates)) if predicates else df


def filter_equals(df: DataFrame, column: str, text: str) -> DataFrame:
    """Filter to rows where the string representation of `column` equals `text`.

    Booleans are formatted as True/False and whole doubles end in '.0'; missing values never match.
    The text is also cast to the column's type and compared directly to enable predicate pushdown.
    """
    data_type = df.schema[column].dataType
    typed_predicate = F.col(quoted(column)) == F.lit(text).try_cast(data_type)
    return df.where(typed_predicate & (as_text(column, data_type) == text))


def filter_by_ids(
    df: DataFrame, id_column: str, ids: Sequence[int] | None
) -> DataFrame:
    """Filter rows by ID with predicate pushdown, or return all rows if `ids` is None."""
    return df if ids is None else df.where(F.col(id_column).isin(*ids))


def get_rows_at_positions(
    df: DataFrame, id_column: str, positions_fn: Callable[[int], Iterable[int]]
) -> DataFrame:
    """Fetch rows by their position (`row_index`) when ordered by a unique numeric ID.

    `positions_fn` receives the row count. Positions are resolved to IDs using only the ID column,
    then the full rows are read with a filter that is pushed down to the file scan.
    """
    ids_df = with_constant_group_key(df.select(id_column), "_table")
    id_stats = Lookup.of(
        ids_df.groupBy("_table").agg(*count_min_max_columns(id_column))
    )
    stats_row = id_stats.table.first()
    positions = sorted(set(positions_fn(stats_row.n if stats_row else 0)))
    ranked_ids_df = find_values_at_ranks(
        ids_df, ["_table"], id_column, id_stats, literal_array(positions, "bigint")
    )
    id_rows = collect_bounded(
        ranked_ids_df.select("at_rank", "found"), len(positions), "positions"
    )

    id_type = df.schema[id_column].dataType.simpleString()
    index_df = create_local_dataframe(
        df.sparkSession, id_rows, f"row_index bigint, {id_column} {id_type}"
    )
    matched_df = df.where(F.col(id_column).isin([row.found for row in id_rows]))
    return matched_df.join(F.broadcast(index_df), id_column).select(
        "row_index", *map(quoted, df.columns)
    )


def melt_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into rows of `keep`, `column_name` and `value` (null unless finite)."""
    melted_df = df.unpivot(
        list(keep), list(map(quoted, columns)), "column_name", "value"
    )
    return melted_df.withColumn("value", finite("value"))


def melt_array(df: DataFrame, array_expr: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode an array expression into rows of `keep`, `feature_no` and `value`."""
    # A non-outer explode would make Spark evaluate the array twice, once just to check if it is empty.
    exploded_df = df.select(
        *keep, F.expr(f"posexplode_outer({array_expr}) AS (feature_no, value)")
    )
    return exploded_df.where("feature_no IS NOT NULL")


def unpack_array(df: DataFrame, array_column: str, names: Sequence[str]) -> DataFrame:
    """Expand an array column into named columns for operators that expect wide format."""
    element_exprs = (
        f"{array_column}[{i}] AS {quoted(name)}" for i, name in enumerate(names)
    )
    return df.selectExpr("*", *element_exprs).drop(array_column)


def union_by_name(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)
