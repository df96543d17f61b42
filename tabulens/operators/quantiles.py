"""Exact order statistics and quantiles, computed without sorting large groups.

Each target rank is bounded by an interval of values, initially the group's full range. Each scan
builds a histogram of a large interval, and the bin containing the rank becomes the next interval.
Once an interval has few enough rows, its distinct values are counted and sorted instead. Only
counts are shuffled, so neither large groups nor heavily duplicated values cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulens.functions.scalars import finite, quoted
from tabulens.runtime import Lookup

SORTABLE_ROWS = 200_000
BINS_PER_SPAN = 1024

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}


def count_min_max_columns(value: str) -> list[Column]:
    """Return the `n`, `min_value` and `max_value` aggregates of a column's non-null values."""
    col = quoted(value)
    return [
        F.expr(f"count({col}) AS n"),
        F.expr(f"min({col}) AS min_value"),
        F.expr(f"max({col}) AS max_value"),
    ]


def moment_columns(value: str) -> list[Column]:
    """Return `count_min_max_columns` plus `mean` and sample `std`, both exact for constant data."""
    col = quoted(value)
    return [
        *count_min_max_columns(value),
        F.expr(f"if(min({col}) = max({col}), min({col}), avg({col})) AS mean"),
        F.expr(
            f"if(min({col}) = max({col}) AND count({col}) > 1, 0D, stddev_samp({col})) AS std"
        ),
    ]


def find_values_at_ranks(
    df: DataFrame, by: Sequence[str], value: str, group_stats: Lookup, ranks: Column
) -> DataFrame:
    """Find the values at the given ranks of each group's sorted, non-null values.

    `group_stats` contains `by` and the `count_min_max_columns` of each group. `ranks` is an array
    of zero-based ranks, evaluated against that table. The result has `by`, `at_rank` and `found`;
    out-of-range ranks produce no row.
    """
    values = df.select(*by, F.col(quoted(value)).alias("_value"))
    intervals = group_stats.select(
        *by,
        F.expr("min_value AS _low"),
        F.expr("max_value AS _high"),
        F.expr("0L AS _below"),
        F.expr("n AS _size"),
        ranks.alias("_ranks"),
    )
    # Halve the bounds so the interval width cannot overflow, even for the largest doubles.
    needs_binning = f"_size > {SORTABLE_ROWS} AND _low / 2 < _high / 2"
    while not intervals.table.where(needs_binning).isEmpty():
        intervals = Lookup.of(_refine_spans(values, by, intervals, needs_binning))
    resolved_df = _refine_spans(values, by, intervals, needs_binning)
    return resolved_df.select(
        *by, F.expr("explode(_ranks) AS at_rank"), F.expr("_low AS found")
    )


def _refine_spans(
    values: DataFrame, by: Sequence[str], intervals: Lookup, needs_binning: str
) -> DataFrame:
    """Split large intervals into bins and others into distinct values.

    Only sub-intervals that contain a target rank are returned.
    """
    interval_keys = [*by, "_below"]
    scaled_value = "(_value / 2 - _low / 2) / (_high / 2 - _low / 2)"
    bins_df = (
        intervals.attach(values, by)
        .where("_value >= _low AND _value <= _high")
        .groupBy(
            *interval_keys,
            F.expr(
                f"if({needs_binning}, floor({scaled_value} * {BINS_PER_SPAN}), _value) AS _part"
            ),
        )
        .agg(
            F.expr("count(*) AS _size"),
            F.expr("min(_value) AS _low"),
            F.expr("max(_value) AS _high"),
        )
        .withColumn(
            "_through",
            F.sum("_size").over(Window.partitionBy(*interval_keys).orderBy("_low")),
        )
    )
    start_rank = "_below + _through - _size"
    stop_rank = "_below + _through"
    return (
        intervals.select(*interval_keys, "_ranks")
        .attach(bins_df, interval_keys)
        .select(
            *by,
            "_low",
            "_high",
            F.expr(f"{start_rank} AS _below"),
            "_size",
            F.expr(
                f"filter(_ranks, r -> r >= {start_rank} AND r < {stop_rank}) AS _ranks"
            ),
        )
        .where("size(_ranks) > 0")
    )


def summarize(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = QUARTILES,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `moment_columns` and the named quantiles over each group's finite values.

    Quantiles are exact and interpolate linearly between sorted values. `extra` maps output names to
    additional aggregates. A group with no finite values has `n` = 0 and null statistics.
    """
    cleaned_df = df.dropna(subset=list(by)).withColumn(value, finite(value))
    extra_aggs = [aggregate.alias(name) for name, aggregate in (extra or {}).items()]
    moments = Lookup.of(
        cleaned_df.groupBy(*by).agg(*moment_columns(value), *extra_aggs)
    )

    positions = {name: f"((n - 1) * {float(q)!r}D)" for name, q in quantiles.items()}
    bounding_ranks = ", ".join(
        f"floor({pos}), ceil({pos})" for pos in positions.values()
    )
    rank_values_df = find_values_at_ranks(
        cleaned_df,
        by,
        value,
        moments,
        F.expr(f"array_distinct(array({bounding_ranks}))"),
    )
    rank_map_df = rank_values_df.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(at_rank, found))) AS _at")
    )
    quantile_cols = {
        name: F.expr(
            f"_at[floor({pos})] + (_at[ceil({pos})] - _at[floor({pos})]) * ({pos} - floor({pos}))"
        )
        for name, pos in positions.items()
    }
    return (
        moments.table.join(rank_map_df, list(by), "left")
        .withColumns(quantile_cols)
        .drop("_at")
    )


def with_constant_group_key(df: DataFrame, name: str) -> DataFrame:
    """Add a constant group key of 0, so a grouped operator runs over the entire table.

    The key uses `explode` because Spark would constant-fold a literal and lose the hash join.
    """
    return df.withColumn(name, F.expr("explode(array(0))"))
