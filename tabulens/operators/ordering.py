"""Row numbers and running totals that scale to groups of any size.

A plain window function would sort an entire group in one task. These operators range-partition
the rows, process each partition independently, and add offsets for the preceding partitions from
a small lookup table.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.runtime import Lookup, collect_bounded, materialize

Order = Sequence[Column | str]


def number_presorted_rows(
    df: DataFrame, run_keys: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers within each group to presorted rows, without shuffling them.

    Rows with the same `run_keys` values must be contiguous within a single partition, and sorting
    by `run_keys` must put those runs in order.
    """
    keys = [*by, *run_keys]
    indexed_df = materialize(
        df.withColumn("_sequence", F.monotonically_increasing_id())
    )
    run_stats_df = indexed_df.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"), F.expr("min(_sequence) AS _first")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*run_keys))
    offsets_df = run_stats_df.select(
        *keys, (cumulative_count - F.expr("_rows + _first")).alias("_shift")
    )
    joined_df = Lookup.of(offsets_df).attach(indexed_df, keys)
    return joined_df.withColumn(name, F.expr("_sequence + _shift")).drop(
        "_sequence", "_shift"
    )


def row_positions(
    df: DataFrame, order: Order, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers within each group, sorted by `order`, which must have no ties."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    with_partition_id_df = sorted_df.withColumn("_range", F.spark_partition_id())
    return number_presorted_rows(with_partition_id_df, ["_range"], name, by).drop(
        "_range"
    )


def get_row_positions_for_ids(
    df: DataFrame, id_column: str, ids: Sequence[int], name: str
) -> DataFrame:
    """Compute `row_positions` for a few ids, counting the rows preceding each in a single scan."""
    target_ids = sorted(set(ids))
    bucket = F.size(
        F.filter(literal_array(target_ids, "bigint"), lambda x: x <= F.col(id_column))
    )
    bucket_counts = dict(
        collect_bounded(
            df.groupBy(bucket).count(), len(target_ids) + 1, "stretches of ids"
        )
    )
    positions = literal_array(
        accumulate(bucket_counts.get(i, 0) for i in range(len(target_ids))), "bigint"
    )
    return df.where(F.col(id_column).isin(*target_ids)).withColumn(
        name, F.get(positions, bucket - 1)
    )


def with_running_totals(
    df: DataFrame, order: Order, exprs: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each named expression's running total as NAME and its group total as NAME_total.

    Rows that tie in `order` get the same running total.
    """
    keys = [*by, "_range"]
    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    partition_sums_df = materialized_df.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = partition_sums_df.select(
        *keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in exprs
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in exprs),
    )

    partition_window = Window.partitionBy(*keys).orderBy(*order)
    running_totals = {
        name: F.col(f"_before_{name}")
        + F.zeroifnull(F.sum(expr).over(partition_window))
        for name, expr in exprs.items()
    }
    joined_df = Lookup.of(offsets_df).attach(materialized_df, keys)
    return joined_df.withColumns(running_totals).drop(
        "_range", *(f"_before_{name}" for name in exprs)
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows by `order` with a one-based `rank`. Each task emits at most `k`."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
