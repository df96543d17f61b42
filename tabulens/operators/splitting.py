"""Train/test splits, cross-validation folds and label permutations, all with exact sizes.

Each operation ranks the rows of a group by a sort key, either the ID or its hash, and divides
them into ranges. Only the boundary keys are computed. Each row is then assigned to a split by
comparing its key with the boundaries, so the table itself is never shuffled. IDs must be unique.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.functions.draws import DEFAULT_SEED, random_sort_key
from tabulens.operators.quantiles import (
    with_constant_group_key,
    count_min_max_columns,
    find_values_at_ranks,
)
from tabulens.runtime import Lookup, collect_bounded, create_local_dataframe

MAX_CLASSES = 10_000
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Takes one `count_min_max_columns` row per class, in class order; returns each class's split sizes.
SplitSizesFn = Callable[[list[Row]], list[list[int]]]


def stratified_split(
    df: DataFrame,
    id_column: str,
    label: str = "label",
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random train/test `split` column that preserves class proportions.

    The test set size is `test_fraction` of the row count, rounded up. It is allocated across
    classes by the largest remainder method, with ties going to the lower label.
    """

    def allocate_split_sizes(class_stats: list[Row]) -> list[list[int]]:
        total = sum(stats.n for stats in class_stats)
        test_size = math.ceil(Fraction(str(test_fraction)) * total)
        allocations = [divmod(test_size * stats.n, total) for stats in class_stats]
        quotas = [quota for quota, _ in allocations]
        by_remainder = sorted(range(len(class_stats)), key=lambda i: -allocations[i][1])
        for i in by_remainder[: test_size - sum(quotas)]:
            quotas[i] += 1
        return [[quota, stats.n - quota] for quota, stats in zip(quotas, class_stats)]

    split_df = _assign_splits(
        df,
        label,
        random_sort_key("split", seed, id_column),
        allocate_split_sizes,
        "split",
    )
    return split_df.withColumn("split", F.expr("if(split = 0, 'test', 'train')"))


def stratified_folds(
    df: DataFrame,
    id_column: str,
    label: str = "label",
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random zero-based `fold`. Fold sizes differ by at most one, per class and overall."""
    sort_key = random_sort_key("folds", seed, id_column)
    return _assign_splits(
        df,
        label,
        sort_key,
        lambda class_stats: _allocate_fold_sizes(class_stats, num_folds),
        "fold",
    )


def ordered_folds(
    df: DataFrame, id_column: str, num_folds: int, label: str | None = None
) -> DataFrame:
    """Add a `fold` column assigned in integer ID order, stratified by `label` if given."""
    if label is None:
        keyed_df = with_constant_group_key(df, "_table")
        return ordered_folds(keyed_df, id_column, num_folds, "_table").drop("_table")
    return _assign_splits(
        df,
        label,
        F.col(id_column),
        lambda class_stats: _allocate_fold_sizes(class_stats, num_folds),
        "fold",
    )


def shuffled_labels(
    df: DataFrame, id_column: str, runs: Sequence[int], label: str = "label"
) -> list[Column]:
    """Return a uniformly random label permutation for each run, seeded by the run number.

    Boundaries for all runs are computed together. Each column then depends only on the row's ID.
    """
    labelled_df = df.dropna(subset=[label])
    class_counts = sorted(
        collect_bounded(labelled_df.groupBy(label).count(), MAX_CLASSES, "classes")
    )
    counts = [count for _, count in class_counts]
    label_values = literal_array(
        [value for value, _ in class_counts], dict(df.dtypes)[label]
    )

    exploded_df = labelled_df.select(
        id_column, F.explode(literal_array(runs, "int")).alias("run")
    )
    sort_key = random_sort_key("labels", F.col("run"), id_column)
    boundaries_by_run = dict(
        _find_split_boundaries(
            exploded_df, "run", sort_key, lambda run_stats: [counts] * len(run_stats)
        )
    )

    def build_permuted_label(run: int) -> Column:
        boundaries = literal_array(boundaries_by_run.get(run, []), "bigint")
        return F.get(
            label_values,
            _get_split_index(boundaries, random_sort_key("labels", run, id_column)),
        )

    return list(map(build_permuted_label, runs))


def permute_labels(
    df: DataFrame, id_column: str, runs: Sequence[int], label: str = "label"
) -> DataFrame:
    """Explode each labelled row into one row per `run`, with that run's `shuffled_label`."""
    permuted_labels = F.array(*shuffled_labels(df, id_column, runs, label))
    exploded_runs = F.explode(
        F.map_from_arrays(literal_array(runs, "int"), permuted_labels)
    )
    return df.dropna(subset=[label]).select(
        "*", exploded_runs.alias("run", "shuffled_label")
    )


def _allocate_fold_sizes(class_stats: list[Row], num_folds: int) -> list[list[int]]:
    """Allocate per-class fold sizes round-robin, starting with the class with the lowest key."""
    sizes, offset = {}, 0
    for stats in sorted(class_stats, key=lambda stats: stats.min_value):
        base_size, remainder = divmod(stats.n, num_folds)
        sizes[stats] = [
            base_size + ((fold - offset) % num_folds < remainder)
            for fold in range(num_folds)
        ]
        offset += stats.n
    return [sizes[stats] for stats in class_stats]


def _assign_splits(
    df: DataFrame,
    group_column: str,
    sort_key: Column,
    sizes_fn: SplitSizesFn,
    output_column: str,
) -> DataFrame:
    """Add each row's zero-based split index as `output_column`, ordering its group by `sort_key`."""
    schema = f"{group_column} {dict(df.dtypes)[group_column]}, _cuts array<bigint>"
    boundaries_df = create_local_dataframe(
        df.sparkSession,
        _find_split_boundaries(df, group_column, sort_key, sizes_fn),
        schema,
    )
    return df.join(F.broadcast(boundaries_df), group_column).select(
        *df.columns, _get_split_index("_cuts", sort_key).alias(output_column)
    )


def _get_split_index(boundaries: Column | str, sort_key: Column) -> Column:
    return F.size(F.filter(boundaries, lambda boundary: boundary <= sort_key))


def _find_split_boundaries(
    df: DataFrame, group_column: str, sort_key: Column, sizes_fn: SplitSizesFn
) -> list[tuple]:
    """Return (group, boundaries) pairs with the starting key of each split after the first."""
    keys_df = df.dropna(subset=[group_column]).select(
        group_column, sort_key.cast("bigint").alias("_key")
    )
    stats_df = keys_df.groupBy(group_column).agg(*count_min_max_columns("_key"))
    group_stats = sorted(collect_bounded(stats_df, MAX_CLASSES, "classes"))
    start_ranks = [list(accumulate(sizes[:-1])) for sizes in sizes_fn(group_stats)]

    group_field = f"{group_column} {dict(df.dtypes)[group_column]}"
    target_ranks_df = create_local_dataframe(
        df.sparkSession,
        [
            (*stats, sorted(set(ranks)))
            for stats, ranks in zip(group_stats, start_ranks)
        ],
        f"{group_field}, n bigint, min_value bigint, max_value bigint, ranks array<bigint>",
    )
    boundaries_df = find_values_at_ranks(
        keys_df,
        [group_column],
        "_key",
        Lookup(target_ranks_df, is_small=True),
        F.col("ranks"),
    )
    key_by_group_rank = {
        (row[group_column], row.at_rank): row.found
        for row in collect_bounded(boundaries_df, sum(map(len, start_ranks)), "cuts")
    }
    return [
        (
            stats[group_column],
            [
                key_by_group_rank[stats[group_column], rank]
                for rank in ranks
                if rank < stats.n
            ],
        )
        for stats, ranks in zip(group_stats, start_ranks)
    ]
