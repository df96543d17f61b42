"""Partition points into small overlapping cells so that nearby points are likely to share one.

A cell is split using k-means, and each of its points is assigned to the nearest few centres.
Oversized cells are split recursively, so cell size does not grow with the table. Centres are
fitted on `SAMPLE_ROWS_PER_CENTRE` sampled rows each; fitting and assignment run on the executors.

Input rows must have a `row_id` and a `features` array with no missing values.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import to_list_array, to_matrix
from tabulens.functions.distances import apply_in_chunks, approximate_distances
from tabulens.functions.draws import DEFAULT_SEED, uniform, uniform_index
from tabulens.operators.selection import union_by_name
from tabulens.runtime import Lookup, materialize, compute_num_tasks

SAMPLE_ROWS_PER_CENTRE = 32
MAX_CENTRES = 2_048

_FAN_OUT = 1_024
_KMEANS_ITERATIONS = 6
_ROWS_PER_TASK = 16_384
# Cell sizes are skewed, so target an average size of this fraction of the limit.
_TARGET_FILL_RATIO = 1 / 3
# A cell holding more than this fraction of its parent is a dense cluster that k-means cannot split.
_STALLED_SPLIT_RATIO = 0.8


def feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert `features` to a matrix. Requires at least one row and equal-length arrays."""
    return to_matrix(rows["features"], len(rows["features"][0]))


@dataclass(frozen=True)
class Centres:
    """The `count` k-means centres of a single split, broadcast to the executors."""

    shared: Broadcast
    count: int

    @classmethod
    def fit(cls, points: DataFrame, size: int, cell_rows: int) -> "Centres":
        """Fit centres for cells well below `cell_rows`. Cells grow only at the `MAX_CENTRES` cap."""
        count = min(math.ceil(size / (_TARGET_FILL_RATIO * cell_rows)), MAX_CENTRES)
        randomized = points.select(
            "features", uniform("centres", DEFAULT_SEED, "row_id").alias("draw")
        )
        sample = randomized.where(F.col("draw") * size < SAMPLE_ROWS_PER_CENTRE * count)

        def fit_centres(group: pa.Table) -> pa.Table:
            centres = _fit_kmeans(feature_matrix(group.sort_by("draw")), count, None)
            return pa.table(
                {
                    "centre_no": np.arange(len(centres)),
                    "features": to_list_array(centres),
                }
            )

        fitted = sample.groupBy().applyInArrow(
            fit_centres, "centre_no bigint, features array<double>"
        )
        centres = feature_matrix(fitted.toArrow().sort_by("centre_no"))
        return cls(points.sparkSession.sparkContext.broadcast(centres), len(centres))

    def closest(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each row's `count` nearest centres, nearest first."""

        def rank_centres(chunk: np.ndarray) -> np.ndarray:
            distances = approximate_distances(chunk, self.shared.value)
            order = (
                distances.argsort()
                if count > 1
                else distances.argmin(axis=1, keepdims=True)
            )
            return order[:, :count].astype(np.int32)

        return apply_in_chunks(rank_centres, rows)

    def closest_column(self, count: int) -> Column:
        """Apply `closest` to the `features` column as an Arrow UDF."""

        @F.arrow_udf("array<int>")
        def closest_centres(features: pa.Array) -> pa.Array:
            return to_list_array(
                self.closest(to_matrix(features, self.shared.value.shape[1]), count)
            )

        return closest_centres("features")


def assign_overlapping_cells(
    points: DataFrame,
    overlap: int,
    cell_rows: int,
    radius: float | None = None,
    coordinates: Callable[[pa.Table], np.ndarray] = feature_matrix,
) -> DataFrame:
    """Return one row per point and assigned `cell`, with the cell's row count as `size`.

    Each split assigns a point to at most `overlap` cells. Only dense clusters remain larger than
    `cell_rows`. Set `radius` if only pairs within that distance matter: such clusters then stay
    intact, and a point skips cells that cannot contain a neighbour. Points of different
    dimensionality never share a cell. `coordinates` maps a task's rows to a coordinate matrix and
    defaults to their features.
    """
    spark = points.sparkSession
    columns = points.columns
    level = points.selectExpr(
        "*", "bigint(size(features)) AS cell", "bigint(NULL) AS parent_size"
    )
    needs_split = F.expr(
        f"parent_size IS NULL OR (size > {cell_rows} AND size < {_STALLED_SPLIT_RATIO} * parent_size)"
    )
    leaf_dfs = []
    while True:
        sizes = Lookup.stored(
            level.groupBy("cell", "parent_size").agg(F.expr("count(*) AS size"))
        )
        with_sizes = sizes.select("cell", "size").attach(level, ["cell"])
        leaf_dfs.append(with_sizes.where(~needs_split).select(*columns, "cell", "size"))
        n_rows_to_split = sizes.table.where(needs_split).agg(F.sum("size")).first()[0]
        if not n_rows_to_split:
            return union_by_name(leaf_dfs[1:] or leaf_dfs)
        num_tasks = compute_num_tasks(spark, n_rows_to_split, _ROWS_PER_TASK)
        split_df = _split_cells(
            with_sizes.where(needs_split),
            overlap,
            cell_rows,
            radius,
            num_tasks,
            coordinates,
        )
        child_columns = {
            "cell": F.xxhash64("cell", "centre_no"),
            "parent_size": F.col("size"),
        }
        level = materialize(
            split_df.withColumns(child_columns).select(*columns, *child_columns)
        )


def block_pairs(placed: DataFrame) -> DataFrame:
    """Replicate each row to every (`low`, `high`) pair of its cell's `blocks` that has its `block`.

    Any two rows of a cell can then be compared in exactly one pair: that of their two blocks.
    """
    paired = placed.withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
    pair_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return paired.withColumns(pair_keys).drop("other")


def assign_blocks(placed: DataFrame, block_rows: int) -> DataFrame:
    """Distribute each cell's rows uniformly across `blocks` of up to roughly `block_rows` rows."""
    with_block_count = placed.withColumn("blocks", F.ceil(F.col("size") / block_rows))
    return with_block_count.withColumn(
        "block", uniform_index(F.col("blocks"), "block", 0, "row_id")
    )


def _split_cells(
    rows: DataFrame,
    overlap: int,
    cell_rows: int,
    radius: float | None,
    num_tasks: int,
    coordinates: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Split each cell with k-means, returning one row per input row and assigned `centre_no`."""
    target_count = F.ceil(F.col("size") * overlap / (_TARGET_FILL_RATIO * cell_rows))
    count = F.least(
        F.greatest(target_count, F.lit(2 * overlap)), F.lit(_FAN_OUT)
    ).alias("count")
    draw = uniform("centres", DEFAULT_SEED, "cell", "row_id").alias("draw")
    sample = rows.select("cell", "size", "features", count, draw).where(
        f"draw * size < {SAMPLE_ROWS_PER_CENTRE} * count"
    )

    def fit_centres(group: pa.Table) -> pa.Table:
        centres = _fit_kmeans(
            coordinates(group.sort_by("draw")), group["count"][0].as_py(), radius
        )
        centre_table = group.select(["cell", "size"]).slice(0, len(centres))
        centre_table = centre_table.append_column(
            "centre_no", pa.array(np.arange(len(centres)))
        )
        return centre_table.append_column("features", to_list_array(centres))

    def assign_to_centres(group: pa.Table, centre_table: pa.Table) -> pa.Table:
        if not group.num_rows:
            return group.append_column("centre_no", pa.array([], pa.int64()))
        centres = feature_matrix(centre_table.sort_by("centre_no"))
        find_nearest = partial(
            _find_nearest_centres, centres=centres, count=overlap, radius=radius
        )
        nearest = apply_in_chunks(find_nearest, coordinates(group))
        row_indices, col_indices = np.nonzero(nearest >= 0)
        return group.take(row_indices).append_column(
            "centre_no", pa.array(nearest[row_indices, col_indices])
        )

    schema = "cell bigint, size bigint, centre_no bigint, features array<double>"
    block_ids = F.expr(f"explode(sequence(0L, ceil(size / {_ROWS_PER_TASK}) - 1))")
    centres = (
        sample.groupBy("cell")
        .applyInArrow(fit_centres, schema)
        .withColumn("block", block_ids)
    )
    blocked = assign_blocks(rows, _ROWS_PER_TASK)
    left, right = (
        side.repartition(num_tasks, "cell", "block").groupBy("cell", "block")
        for side in (blocked, materialize(centres))
    )
    output_schema = blocked.withColumn("centre_no", F.lit(0).cast("bigint")).schema
    return left.cogroup(right).applyInArrow(
        assign_to_centres, output_schema.toNullable()
    )


def _fit_kmeans(sample: np.ndarray, count: int, radius: float | None) -> np.ndarray:
    """Fit up to `count` centres on a shuffled sample, initialized more than `radius` apart."""
    candidates = sample[: 2 * count]
    is_close = approximate_distances(candidates, candidates) <= (radius or 0.0) ** 2
    centres = candidates[~np.tril(is_close, -1).any(axis=1)][:count]
    for _ in range(_KMEANS_ITERATIONS):
        labels = apply_in_chunks(
            lambda chunk: approximate_distances(chunk, centres).argmin(axis=1), sample
        )
        centres = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres


def _find_nearest_centres(
    rows: np.ndarray, centres: np.ndarray, count: int, radius: float | None
) -> np.ndarray:
    """Return each row's nearest centres; -1 where the cell cannot hold a point within `radius`."""
    distances = np.sqrt(np.maximum(approximate_distances(rows, centres), 0.0))
    nearest = distances.argpartition(min(count, len(centres)) - 1, axis=1)[:, :count]
    excess_distance = np.take_along_axis(distances, nearest, axis=1) - distances.min(
        axis=1, keepdims=True
    )
    return np.where(
        excess_distance <= (math.inf if radius is None else 2 * radius), nearest, -1
    )
