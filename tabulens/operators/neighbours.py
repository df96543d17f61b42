"""Exact and approximate k-nearest-neighbour search by Euclidean distance.

In high dimensions, exact search is quadratic even with an index, so it runs as one brute-force
pass comparing every query block with every point block. Approximate search assigns each point to
one cell and probes only the cells closest to each query. The caller chooses between the two. Both
store each point once, and each task returns k candidates per query.

Input rows have a unique `row_id`, a `label` and a `features` array with no missing values.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulens.functions.draws import DEFAULT_SEED, random_sort_key
from tabulens.operators.block_search import CellAssigner, candidates, stored_blocks
from tabulens.operators.cells import Centres
from tabulens.runtime import Lookup, materialize, compute_num_tasks

CELL_ROWS = 4_096
BLOCK_ROWS = 8_192
CALIBRATION_QUERIES = 400


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of `size` stored points for `k`-nearest-neighbour search, excluding self-matches.

    A search returns each query's `row_id` and `neighbours`: structs of squared `distance`,
    `neighbour_id` and `label`, sorted by ascending distance and then by id.
    """

    points: DataFrame
    size: int
    k: int

    @classmethod
    def build(cls, points: DataFrame, k: int) -> "NeighbourIndex":
        """Build the index. `points` is scanned repeatedly, so store or materialize it first."""
        df = points.select("row_id", "label", "features")
        hashed_df = df.withColumn("digest", F.xxhash64("features"))
        hot_key_counts_df = (
            hashed_df.groupBy("digest").count().where(F.col("count") > k + 1)
        )
        hot_keys_df = materialize(hot_key_counts_df.select("digest"))
        if num_hot_keys := hot_keys_df.count():
            # Only the first k + 1 duplicates of a point can be returned as neighbours. Spark also
            # applies this limit before the shuffle, so the duplicates do not cause skew.
            copy_no = F.row_number().over(
                Window.partitionBy("features").orderBy("row_id")
            )
            hot_keys = Lookup.counted(hot_keys_df, num_hot_keys)
            numbered_df = hot_keys.attach(hashed_df, ["digest"]).withColumn(
                "copy_no", copy_no
            )
            capped_df = numbered_df.where(F.col("copy_no") <= k + 1).select(*df.columns)
            remaining_df = hot_keys.attach(hashed_df, ["digest"], "left_anti").select(
                *df.columns
            )
            df = materialize(capped_df).union(
                remaining_df if hot_keys.is_small else materialize(remaining_df)
            )
        return cls(df, df.count(), k)

    def search(self, queries: DataFrame, recall: float | None = None) -> DataFrame:
        """Find each query's k nearest neighbours, exactly or at about the given `recall`."""
        if recall is not None and self.size > CELL_ROWS:
            return self._search_approx(queries, recall)
        return self._nearest(
            queries, stored_blocks(self.points.withColumn("cell", F.lit(0)))
        )

    def cells(self, queries: DataFrame, overlap: int) -> DataFrame:
        """Assign each point to its closest `cell` and each query to its `overlap` closest cells.

        `place` is the zero-based rank of the cell for each `row_id` and `is_query`.
        """

        def assign_cells(df: DataFrame, is_query: bool, num_cells: int) -> DataFrame:
            ranked = F.posexplode(self._centres.closest_column(num_cells)).alias(
                "place", "cell"
            )
            return df.select("row_id", F.lit(is_query).alias("is_query"), ranked)

        return assign_cells(queries, True, overlap).union(
            assign_cells(self.points, False, 1)
        )

    @cached_property
    def _centres(self) -> Centres:
        return Centres.fit(self.points, self.size, CELL_ROWS)

    def _search_approx(self, queries: DataFrame, recall: float) -> DataFrame:
        """Probe the closest cells; queries with fewer than k results fall back to exact search."""
        assigned_df = self.points.withColumn("cell", self._centres.closest_column(1)[0])
        num_tasks = compute_num_tasks(
            assigned_df.sparkSession, self.size, 16 * BLOCK_ROWS
        )
        partitioned_df = assigned_df.repartitionByRange(
            num_tasks, "cell", "row_id"
        ).sortWithinPartitions("cell")
        blocks = stored_blocks(partitioned_df)
        cell_assigner = partial(
            self._centres.closest, count=self._overlap(queries, blocks, recall)
        )
        neighbours_df = self._nearest(queries, blocks, cell_assigner)
        complete_df = materialize(neighbours_df.where(f"size(neighbours) = {self.k}"))
        fallback_df = materialize(queries.join(complete_df, "row_id", "left_anti"))
        return (
            complete_df
            if fallback_df.isEmpty()
            else complete_df.union(self._nearest(fallback_df, blocks))
        )

    def _overlap(self, queries: DataFrame, blocks: DataFrame, recall: float) -> int:
        """Return how many cells to probe to reach `recall` plus two standard errors on a sample."""
        shuffled_df = queries.orderBy(
            random_sort_key("neighbour sample", DEFAULT_SEED, "row_id")
        )
        sample_df = materialize(shuffled_df.limit(CALIBRATION_QUERIES))
        ground_truth_df = materialize(
            self._nearest(sample_df, blocks).select("row_id", F.inline("neighbours"))
        )
        cells_df = self.cells(sample_df, self._centres.count)
        point_cells_df = cells_df.where("NOT is_query").selectExpr(
            "row_id AS neighbour_id", "cell"
        )
        neighbour_cells_df = point_cells_df.join(
            F.broadcast(ground_truth_df), "neighbour_id"
        )
        cell_ranks_df = neighbour_cells_df.join(
            cells_df.where("is_query"), ["row_id", "cell"]
        )
        quantile = min(
            1.0, recall + 2 * math.sqrt(recall * (1 - recall) / CALIBRATION_QUERIES)
        )
        cutoff_df = cell_ranks_df.selectExpr(
            f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY place)"
        )
        return int(cutoff_df.first()[0] or 0) + 1

    def _nearest(
        self,
        queries: DataFrame,
        blocks: DataFrame,
        cell_assigner: CellAssigner | None = None,
    ) -> DataFrame:
        return _best(
            candidates(queries, blocks, self.size, self.k, BLOCK_ROWS, cell_assigner),
            self.k,
        )


def _best(candidates_df: DataFrame, k: int) -> DataFrame:
    """Collect the k nearest candidates for each `row_id` into a `neighbours` array."""
    distance_window = Window.partitionBy("row_id").orderBy("distance", "neighbour_id")
    rank = F.dense_rank().over(distance_window)
    nearest = (
        candidates_df.withColumn("place", rank)
        .where(F.col("place") <= k)
        .groupBy("row_id")
    )
    neighbours_expr = "sort_array(collect_set(struct(distance, neighbour_id, label)))"
    return nearest.agg(F.expr(f"{neighbours_expr} AS neighbours"))
