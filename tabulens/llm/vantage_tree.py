"""Find all pairs of 64-bit fingerprints within a Hamming radius using a vantage-point tree.

Each tree node partitions its fingerprints by distance to a vantage point (Yianilos 1993). By the
triangle inequality, two fingerprints within radius r differ by at most r in that distance, so only
those near the boundary can match across it. Spark builds the upper levels and replicates that band
to the inner child, producing overlapping shards that together cover every pair. The lower levels
are searched locally within a task.

A pair within r differs by at most r // 2 bits in at least one 32-bit half. The upper levels are
therefore two trees, one per half, with a much narrower band. At radius 3, each level replicates
about 14% of the rows. Beyond the maximum shard size, the row count for n fingerprints grows as
n^1.23.

Input rows must have a distinct `fingerprint` and a unique `node`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.llm.batches import union_groups
from tabulens.operators.selection import union_by_name
from tabulens.runtime import Lookup, materialize, compute_num_tasks

MIN_SHARD_ROWS = 2_000
MAX_SHARD_ROWS = 2_000_000

_HALF_MASKS = (2**32 - 1, -(2**32))
# Approximate maximum fraction of a parent's rows in one child, including the overlap band.
_MAX_SIDE_FRACTION = 0.65
# A child with more than this fraction of its parent spans only a few bits and is not split again.
_STALL_FRACTION = 0.95
_LEAF_PAIRS = 2**16


def build_overlapping_shards(
    points: DataFrame, radius: int, shard_rows: int | None = None
) -> DataFrame:
    """Materialize each point in one or more `shard`s so that any two within `radius` share one.

    Shard size affects search speed but never the result. Because every level replicates rows,
    shards are by default just small enough to give each core one.
    """
    spark = points.sparkSession
    num_points = points.count()
    num_levels = math.ceil(
        math.log2(spark.sparkContext.defaultParallelism / len(_HALF_MASKS))
    )
    rows_per_core = math.ceil(num_points * _MAX_SIDE_FRACTION**num_levels)
    max_rows = shard_rows or min(MAX_SHARD_ROWS, max(MIN_SHARD_ROWS, rows_per_core))
    num_tasks = compute_num_tasks(spark, num_points, MAX_SHARD_ROWS)

    half_mask = F.explode(literal_array(_HALF_MASKS, "bigint")).alias("half")
    roots = points.select("node", "fingerprint", half_mask)
    level = roots.selectExpr("*", "half AS shard", f"{2 * num_points}L AS parent_size")
    overlap, shards = radius // len(_HALF_MASKS), []
    while True:
        oversized_shards = materialize(
            level.groupBy("shard", "parent_size")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("min_by(fingerprint, xxhash64(shard, fingerprint)) AS vantage"),
            )
            .where(f"size > {max_rows} AND size < {_STALL_FRACTION} * parent_size")
            .drop("parent_size")
            .coalesce(num_tasks)
        )
        num_oversized = oversized_shards.count()
        if not num_oversized:
            return union_by_name([*shards, level]).drop("half", "parent_size")
        vantage_lookup = Lookup.counted(oversized_shards, num_oversized)
        shards.append(vantage_lookup.attach(level, ["shard"], "left_anti"))

        distance = F.expr("bit_count((fingerprint ^ vantage) & half)")
        distances = vantage_lookup.attach(level, ["shard"]).withColumn(
            "distance", distance
        )
        boundary = F.floor(F.median("distance")) - (overlap + 1) // 2
        boundaries = (
            distances.groupBy("shard")
            .agg(boundary.alias("boundary"))
            .coalesce(num_tasks)
        )
        sides = f"if(distance <= boundary + {overlap}, 0, NULL), if(distance > boundary, 1, NULL)"
        level = materialize(
            Lookup.counted(boundaries, num_oversized)
            .attach(distances, ["shard"])
            .withColumn("side", F.expr(f"explode(array_compact(array({sides})))"))
            .select("node", "fingerprint", "half", F.xxhash64("shard", "side"), "size")
            .toDF(*level.columns)
            .coalesce(num_tasks)
        )


def find_close_pairs(
    points: DataFrame, radius: int, shard_rows: int | None = None
) -> DataFrame:
    """Return all (`node`, `smaller`) id pairs whose fingerprints are within `radius`."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        nodes, fingerprints = _sorted_columns(shard)
        pairs = np.hstack([np.empty((2, 0), int), *_search(fingerprints, radius)])
        return pa.table(
            {"node": nodes[pairs.max(axis=0)], "smaller": nodes[pairs.min(axis=0)]}
        )

    shards = build_overlapping_shards(points, radius, shard_rows).groupBy("shard")
    return shards.applyInArrow(
        find_shard_pairs, "node bigint, smaller bigint"
    ).distinct()


def find_spanning_links(
    points: DataFrame, radius: int, shard_rows: int | None = None
) -> DataFrame:
    """Return edges that form the same connected components as `find_close_pairs`.

    At most one edge is emitted per node and shard.
    """

    def link_components(shard: pa.Table) -> pa.Table:
        nodes, fingerprints = _sorted_columns(shard)
        roots = np.arange(len(nodes))
        for first, second in _search(fingerprints, radius):
            union_groups(roots, first, second)
        is_non_root = nodes[roots] != nodes
        return pa.table(
            {"node": nodes[is_non_root], "smaller": nodes[roots[is_non_root]]}
        )

    shards = build_overlapping_shards(points, radius, shard_rows)
    num_tasks = compute_num_tasks(points.sparkSession, shards.count(), MAX_SHARD_ROWS)
    grouped = shards.repartition(num_tasks, "shard").groupBy("shard")
    return grouped.applyInArrow(link_components, "node bigint, smaller bigint")


def _sorted_columns(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_shard = shard.sort_by("node")
    return sorted_shard["node"].to_numpy(), sorted_shard["fingerprint"].to_numpy().view(
        np.uint64
    )


def _search(fingerprints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield all index pairs within `radius` as two-row batches of roughly the shard's size."""
    batch, num_pairs = [], 0
    for first, second in _iter_candidate_leaf_pairs(fingerprints, radius):
        distances = np.bitwise_count(
            fingerprints[first, np.newaxis] ^ fingerprints[second]
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(second))
        pairs = np.stack([first[rows], second[columns]])
        batch.append(pairs[:, rows < columns] if first is second else pairs)
        num_pairs += batch[-1].shape[1]
        if num_pairs >= len(fingerprints):
            yield np.hstack(batch)
            batch, num_pairs = [], 0
    if batch:
        yield np.hstack(batch)


def _iter_candidate_leaf_pairs(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of leaves that cannot be pruned by the triangle inequality.

    A leaf paired with itself is yielded as the same object twice, so callers can check with `is`.
    """
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(fingerprints))
    stack = [(all_indices, all_indices)]
    while stack:
        first, second = sorted(stack.pop(), key=len, reverse=True)
        if len(first) * len(second) <= _LEAF_PAIRS:
            if len(second):
                yield first, second
            continue
        vantage = fingerprints[first[rng.integers(len(first))]]
        dists = np.bitwise_count(fingerprints[first] ^ vantage)
        order = np.argsort(dists, kind="stable")
        mid = len(first) // 2
        inner = first[order[:mid]]
        outer = first[order[mid:]]
        inner_bound = int(dists[order[mid - 1]]) + radius
        outer_bound = int(dists[order[mid]]) - radius
        if first is second:
            band = (
                inner[dists[order[:mid]] >= outer_bound],
                outer[dists[order[mid:]] <= inner_bound],
            )
            stack += [(inner, inner), (outer, outer), band]
        else:
            second_dists = np.bitwise_count(fingerprints[second] ^ vantage)
            stack.append((inner, second[second_dists <= inner_bound]))
            stack.append((outer, second[second_dists >= outer_bound]))
