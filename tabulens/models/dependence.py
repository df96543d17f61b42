"""Individual conditional expectation (ICE) and partial dependence for tree models.

Rows are not replicated per grid value. With the target features unconstrained, a row can reach a
set of leaves, each of which covers one box (hyperrectangle) of the grid. A single pass over the
rows therefore evaluates the whole grid, regardless of its resolution.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import (
    literal_array,
    get_name_at,
    select_elements,
    to_list_array,
    to_matrix,
)
from tabulens.models.ensemble import Tree, TreeModel
from tabulens.operators.quantiles import summarize
from tabulens.operators.selection import melt_array
from tabulens.runtime import collect_bounded, repartition_if_small

GRID_POINTS = 100
GRID_QUANTILES = {"low": 0.05, "high": 0.95}

# One half-open range [start, stop) of grid indices per target feature.
Box = tuple[tuple[int, int], ...]


def build_feature_grids(
    df: DataFrame, model: TreeModel, names: Sequence[str], points: int = GRID_POINTS
) -> dict[str, np.ndarray]:
    """Build the evaluation grid for each named feature in the `features` column.

    A grid holds the feature's distinct values if there are fewer than `points`, and otherwise
    `points` evenly spaced values from its 5th to its 95th percentile.
    """
    selected = df.select(
        select_elements("features", map(model.features.index, names)).alias("chosen")
    )
    values = melt_array(selected, "chosen").dropna()
    cardinality_agg = {"distinct": F.approx_count_distinct("value")}
    summary = summarize(
        values, ["feature_no"], "value", GRID_QUANTILES, cardinality_agg
    )
    feature_stats = collect_bounded(summary, len(names), "features")

    # The estimate is within a few percent, so a 2x margin catches every low-cardinality feature.
    candidate_features = [
        row.feature_no for row in feature_stats if row.distinct < 2 * points
    ]
    distinct_df = values.where(F.col("feature_no").isin(candidate_features)).distinct()
    distinct_rows = collect_bounded(
        distinct_df, 4 * points * len(names), "distinct values"
    )

    grids = {name: np.zeros(0) for name in names}
    for row in feature_stats:
        distinct = sorted(
            value for feature_no, value in distinct_rows if feature_no == row.feature_no
        )
        is_low_cardinality = 0 < len(distinct) < points
        grid = (
            np.array(distinct)
            if is_low_cardinality
            else np.linspace(row.low, row.high, points)
        )
        grids[names[row.feature_no]] = grid
    return grids


def ice_curve(
    model: TreeModel,
    feature: str,
    grid: np.ndarray,
    features_col: Column | str = "features",
) -> Column:
    """Compute each row's raw output at every grid value of `feature`, holding the others fixed."""

    @F.arrow_udf("array<double>")
    def curve(batch: pa.Array) -> pa.Array:
        deltas = np.zeros((len(grid) + 1, len(batch)))
        for value, row_mask, ((start, stop),) in _reachable_leaves(
            model, batch, {feature: grid}
        ):
            deltas[start] += value * row_mask
            deltas[stop] -= value * row_mask
        return to_list_array(model.offset + deltas[:-1].cumsum(axis=0).T)

    return curve(features_col)


def partial_dependence(
    df: DataFrame,
    model: TreeModel,
    names: Sequence[str] | None = None,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Return the grid `value` and raw `mean_prediction` for each `feature` and grid `point`."""
    grids = build_feature_grids(df, model, names or model.features, points)
    means = _compute_mean_outputs(
        df, model, [{name: grid} for name, grid in grids.items()], ["point"]
    )
    values = literal_array([grid.tolist() for grid in grids.values()], "array<double>")
    return means.select(
        get_name_at(list(grids), "question").alias("feature"),
        "point",
        F.get(F.get(values, "question"), "point").alias("value"),
        "mean_prediction",
    )


def partial_dependence_2d(
    df: DataFrame,
    model: TreeModel,
    feature_i: str,
    feature_j: str,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Return both feature values and the `mean_prediction` for each grid cell (`i`, `j`)."""
    grids = build_feature_grids(df, model, [feature_i, feature_j], points)
    values = (
        F.get(literal_array(grid, "double"), axis).alias(name)
        for axis, (name, grid) in zip("ij", grids.items(), strict=True)
    )
    means = _compute_mean_outputs(df, model, [grids], ["i", "j"])
    return means.select("i", "j", *values, "mean_prediction")


def _compute_mean_outputs(
    df: DataFrame,
    model: TreeModel,
    queries: Sequence[Mapping[str, np.ndarray]],
    axes: list[str],
) -> DataFrame:
    """Compute the mean raw output at each grid point of each query.

    A query maps target features to their grids. The `question` column holds the query's index.
    """

    def aggregate_by_box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_sums, row_counts = Counter(), Counter()
        for batch in batches:
            for query_index, grids in enumerate(queries):
                full_box = tuple((0, len(grid)) for grid in grids.values())
                row_counts[query_index, full_box] += batch.num_rows
                for value, row_mask, box in _reachable_leaves(
                    model, batch["features"], grids
                ):
                    output_sums[query_index, box] += value * np.count_nonzero(row_mask)
        keys = list(output_sums.keys() | row_counts.keys())
        yield pa.record_batch(
            {
                "question": pa.array(
                    [query_index for query_index, _ in keys], pa.int32()
                ),
                "box": pa.array(
                    [box for _, box in keys], pa.list_(pa.list_(pa.int32()))
                ),
                "output": pa.array([output_sums[key] for key in keys], pa.float64()),
                "n": pa.array([row_counts[key] for key in keys], pa.int64()),
            }
        )

    cells = (
        repartition_if_small(df.select("features"))
        .mapInArrow(
            aggregate_by_box,
            "question int, box array<array<int>>, output double, n bigint",
        )
        .groupBy("question", "box")
        .agg(F.expr("sum(output) AS output"), F.expr("sum(n) AS n"))
        .where("forall(box, side -> side[0] < side[1])")
    )
    for dim, axis in enumerate(axes):
        indices_expr = f"sequence(box[{dim}][0], box[{dim}][1] - 1)"
        cells = cells.withColumn(axis, F.expr(f"explode({indices_expr})"))
    mean = F.expr("sum(output) / sum(n)") + model.offset
    return cells.groupBy("question", *axes).agg(mean.alias("mean_prediction"))


def _reachable_leaves(
    model: TreeModel, batch: pa.Array, grids: Mapping[str, np.ndarray]
) -> Iterator[tuple[float, np.ndarray, Box]]:
    """Yield each leaf's raw output contribution, mask of rows that can reach it, and grid box."""
    columns = np.ascontiguousarray(to_matrix(batch, len(model.features)).T)
    grid_axes = {
        model.features.index(name): (dim, grids[name]) for dim, name in enumerate(grids)
    }

    def walk(tree: Tree, node: int, row_mask: np.ndarray, box: Box) -> Iterator:
        feature = int(tree.feature[node])
        if feature < 0:
            yield model.tree_weight * tree.value[node], row_mask, box
        elif feature in grid_axes:
            dim, grid = grid_axes[feature]
            start, stop = box[dim]
            split = min(
                stop,
                max(start, int(np.searchsorted(grid, tree.split_value[node], "right"))),
            )
            for child, span in (
                (tree.left[node], (start, split)),
                (tree.right[node], (split, stop)),
            ):
                if span[0] < span[1]:
                    yield from walk(
                        tree, child, row_mask, (*box[:dim], span, *box[dim + 1 :])
                    )
        else:
            goes_left = tree.goes_left(node, columns[feature])
            yield from walk(tree, tree.left[node], row_mask & goes_left, box)
            yield from walk(tree, tree.right[node], row_mask & ~goes_left, box)

    full_box = tuple((0, len(grid)) for grid in grids.values())
    for tree in model.trees:
        yield from walk(tree, 0, np.ones(len(batch), bool), full_box)
