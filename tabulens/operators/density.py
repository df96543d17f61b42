"""Compute the data for violin, density and pair plots.

Kernel density estimates (KDE) use a Gaussian kernel with Scott's bandwidth. Duplicate values are
pre-aggregated, and each distinct value contributes only to grid points within the kernel cutoff,
so the cost per value falls as a group grows and its bandwidth narrows.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import get_name_at
from tabulens.functions.scalars import (
    EPSILON,
    equal_width_bin,
    finite,
    grid_value,
    snap_to_zero,
)
from tabulens.operators.quantiles import moment_columns, summarize
from tabulens.operators.selection import melt_numeric
from tabulens.runtime import Lookup, materialize

# At this many bandwidths the kernel decays to 1e-43 of its peak, far below the reported precision.
KERNEL_CUTOFF = 14
WHISKER_LENGTH = 1.5
FENCE_TOLERANCE = 1e-9


def _select_finite_values(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return df.select(*by, finite(value).alias("_value")).dropna()


def _compute_moments_and_bandwidth(values: DataFrame, by: Sequence[str]) -> DataFrame:
    moments = values.groupBy(*by).agg(*moment_columns("_value"))
    return moments.withColumn("bandwidth", F.expr("std * pow(n, -0.2D)"))


def _build_group_grids(moments: DataFrame, margin: float) -> DataFrame:
    """Add grid bounds `margin` bandwidths beyond the min and max of each non-constant group."""
    bounds = {
        "start": F.expr(f"min_value - {margin} * bandwidth"),
        "stop": F.expr(f"max_value + {margin} * bandwidth"),
    }
    return moments.where("bandwidth > 0").withColumns(bounds)


def _sum_kernels_on_grid(
    values: DataFrame, by: Sequence[str], grids: DataFrame, points: int
) -> DataFrame:
    """Return the coordinate `x` and summed kernel `mass` for each group in `grids` and `point`."""
    lookup = Lookup.of(grids)
    max_index = points - 1
    step = f"((stop - start) / {max_index})"
    centre = f"(_value - start) / {step}"
    radius = f"abs({KERNEL_CUTOFF} * bandwidth / {step})"
    first_point = f"int(least({max_index}, greatest(0, {centre} - {radius})))"
    last_point = f"int(least({max_index}, greatest(0, {centre} + {radius})))"
    x = grid_value("start", "stop", "point", points)
    kernel = "exp(-0.5D * _distance * _distance) / (bandwidth * sqrt(2 * pi()))"
    masses = (
        lookup.attach(
            values.groupBy(*by, "_value").agg(F.expr("count(*) AS _copies")), by
        )
        .withColumn("point", F.expr(f"explode(sequence({first_point}, {last_point}))"))
        .withColumn("_distance", (x - F.col("_value")) / F.col("bandwidth"))
        .groupBy(*by, "point")
        .agg(F.expr(f"sum(_copies * {kernel}) AS mass"))
    )
    grid = lookup.table.withColumn(
        "point", F.expr(f"explode(sequence(0, {max_index}))")
    )
    return (
        grid.withColumn("x", x)
        .join(masses, [*by, "point"], "left")
        .fillna({"mass": 0.0})
    )


def violin_density(
    df: DataFrame, by: Sequence[str], value: str, points: int = 100, margin: float = 2
) -> DataFrame:
    """Return each group's `density` curve by `point` and `x`, along with its `bandwidth`.

    Groups with fewer than two distinct values are omitted.
    """
    values = _select_finite_values(df, by, value)
    curves = _sum_kernels_on_grid(
        values,
        by,
        _build_group_grids(_compute_moments_and_bandwidth(values, by), margin),
        points,
    )
    density = snap_to_zero(F.expr("mass / n")).alias("density")
    return curves.select(*by, "point", "x", "bandwidth", density)


def split_violin_density(
    df: DataFrame, by: Sequence[str], value: str, points: int = 100
) -> DataFrame:
    """Return the `violin_density` curves joined with each group's `q1`, `median` and `q3`."""
    quartiles = summarize(df, by, value).select(*by, "q1", "median", "q3")
    return (
        violin_density(df, by, value, points)
        .drop("bandwidth")
        .join(quartiles, list(by))
    )


def box_stats(
    df: DataFrame, by: Sequence[str], value: str, moments: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's quartiles, whiskers (within 1.5 IQR) and outlier count.

    `moments` lists additional columns from `moment_columns` to include.
    """
    values = _select_finite_values(df, by, value)
    box_columns = [*by, "n", *moments, "q1", "median", "q3"]
    box_lookup = Lookup.of(summarize(values, by, "_value").select(*box_columns))
    fence_offset = f"({WHISKER_LENGTH}D * (q3 - q1) + {FENCE_TOLERANCE}D)"
    within_fences = f"_value >= q1 - {fence_offset} AND _value <= q3 + {fence_offset}"
    return (
        box_lookup.attach(values, by)
        .groupBy(*box_columns)
        .agg(
            F.expr(
                f"least(q1, min(_value) FILTER (WHERE {within_fences})) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(_value) FILTER (WHERE {within_fences})) AS whisker_high"
            ),
            F.expr(f"count_if(NOT ({within_fences})) AS n_outliers"),
        )
    )


def density_share(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    points: int = 200,
    margin: float = 3,
    lower_bound: float = 0.0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's `share` of the kernel mass at `x` on a common grid.

    The grid starts no lower than `lower_bound`. The share is null where the total mass is near
    zero. With `within`, the grid and shares are computed separately per value of those columns.
    """
    keys = [*within, *by]
    values = _select_finite_values(df, keys, value)
    bounds_df = _compute_moments_and_bandwidth(values, within).select(
        *within,
        F.greatest(
            F.lit(lower_bound), F.expr(f"min_value - {margin} * bandwidth")
        ).alias("start"),
        F.expr(f"max_value + {margin} * bandwidth AS stop"),
    )
    groups = _compute_moments_and_bandwidth(values, keys).where("bandwidth > 0")
    if within:
        grids = groups.join(bounds_df, list(within))
    else:
        bounds = bounds_df.first().asDict()
        grids = groups.withColumns(
            {name: F.lit(bound).cast("double") for name, bound in bounds.items()}
        )
    curves = materialize(_sum_kernels_on_grid(values, keys, grids, points))
    totals = Lookup.of(
        curves.groupBy(*within, "point").agg(F.expr("sum(mass) AS total"))
    )
    share = F.when(
        F.col("total") >= EPSILON, snap_to_zero(F.try_divide("mass", "total"))
    )
    with_totals = totals.attach(curves, [*within, "point"])
    return with_totals.select(*keys, "point", "x", share.alias("share"))


def pair_marginals(
    df: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    points: int = 200,
    margin: float = 3,
) -> DataFrame:
    """Compute the marginal `density` per `column_name` and group, scaled by its share of rows."""
    keys = ["column_name", *by]
    values = _select_finite_values(melt_numeric(df, names, keep=by), keys, "value")
    moments = materialize(_compute_moments_and_bandwidth(values, keys))
    column_totals = F.broadcast(
        moments.groupBy("column_name").agg(F.expr("sum(n) AS total"))
    )
    grids = _build_group_grids(moments.join(column_totals, "column_name"), margin)
    density = snap_to_zero(F.expr("mass / total")).alias("density")
    return _sum_kernels_on_grid(values, keys, grids, points).select(
        *keys, "point", "x", density
    )


def pair_plot_bin_counts(
    df: DataFrame, by: Sequence[str], names: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute 2D histograms: the row count `n` per column pair, group, `x_bin` and `y_bin`."""
    aliases = [f"_column_{index}" for index in range(len(names))]
    numeric_columns = (finite(name).alias(alias) for name, alias in zip(names, aliases))
    rows = df.dropna(subset=list(by)).select(*by, *numeric_columns)
    ranges = rows.selectExpr(
        *(f"array(min({alias}), max({alias}))" for alias in aliases)
    ).first()
    binned = rows.withColumns(
        {
            alias: equal_width_bin(
                F.col(alias), F.lit(low or 0.0), F.lit(high or 0.0), bins
            )
            for alias, (low, high) in zip(aliases, ranges)
        }
    )
    panels = [
        f"{x}, {y}, {aliases[x]}, {aliases[y]}"
        for x, y in combinations(range(len(names)), 2)
    ]
    stacked = F.expr(
        f"stack({len(panels)}, {', '.join(panels)}) AS (_x, _y, x_bin, y_bin)"
    )
    counts = (
        binned.select(*by, stacked)
        .dropna(subset=["x_bin", "y_bin"])
        .groupBy("_x", "_y", *by, "x_bin", "y_bin")
        .agg(F.expr("count(*) AS n"))
    )
    axes = [
        get_name_at(names, "_x").alias("x_column"),
        get_name_at(names, "_y").alias("y_column"),
    ]
    return counts.select(*axes, *by, "x_bin", "y_bin", "n")
