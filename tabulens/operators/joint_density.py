"""Per-group bivariate kernel density estimates and their contour levels."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.functions.scalars import finite, grid_value
from tabulens.runtime import Lookup

# Both are in kernel standard deviations. Replacing a bin's rows with their centroid changes a
# kernel by at most 0.25% of its peak; truncating at the cutoff changes it by less than 0.001%.
BIN_WIDTH = 0.1
KERNEL_CUTOFF = 5

# Points are treated as collinear if a linear fit leaves less than this fraction of the variance.
_COLLINEARITY_TOLERANCE = 1e-13


def joint_density(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    points: int = 200,
    margin: float = 3,
) -> DataFrame:
    """Estimate each group's Gaussian kernel `density` on a square grid (`i`, `j`, `x`, `y`).

    The kernel covariance is the group's covariance scaled by Scott's rule, and the grid extends
    `margin` kernel standard deviations beyond the data range. Rows are binned first, so the cost of
    kernel evaluation grows only with the cube root of a large group's size. Groups of collinear
    points are omitted.
    """
    rows = df.select(*by, finite(x).alias("_x"), finite(y).alias("_y")).dropna()
    kernels = Lookup.of(_compute_kernel_params(rows, by, points, margin))
    binned = kernels.attach(_bin_rows(kernels.attach(rows, by), by), by)
    masses = (
        binned.withColumn("i", _explode_nearby_grid_points("_x", "x_std", "x", points))
        .withColumn("_dx", F.expr("x_start + i * x_step - _x"))
        .withColumn(
            "_weight", F.expr("_rows * exp(-0.5D * _dx * _dx / (x_std * x_std))")
        )
        .withColumn("_ridge", F.expr("_y + slope * _dx"))
        .withColumn(
            "j", _explode_nearby_grid_points("_ridge", "ridge_std", "y", points)
        )
        .withColumn("_off", F.expr("(y_start + j * y_step - _ridge) / ridge_std"))
        .groupBy(*by, "i", "j")
        .agg(F.expr("sum(_weight * exp(-0.5D * _off * _off)) AS mass"))
    )
    grid_index = F.expr(f"explode(sequence(0, {points - 1}))")
    grid = kernels.table.withColumn("i", grid_index).withColumn("j", grid_index)
    return grid.join(masses, [*by, "i", "j"], "left").select(
        *by,
        "i",
        "j",
        grid_value("x_start", "x_stop", "i", points).alias("x"),
        grid_value("y_start", "y_stop", "j", points).alias("y"),
        F.expr("coalesce(mass, 0D) / (n * 2 * pi() * x_std * ridge_std) AS density"),
    )


def _compute_kernel_params(
    rows: DataFrame, by: Sequence[str], points: int, margin: float
) -> DataFrame:
    """Compute each group's grid and kernel, factored into an x marginal and a y conditional."""
    scott_factor = "pow(count(*), -1D / 6)"
    moments = rows.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr(
            "try_divide(covar_samp(_x, _y), stddev_samp(_x) * stddev_samp(_y)) AS r"
        ),
        F.expr("min(_x) < max(_x) AND min(_y) < max(_y) AS varies"),
        *(
            F.expr(f"stddev_samp(_{axis}) * {scott_factor} AS {axis}_std")
            for axis in "xy"
        ),
        *(
            F.expr(f"{agg}(_{axis}) AS {axis}_{agg}")
            for axis in "xy"
            for agg in ("min", "max")
        ),
    )
    kernels = moments.where(
        f"varies AND n > 2 AND 1 - r * r > {_COLLINEARITY_TOLERANCE}D"
    ).select(
        *by,
        "n",
        "x_std",
        F.expr("r * y_std / x_std AS slope"),
        F.expr("y_std * sqrt(1 - r * r) AS ridge_std"),
        *(
            F.expr(f"{axis}_min - {margin} * {axis}_std AS {axis}_start")
            for axis in "xy"
        ),
        *(
            F.expr(f"{axis}_max + {margin} * {axis}_std AS {axis}_stop")
            for axis in "xy"
        ),
    )
    steps = {
        f"{axis}_step": F.expr(f"({axis}_stop - {axis}_start) / {points - 1}")
        for axis in "xy"
    }
    return kernels.withColumns(steps)


def _bin_rows(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate nearby rows into bins, each represented by its centroid and row count.

    The result is small but expensive to process, so it is repartitioned across all cores.
    """
    x_bin = F.expr(f"floor((_x - x_start) / x_std / {BIN_WIDTH}D)")
    residual_bin = F.expr(
        f"floor((_y - y_start - slope * (_x - x_start)) / ridge_std / {BIN_WIDTH}D)"
    )
    binned = rows.groupBy(*by, x_bin, residual_bin).agg(
        F.expr("count(*) AS _rows"), F.expr("avg(_x) AS _x"), F.expr("avg(_y) AS _y")
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return binned.select(*by, "_rows", "_x", "_y").repartition(
        num_partitions, "_x", "_y"
    )


def _explode_nearby_grid_points(
    centre_col: str, std_col: str, axis: str, points: int
) -> Column:
    """Generate one row per grid index on `axis` within the kernel cutoff of `centre_col`."""
    position = f"({centre_col} - {axis}_start) / {axis}_step"
    radius = f"({KERNEL_CUTOFF} * {std_col} / {axis}_step)"
    first_point = f"int(least({points - 1}, greatest(0, {position} - {radius})))"
    last_point = f"int(least({points - 1}, greatest(0, {position} + {radius} + 1)))"
    return F.expr(f"explode(sequence({first_point}, {last_point}))")


def contour_levels(
    densities: DataFrame,
    by: Sequence[str],
    levels: int = 10,
    min_mass_outside: float = 0.05,
) -> DataFrame:
    """Find the density `level` whose contour excludes the fraction `mass_outside` of a grid's mass.

    The fractions are evenly spaced from `min_mass_outside` to 1 and indexed by `level_no`.
    """
    fractions = np.linspace(min_mass_outside, 1.0, levels).tolist()
    group_window = Window.partitionBy(*by)
    cumulative = densities.withColumns(
        {
            "_inside": F.sum("density").over(group_window.orderBy(F.desc("density"))),
            "_total": F.sum("density").over(group_window),
        }
    )
    level_exprs = (
        f"max(density) FILTER (WHERE _inside >= {1 - fraction!r}D * _total)"
        for fraction in fractions
    )
    group_levels = cumulative.groupBy(*by).agg(
        F.expr(f"array({', '.join(level_exprs)}) AS _levels")
    )
    exploded = group_levels.select(
        *by, F.expr("posexplode(_levels) AS (level_no, level)")
    )
    mass_outside = F.get(literal_array(fractions, "double"), "level_no").alias(
        "mass_outside"
    )
    return exploded.select(*by, "level_no", mass_outside, "level")
