"""Jobs that compute distribution plot data for any dataset in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulens.operators import density
from tabulens.operators.joint_density import contour_levels, joint_density
from tabulens.sources.datasets import CAR_MEASURES
from tabulens.sources.tables import load_table


def violin_density(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    by: str = "origin",
    value: str = "mpg",
) -> DataFrame:
    """Compute a kernel density estimate per group (default: fuel economy by origin)."""
    return density.violin_density(load_table(spark, data_dir, dataset), [by], value)


def violin_box_stats(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "passengers",
    by: str = "class",
    value: str = "fare",
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group (default: fare by class)."""
    return density.box_stats(load_table(spark, data_dir, dataset), [by], value)


def split_violin_density(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "passengers",
    by: str = "class",
    split_by: str = "sex",
    value: str = "age",
) -> DataFrame:
    """Compute densities and quartiles grouped by two columns (default: age by class and sex)."""
    return density.split_violin_density(
        load_table(spark, data_dir, dataset), [by, split_by], value
    )


def density_share(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    by: str = "origin",
    value: str = "mpg",
) -> DataFrame:
    """Estimate each group's share of rows at each grid point (default: fuel economy by origin)."""
    return density.density_share(load_table(spark, data_dir, dataset), [by], value)


def density_2d(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    by: str = "origin",
    x: str = "weight",
    y: str = "mpg",
) -> DataFrame:
    """Estimate each group's joint density on a 200x200 grid (default: weight and fuel economy)."""
    return joint_density(load_table(spark, data_dir, dataset), [by], x, y)


def density_2d_contour_levels(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    by: str = "origin",
    x: str = "weight",
    y: str = "mpg",
) -> DataFrame:
    """Compute ten contour levels enclosing fixed fractions of each group's probability mass."""
    return contour_levels(density_2d(spark, data_dir, dataset, by, x, y), [by])


def pair_plot_cells(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    by: str = "origin",
    columns: Sequence[str] = CAR_MEASURES,
) -> DataFrame:
    """Compute 2D histograms by group for each numeric column pair, in place of scatter plots."""
    return density.pair_plot_bin_counts(
        load_table(spark, data_dir, dataset), [by], columns
    )


def pair_plot_marginals(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "cars",
    by: str = "origin",
    columns: Sequence[str] = CAR_MEASURES,
) -> DataFrame:
    """Estimate each numeric column's marginal density by group, weighted by group size."""
    return density.pair_marginals(load_table(spark, data_dir, dataset), [by], columns)
