"""Jobs that test for group differences and collinearity between columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.operators import anova, density
from tabulens.operators.correlation import correlation_matrix, variance_inflation
from tabulens.operators.quantiles import QUARTILES, summarize
from tabulens.operators.selection import (
    CATEGORICAL,
    NUMERIC,
    get_columns_by_role,
    drop_missing,
)
from tabulens.runtime import materialize, run_concurrently
from tabulens.sources.datasets import CAR_MEASURES
from tabulens.sources.tables import ResultFolder, load_table


def order_value_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of order value by order priority."""
    orders_df = load_table(spark, data_dir, "orders")
    return anova.anova_oneway(orders_df, "o_orderpriority", "o_totalprice")


def group_difference_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "cars",
    by: str = "origin",
    value: str = "mpg",
) -> DataFrame:
    """Return each group's summary statistics and ANOVA eligibility, with the one-way ANOVA result.

    Defaults to fuel economy by origin. Writes the `violin_density` and `density_share` tables.
    """
    output = ResultFolder.of(spark, output_dir, "group_difference")
    valid_df = drop_missing(load_table(spark, data_dir, dataset), [by, value])

    def build_report() -> DataFrame:
        summary_df = anova.with_verdict(summarize(valid_df, [by], value))
        group_stats_df = materialize(summary_df.withColumn("measure", F.lit(value)))
        anova_df = F.broadcast(anova.anova_from_moments(group_stats_df, ["measure"]))
        return group_stats_df.join(anova_df, "measure").select(
            by,
            "n",
            "mean",
            "std",
            *QUARTILES,
            "verdict",
            "f_stat",
            "p_value",
            "significant"
        )

    report_df, *_ = run_concurrently(
        spark,
        build_report,
        lambda: output.write(
            "violin_density", density.violin_density(valid_df, [by], value)
        ),
        lambda: output.write(
            "density_share", density.density_share(valid_df, [by], value)
        ),
    )
    return report_df


def _get_factors_and_measures(df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    measures = get_columns_by_role(df, NUMERIC, exclude=df.columns[:1])
    return df, get_columns_by_role(df, CATEGORICAL), measures


def anova_group_check(
    spark: SparkSession, data_dir: str, dataset: str = "passengers"
) -> DataFrame:
    """Check each group's ANOVA eligibility for every categorical/numeric column pair."""
    group_stats_df = anova.pair_moments(
        *_get_factors_and_measures(load_table(spark, data_dir, dataset))
    )
    return group_stats_df.select("factor", "measure", "level", "n", "verdict")


def anova_all_pairs(
    spark: SparkSession, data_dir: str, dataset: str = "passengers"
) -> DataFrame:
    """Run an ANOVA for every categorical/numeric column pair in a dataset."""
    return anova.anova_screen(
        *_get_factors_and_measures(load_table(spark, data_dir, dataset))
    )


def interaction_means(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "passengers",
    factors: Sequence[str] = ("class", "sex", "embark_town"),
    value: str = "fare",
) -> DataFrame:
    """Compute the mean and standard error per cell (default: fare by class, sex and port)."""
    return anova.interaction_means(load_table(spark, data_dir, dataset), factors, value)


def car_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric car columns using pairwise complete observations."""
    return correlation_matrix(load_table(spark, data_dir, "cars"), CAR_MEASURES)


def collinearity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "cars",
    columns: Sequence[str] = CAR_MEASURES,
) -> DataFrame:
    """Return each numeric column's variance inflation factor and write the `correlations` table."""
    output = ResultFolder.of(spark, output_dir, "collinearity")
    df = load_table(spark, data_dir, dataset)
    vif_df, _ = run_concurrently(
        spark,
        lambda: variance_inflation(df, columns),
        lambda: output.write("correlations", correlation_matrix(df, columns)),
    )
    return vif_df
