"""One-way ANOVA for differences in group means, computed from per-group moments."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import get_name_at
from tabulens.functions.scalars import finite, finite_sql, quoted, snap_to_zero
from tabulens.functions.special import f_upper_tail
from tabulens.operators.quantiles import moment_columns
from tabulens.operators.selection import drop_missing
from tabulens.runtime import Lookup, create_local_dataframe, materialize

SIGNIFICANCE_LEVEL = 0.05


def with_verdict(groups: DataFrame) -> DataFrame:
    """Add a `verdict` to group moments: "ok" if testable, otherwise "too_few" or "constant"."""
    verdict_sql = "CASE WHEN n < 2 THEN 'too_few' WHEN min_value = max_value THEN 'constant' ELSE 'ok' END"
    return groups.withColumn("verdict", F.expr(verdict_sql))


def group_moments(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's `moment_columns` and `verdict`, excluding rows with missing values."""
    complete_rows = drop_missing(
        df.withColumn(value_col, finite(value_col)), [*by, value_col]
    )
    return with_verdict(complete_rows.groupBy(*by).agg(*moment_columns(value_col)))


def pair_moments(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `group_moments` by `factor`, `measure` and `level` for all pairs in one scan.

    Missing values are handled by pairwise deletion: each pair only considers its own two columns.
    """
    aliases = [f"_measure_{i}" for i in range(len(measures))]
    prepared = df.selectExpr(
        *(f"string({quoted(factor)}) AS {quoted(factor)}" for factor in factors),
        *(
            f"{finite_sql(measure)} AS {alias}"
            for measure, alias in zip(measures, aliases)
        ),
    )
    levels = prepared.unpivot(aliases, list(map(quoted, factors)), "factor", "level")
    moments_array = F.array(*(F.struct(*moment_columns(alias)) for alias in aliases))
    groups = (
        levels.dropna(subset=["level"])
        .groupBy("factor", "level")
        .agg(moments_array.alias("moments"))
        .selectExpr("factor", "level", "posexplode(moments) AS (place, of_measure)")
        .select(
            "factor",
            get_name_at(measures, "place").alias("measure"),
            "level",
            "of_measure.*",
        )
    )
    return with_verdict(groups.where("n > 0"))


def anova_from_moments(
    groups: DataFrame, test_keys: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run one ANOVA per combination of `test_keys` on a table of group moments and verdicts.

    A test is `blocked` if it has a single group or any verdict other than "ok". Its `f_stat`,
    `p_value` and `significant` are then null.
    """
    groups = materialize(groups)
    grand_means = groups.groupBy(*test_keys).agg(
        F.expr("sum(n * mean) / sum(n) AS grand_mean")
    )
    mean_squares = (
        Lookup.of(grand_means)
        .attach(groups, test_keys)
        .groupBy(*test_keys)
        .agg(
            F.expr("count(*) AS n_groups"),
            F.expr("sum(n) AS n_rows"),
            F.expr("count(*) < 2 OR any(verdict != 'ok') AS blocked"),
            F.expr(
                "try_divide(sum(n * pow(mean - grand_mean, 2)), count(*) - 1) AS among"
            ),
            F.expr(
                "try_divide(sum((n - 1) * pow(std, 2)), sum(n) - count(*)) AS inside"
            ),
        )
    )
    p_value = f_upper_tail(
        F.col("f_stat"), F.expr("n_groups - 1"), F.expr("n_rows - n_groups")
    )
    return (
        mean_squares.withColumn(
            "f_stat", F.expr("if(blocked, NULL, try_divide(among, inside))")
        )
        .withColumn("p_value", p_value)
        .withColumn("significant", F.col("p_value") < alpha)
        .withColumns(
            {"f_stat": snap_to_zero("f_stat"), "p_value": snap_to_zero("p_value")}
        )
        .drop("among", "inside")
    )


def anova_screen(
    df: DataFrame,
    factors: Sequence[str],
    measures: Sequence[str],
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run one ANOVA per `factor` and `measure`, without multiple testing correction."""
    pair_keys = ["factor", "measure"]
    results = anova_from_moments(pair_moments(df, factors, measures), pair_keys, alpha)
    schema = "factor string, measure string"
    pairs = create_local_dataframe(df.sparkSession, product(factors, measures), schema)
    return pairs.join(results, pair_keys, "left").fillna(
        {"n_groups": 0, "n_rows": 0, "blocked": True}
    )


def anova_oneway(
    df: DataFrame, factor: str, measure: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test whether the mean of `measure` differs between levels of `factor`, returning one row."""
    return anova_screen(df, [factor], [measure], alpha).drop("factor", "measure")


def interaction_means(df: DataFrame, factors: Sequence[str], measure: str) -> DataFrame:
    """Compute `n`, `mean`, `std_error` and one-SE bounds `low`/`high` per factor combination."""
    groups = group_moments(df, factors, measure).withColumn(
        "std_error", F.expr("std / sqrt(n)")
    )
    bounds = [F.expr("mean - std_error AS low"), F.expr("mean + std_error AS high")]
    return groups.select(*factors, "n", "mean", "std_error", *bounds)
