"""Correlation and variance inflation factors (VIF) for tables with hundreds of columns.

Values are centred before multiplication to preserve precision in columns with a large mean and a
small variance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulens.functions.arrays import finite_array, get_name_at
from tabulens.functions.scalars import snap_to_zero
from tabulens.operators.matrix_sums import (
    compute_partial_matrix_sums,
    collect_matrix_sum,
)
from tabulens.operators.quantiles import moment_columns
from tabulens.operators.selection import drop_missing, melt_array
from tabulens.runtime import collect_bounded, create_local_dataframe

SEVERE_VIF_THRESHOLD = 5.0
MAX_VIF = 1e12

# A sum of squared deviations below this fraction of the raw sum of squares is rounding error.
_RELATIVE_ROUNDING_TOLERANCE = 1e-12
# A relative difference between two means below this threshold is also rounding error.
_MEAN_ROUNDING_TOLERANCE = 1e-13
_ZERO_TOLERANCE = 1e-9


def pairwise_correlation(df: DataFrame, array: Column | str, width: int) -> DataFrame:
    """Compute Pearson's `r` for all array indices `a` > `b` over their `n` pairwise-complete rows.

    Scans the data once. `r` is null if either feature has fewer than two distinct values in the
    pair's rows.
    """
    # An all-null row affects no statistic, but ensures every pair appears even for empty input.
    null_row = create_local_dataframe(
        df.sparkSession, [[[None] * width]], "values array<double>"
    )
    rows = null_row.union(df.select(array))
    terms = [
        "n",
        "mean_a",
        "mean_b",
        "squares_a",
        "squares_b",
        "products",
        "noise_a",
        "noise_b",
    ]
    partial_moments = compute_partial_matrix_sums(
        rows, "values", width, terms, partial(_compute_pairwise_moments, width=width)
    )

    def subtract_global_mean(mean_col: str) -> Column:
        pair_window = Window.partitionBy("a", "b")
        weighted_sum = F.sum(F.expr(f"n * {mean_col}")).over(pair_window)
        return F.col(mean_col) - F.try_divide(
            weighted_sum, F.sum("n").over(pair_window)
        )

    # Combine the within-partition and between-partition deviations (Chan et al. 1979).
    pairs = (
        partial_moments.where("a > b")
        .withColumns(
            {
                "off_a": subtract_global_mean("mean_a"),
                "off_b": subtract_global_mean("mean_b"),
            }
        )
        .groupBy("a", "b")
        .agg(
            F.expr("bigint(sum(n)) AS n"),
            F.expr("sum(squares_a + n * off_a * off_a) AS squares_a"),
            F.expr("sum(squares_b + n * off_b * off_b) AS squares_b"),
            F.expr("sum(products + n * off_a * off_b) AS products"),
            F.expr("sum(noise_a) AS noise_a"),
            F.expr("sum(noise_b) AS noise_b"),
        )
    )
    r = F.expr(
        "CASE WHEN squares_a > noise_a AND squares_b > noise_b"
        " THEN greatest(-1D, least(1D, products / (sqrt(squares_a) * sqrt(squares_b)))) END"
    )
    return pairs.select("a", "b", "n", snap_to_zero(r, _ZERO_TOLERANCE).alias("r"))


def _compute_pairwise_moments(
    batches: Iterator[np.ndarray], width: int
) -> list[np.ndarray]:
    """Compute one partition's pairwise counts, means, deviation sums and rounding tolerances."""
    centre = np.full(width, np.nan)
    n, sums, squares, products = np.zeros((4, width, width))
    for rows in batches:
        is_present = np.isfinite(rows)
        for feature in np.flatnonzero(np.isnan(centre) & is_present.any(axis=0)):
            centre[feature] = np.median(rows[is_present[:, feature], feature])
        present = is_present.astype(float)
        values = np.where(is_present, rows - centre, 0.0)
        n += present.T @ present
        sums += values.T @ present
        squares += (values * values).T @ present
        products += values.T @ values

    shift = sums / np.maximum(n, 1)
    mean = np.nan_to_num(centre)[:, np.newaxis] + shift
    centred_squares = squares - sums * shift
    noise = (
        _RELATIVE_ROUNDING_TOLERANCE * squares
        + n * (_MEAN_ROUNDING_TOLERANCE * mean) ** 2
    )
    return [
        n,
        mean,
        mean.T,
        centred_squares,
        centred_squares.T,
        products - sums * shift.T,
        noise,
        noise.T,
    ]


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute `pairwise_correlation` for the named columns, keyed by `feature_a`, `feature_b`."""
    return pairwise_correlation(df, finite_array(names), len(names)).select(
        get_name_at(names, "a").alias("feature_a"),
        get_name_at(names, "b").alias("feature_b"),
        "n",
        "r",
    )


@dataclass(frozen=True)
class Covariance:
    """The means and population covariance matrix of features with no missing values."""

    n_rows: int
    mean: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, array: Column | str, fill_values: np.ndarray
    ) -> "Covariance":
        """Compute the covariance of an array column in one scan, imputing nulls with `fill_values`.

        The fill values also centre the data, so they should be close to the means.
        """

        def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
            augmented = np.column_stack(
                [np.ones(len(rows)), np.nan_to_num(rows - fill_values)]
            )
            return augmented.T @ augmented

        sums = collect_matrix_sum(df, array, len(fill_values), compute_gram_matrix)
        averages = sums / max(sums[0, 0], 1.0)
        shift = averages[0, 1:]
        return cls(
            round(sums[0, 0]),
            fill_values + shift,
            averages[1:, 1:] - np.outer(shift, shift),
        )

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.matrix))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix. No feature may be constant."""
        return self.matrix / np.outer(self.std, self.std)

    def subset(self, mask: np.ndarray) -> "Covariance":
        """Return the covariance of the features selected by the boolean `mask`."""
        return Covariance(self.n_rows, self.mean[mask], self.matrix[np.ix_(mask, mask)])

    def variance_inflation(
        self, spark: SparkSession, names: Sequence[str]
    ) -> DataFrame:
        """Compute `variance_inflation` without another scan. No feature may be constant."""
        return _build_vif_table(spark, names, self.n_rows, _compute_vifs(self))


def variance_inflation(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the `vif` of each `feature` and the intercept (const) over the `n` complete rows.

    The VIF is infinite for constant or perfectly collinear columns.
    """
    rows = drop_missing(df, names).select(finite_array(names).alias("packed"))
    column_stats = (
        melt_array(rows, "packed").groupBy("feature_no").agg(*moment_columns("value"))
    )
    moments = sorted(collect_bounded(column_stats, len(names), "columns"))
    if not moments:
        return _build_vif_table(
            df.sparkSession, names, 0, np.full(len(names) + 1, np.nan)
        )

    means = np.array([column.mean for column in moments])
    has_variance = np.array([column.min_value < column.max_value for column in moments])
    vifs = np.full(len(names) + 1, np.inf)
    covariance = Covariance.of(rows, "packed", means).subset(has_variance)
    vifs[np.append(has_variance, True)] = _compute_vifs(covariance)
    if means[~has_variance].any():
        vifs[-1] = np.inf
    return _build_vif_table(df.sparkSession, names, moments[0].n, vifs)


def _build_vif_table(
    spark: SparkSession, names: Sequence[str], n: int, vifs: np.ndarray
) -> DataFrame:
    reported_vifs = np.where(vifs > MAX_VIF, np.inf, np.maximum(vifs, 1.0)).tolist()
    rows = [
        (name, n, vif if n else None)
        for name, vif in zip([*names, "const"], reported_vifs)
    ]
    table = create_local_dataframe(spark, rows, "feature string, n bigint, vif double")
    return table.withColumn("severe", F.col("vif") >= SEVERE_VIF_THRESHOLD)


def _compute_vifs(covariance: Covariance) -> np.ndarray:
    """Return the diagonal of the inverse correlation matrix, followed by the intercept's VIF.

    A zero eigenvalue indicates perfect collinearity; every term involved gets an infinite VIF.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance.correlation)
    is_zero = eigenvalues < _RELATIVE_ROUNDING_TOLERANCE
    directions = np.vstack(
        [np.eye(len(eigenvectors)), covariance.mean / covariance.std]
    )
    weights = (directions @ eigenvectors) ** 2
    vifs = (weights[:, ~is_zero] / eigenvalues[~is_zero]).sum(axis=1)
    vifs[-1] += 1.0
    is_collinear = weights[:, is_zero].sum(
        axis=1
    ) > _RELATIVE_ROUNDING_TOLERANCE * weights.sum(axis=1)
    return np.where(is_collinear, np.inf, vifs)
