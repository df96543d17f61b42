"""Principal component analysis (PCA) of standardized features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import dot
from tabulens.functions.scalars import EPSILON
from tabulens.operators.correlation import Covariance
from tabulens.runtime import create_local_dataframe

MAX_COMPONENTS = 50
VARIANCE_TARGET = 0.9


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit `axes`, one per row by descending variance, and their explained variance `ratios`."""

    ratios: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(
        cls, covariance: Covariance, n_components: int = MAX_COMPONENTS
    ) -> "PrincipalComponents":
        """Compute the components from a precomputed covariance, without rescanning the data.

        Each axis is oriented so that its largest loading is positive; ties use the first loading.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(covariance.correlation)
        ratios = eigenvalues[::-1][:n_components] / max(len(eigenvalues), 1)
        axes = eigenvectors.T[::-1][:n_components].copy()
        for axis in axes:
            is_largest = np.abs(axis) >= np.abs(axis).max() - EPSILON
            axis *= np.sign(axis[is_largest.argmax()])
        return cls(np.where(ratios < EPSILON, 0.0, ratios), axes)

    def explained_variance(
        self, spark: SparkSession, target: float = VARIANCE_TARGET
    ) -> DataFrame:
        """Return the explained and cumulative variance ratios for each 1-based `component`.

        `reaches_target` flags cumulative ratios of at least `target`.
        """
        component_numbers = range(1, len(self.ratios) + 1)
        rows = zip(
            component_numbers, self.ratios.tolist(), np.cumsum(self.ratios).tolist()
        )
        schema = "component int, explained_ratio double, cumulative_ratio double"
        table = create_local_dataframe(spark, rows, schema)
        return table.withColumn("reaches_target", F.col("cumulative_ratio") >= target)

    def coordinate(self, standardized: Column | str, component: int) -> Column:
        """Project a standardized row onto a 1-based component; null if it does not exist."""
        if component > len(self.axes):
            return F.lit(None).cast("double")
        return dot(standardized, self.axes[component - 1])
