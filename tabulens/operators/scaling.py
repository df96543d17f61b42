"""Median imputation and feature standardization, fitted once and applied to any DataFrame."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array
from tabulens.functions.scalars import snap_to_zero
from tabulens.operators.feature_summary import FeatureSummary
from tabulens.runtime import MAX_FEATURES, collect_bounded, create_local_dataframe

_ZERO_TOLERANCE = 1e-9


class FeatureScale(NamedTuple):
    """Statistics for the feature at `position` in the raw array. Constant features have scale 0."""

    position: int
    feature: str
    median: float | None
    mean: float | None
    scale: float


@dataclass(frozen=True)
class Scaling:
    """Medians, means and population standard deviations for selected features of a raw array.

    The generated expressions are stateless and need no shuffle, so they also support streaming.
    """

    features: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, array_column: str, names: Sequence[str]) -> "Scaling":
        """Fit scaling parameters for every array element, using `names` as the feature names."""
        return cls.from_summary(FeatureSummary.of(df, array_column, names))

    @classmethod
    def from_summary(cls, summary: FeatureSummary) -> "Scaling":
        def nan_to_none(value: float) -> float | None:
            return None if math.isnan(value) else float(value)

        means, stddevs = summary.moments_after_filling()
        return cls(
            tuple(
                FeatureScale(
                    position,
                    name,
                    nan_to_none(summary.median[position]),
                    nan_to_none(means[position]),
                    0.0 if summary.is_constant[position] else float(stddevs[position]),
                )
                for position, name in enumerate(summary.names)
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaling":
        rows = collect_bounded(
            df.select(*FeatureScale._fields), MAX_FEATURES, "features"
        )
        return cls(tuple(sorted(FeatureScale(*row) for row in rows)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = (
            "position int, feature string, median double, mean double, scale double"
        )
        return create_local_dataframe(spark, self.features, schema)

    @property
    def names(self) -> list[str]:
        return [stats.feature for stats in self.features]

    def restricted_to(self, names: Sequence[str]) -> "Scaling":
        """Return a Scaling for only the named features, preserving their raw array order."""
        selected_names = set(names)
        return Scaling(
            tuple(stats for stats in self.features if stats.feature in selected_names)
        )

    def chosen(self, array_column: Column | str) -> Column:
        """Extract the selected features from a raw array without imputing or scaling them."""
        positions = {stats.position for stats in self.features}
        mask = [
            position in positions for position in range(max(positions, default=-1) + 1)
        ]
        is_selected = literal_array(mask, "boolean")
        return F.filter(array_column, lambda _, position: F.get(is_selected, position))

    def filled(self, array_column: Column | str) -> Column:
        """Extract the selected features and impute nulls with each feature's median."""
        medians = literal_array([stats.median for stats in self.features], "double")
        return F.zip_with(
            self.chosen(array_column), medians, lambda x, median: F.coalesce(x, median)
        )

    def standardized(self, array_column: Column | str) -> Column:
        """Standardize the imputed features to z-scores. Constant features become 0."""
        feature_stats = literal_array(
            [{"mean": stats.mean, "scale": stats.scale} for stats in self.features],
            "struct<mean:double,scale:double>",
        )

        def standardize(value: Column, stats: Column) -> Column:
            scaled = snap_to_zero(
                (value - stats["mean"]) / stats["scale"], _ZERO_TOLERANCE
            )
            return F.when(stats["scale"] > 0, scaled).otherwise(0.0)

        return F.zip_with(self.filled(array_column), feature_stats, standardize)
