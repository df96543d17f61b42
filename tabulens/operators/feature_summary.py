"""Per-feature summary statistics used to fit the cleaning and scaling steps."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.operators.quantiles import summarize
from tabulens.operators.selection import melt_array
from tabulens.runtime import collect_bounded


@dataclass(frozen=True)
class FeatureSummary:
    """Statistics for each element of an array column. All-null features have NaN statistics."""

    names: tuple[str, ...]
    n_rows: int
    n_present: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    median: np.ndarray
    is_constant: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, array: str, names: Sequence[str]) -> "FeatureSummary":
        extra_aggs = {"n_rows": F.count("*"), "variance": F.var_pop("value")}
        stats = summarize(
            melt_array(df, array), ["feature_no"], "value", {"median": 0.5}, extra_aggs
        )
        rows = collect_bounded(stats, len(names), "features")

        def get_statistic(field: str) -> np.ndarray:
            values = np.full(len(names), np.nan)
            values[[row.feature_no for row in rows]] = np.array(
                [row[field] for row in rows], float
            )
            return values

        return cls(
            names=tuple(names),
            n_rows=max((row.n_rows for row in rows), default=0),
            n_present=np.nan_to_num(get_statistic("n")).astype(np.int64),
            mean=get_statistic("mean"),
            variance=get_statistic("variance"),
            median=get_statistic("median"),
            is_constant=~(get_statistic("min_value") < get_statistic("max_value")),
        )

    @property
    def n_missing(self) -> np.ndarray:
        return self.n_rows - self.n_present

    def moments_after_filling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and population std after median imputation, without another scan."""
        present_ratio = self.n_present / max(self.n_rows, 1)
        mean_offset = self.mean - self.median
        variance = present_ratio * (
            self.variance + (1 - present_ratio) * mean_offset**2
        )
        return self.median + present_ratio * mean_offset, np.sqrt(variance)
