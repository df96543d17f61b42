"""Feature selection that drops sparse, constant and highly correlated features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabulens.operators.correlation import Covariance
from tabulens.operators.feature_summary import FeatureSummary
from tabulens.operators.scaling import Scaling
from tabulens.runtime import create_local_dataframe

MAX_MISSING_FRACTION = 0.5
MAX_CORRELATION = 0.95

# Rules are applied in this order. Each name is also the `verdict` of the features it drops.
PRUNING_RULES = ("sparse", "constant", "correlated")


class PruningDecision(NamedTuple):
    """Why a feature was kept or dropped. `partner` is the first highly correlated feature."""

    feature: str
    verdict: str
    fill_value: float | None = None
    partner: str | None = None


@dataclass(frozen=True)
class Pruning:
    """Per-feature pruning decisions, with the `scaling` and `covariance` of retained features."""

    verdicts: tuple[PruningDecision, ...]
    scaling: Scaling
    covariance: Covariance

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        array_col: str,
        names: Sequence[str],
        max_missing_fraction: float = MAX_MISSING_FRACTION,
        max_correlation: float = MAX_CORRELATION,
    ) -> "Pruning":
        """Determine which features of an array column to retain.

        A feature is sparse if its missing fraction exceeds `max_missing_fraction`, and constant if
        it has at most one distinct value. The remaining features are median-imputed. Each is marked
        correlated if its absolute correlation with any earlier one exceeds `max_correlation`, even
        if that earlier feature is also dropped as correlated.
        """
        summary = FeatureSummary.of(df, array_col, names)
        sparse_mask = summary.n_missing > max_missing_fraction * summary.n_rows
        candidate_indices = np.flatnonzero(~sparse_mask & ~summary.is_constant)
        scaling = Scaling.from_summary(summary).restricted_to(
            [names[i] for i in candidate_indices]
        )

        covariance = Covariance.of(
            df, scaling.chosen(array_col), summary.median[candidate_indices]
        )
        correlated_mask = np.tril(
            np.abs(covariance.correlation) > max_correlation, k=-1
        )

        decisions = [
            PruningDecision(name, "sparse" if is_sparse else "constant")
            for name, is_sparse in zip(names, sparse_mask)
        ]
        for entry, is_correlated in zip(scaling.features, correlated_mask):
            correlated_with = (
                names[candidate_indices[is_correlated.argmax()]]
                if is_correlated.any()
                else None
            )
            verdict = "kept" if correlated_with is None else "correlated"
            decisions[entry.position] = PruningDecision(
                entry.feature, verdict, entry.median, correlated_with
            )

        retained_features = [
            decision.feature for decision in decisions if decision.verdict == "kept"
        ]
        retained_covariance = covariance.subset(~correlated_mask.any(axis=1))
        return cls(
            tuple(decisions),
            scaling.restricted_to(retained_features),
            retained_covariance,
        )

    def audit(self, spark: SparkSession) -> DataFrame:
        """Return the pruning decisions as a DataFrame."""
        schema = "feature string, verdict string, fill_value double, partner string"
        return create_local_dataframe(spark, self.verdicts, schema)

    def funnel(self, spark: SparkSession) -> DataFrame:
        """Return dropped and remaining feature counts per rule, starting with a `raw` step."""
        num_remaining = len(self.verdicts)
        steps = [(0, "raw", 0, num_remaining)]
        for step, rule in enumerate(PRUNING_RULES, start=1):
            num_dropped = sum(decision.verdict == rule for decision in self.verdicts)
            num_remaining -= num_dropped
            steps.append((step, rule, num_dropped, num_remaining))
        return create_local_dataframe(
            spark, steps, "step int, rule string, n_dropped int, n_remaining int"
        )
