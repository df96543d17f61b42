"""Per-group evaluation metrics, computed from a scored DataFrame without the model.

Classification inputs have a `label` of 0 or 1, where 1 is the positive class. A metric is 0 when
its denominator is zero.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulens.functions.arrays import to_list_array
from tabulens.functions.draws import DEFAULT_SEED, random_sort_key
from tabulens.functions.scalars import exact_ratio, finite

RECALL_TARGET = 0.95
BOOTSTRAP_RESAMPLES = 1_000
CONFIDENCE_LEVEL = 0.95

METRIC_NAMES = ("precision", "recall", "f1")
IS_PREDICTED_POSITIVE = "prob >= threshold"


def regression_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mean_residual`, `mae` and `r2` over rows where both columns are finite.

    Residuals are actual minus predicted. `r2` is null if the actual values are all equal.
    """
    residual = finite(actual_col) - finite(predicted_col)
    residuals_df = df.select(
        *by, finite(actual_col).alias("_y"), residual.alias("_e")
    ).dropna()
    return residuals_df.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(_e) AS mean_residual"),
        F.expr("avg(abs(_e)) AS mae"),
        F.expr(
            "if(min(_y) < max(_y), 1 - try_divide(avg(_e * _e), var_pop(_y)), NULL) AS r2"
        ),
    )


def confusion_columns(is_positive: str = IS_PREDICTED_POSITIVE) -> list[Column]:
    """Return `tp`, `fp`, `fn` and `tn` aggregates, given a SQL condition that predicts label 1."""
    return [
        F.expr(f"count_if(label = 1 AND ({is_positive})) AS tp"),
        F.expr(f"count_if(label = 0 AND ({is_positive})) AS fp"),
        F.expr(f"count_if(label = 1 AND NOT ({is_positive})) AS fn"),
        F.expr(f"count_if(label = 0 AND NOT ({is_positive})) AS tn"),
    ]


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), is_positive: str = IS_PREDICTED_POSITIVE
) -> DataFrame:
    """Aggregate `confusion_columns` per group, as input to the threshold-based metrics."""
    return df.groupBy(*by).agg(*confusion_columns(is_positive))


def _build_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "recall": f"coalesce(try_divide({tp}, {tp} + {fn}), 0D)",
        "precision": f"coalesce(try_divide({tp}, {tp} + {fp}), 0D)",
        "f1": f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0D)",
    }


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the positive class's `recall`, `precision` and `f1` to confusion counts."""
    return counts_df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in _build_metric_exprs("tp", "fp", "fn").items()
        }
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions, computed from confusion counts."""
    return F.expr("coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0D)")


def f1_sort_key() -> Column:
    """Return an F1 sort key from confusion counts that distinguishes any two unequal scores."""
    return exact_ratio(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with `actual`, `predicted` and `n`."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return counts_df.select(*by, F.expr(stack_expr))


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics and `support` per `entry`, plus overall `accuracy`, from confusion counts.

    The entries are classes 0 and 1, their macro average and their support-weighted average.
    """
    metrics_0 = _build_metric_exprs("tn", "fn", "fp")
    metrics_1 = _build_metric_exprs("tp", "fp", "fn")
    n_0 = "(tn + fp)"
    n_1 = "(tp + fn)"
    total = "(tn + fp + tp + fn)"
    macro = {m: f"({metrics_0[m]} + {metrics_1[m]}) / 2" for m in METRIC_NAMES}
    weighted = {
        m: f"coalesce(try_divide({n_0} * {metrics_0[m]} + {n_1} * {metrics_1[m]}, {total}), 0D)"
        for m in METRIC_NAMES
    }
    entries = [
        ("0", metrics_0, n_0),
        ("1", metrics_1, n_1),
        ("macro_avg", macro, total),
        ("weighted_avg", weighted, total),
    ]
    stack_args = ", ".join(
        f"'{entry}', {', '.join(metrics[m] for m in METRIC_NAMES)}, {support}"
        for entry, metrics, support in entries
    )
    stack_expr = F.expr(
        f"stack(4, {stack_args}) AS (entry, {', '.join(METRIC_NAMES)}, support)"
    )
    return counts_df.select(*by, stack_expr, accuracy().alias("accuracy"))


def bootstrap_intervals(
    counts_df: DataFrame,
    by: Sequence[str] = (),
    num_resamples: int = BOOTSTRAP_RESAMPLES,
    confidence: float = CONFIDENCE_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the bootstrap mean and percentile interval of recall and F1 from confusion counts.

    Sampling N rows with replacement gives multinomial confusion counts, so the counts are sampled
    directly without rescanning the data. Resamples with no positive rows are skipped; `n_boot` is
    the number of resamples used.
    """

    @F.arrow_udf("array<array<bigint>>")
    def resample(group_counts: pa.Array, seeds: pa.Array) -> pa.Array:
        samples = np.zeros((len(group_counts), num_resamples, 4), np.int64)
        for i, (counts, group_seed) in enumerate(
            zip(group_counts.to_pylist(), seeds.to_pylist())
        ):
            if num_rows := sum(counts):
                rng = np.random.default_rng(group_seed % 2**64)
                samples[i] = rng.multinomial(
                    num_rows, np.divide(counts, num_rows), num_resamples
                )
        offsets = np.arange(len(group_counts) + 1, dtype=np.int32) * num_resamples
        return pa.ListArray.from_arrays(offsets, to_list_array(samples.reshape(-1, 4)))

    draws = resample(
        F.array("tp", "fp", "fn", "tn"), random_sort_key("bootstrap", seed, *by)
    )
    count_cols = {name: F.get("draw", i) for i, name in enumerate(["tp", "fp", "fn"])}
    replicates_df = counts_df.select(*by, F.explode(draws).alias("draw")).withColumns(
        count_cols
    )

    tail_prob = (1 - confidence) / 2
    valid_filter = "FILTER (WHERE tp + fn > 0)"
    agg_exprs = [F.expr(f"int(count(*) {valid_filter}) AS n_boot")]
    for metric in ("recall", "f1"):
        agg_exprs += [
            F.expr(f"avg({metric}) {valid_filter} AS {metric}_mean"),
            F.expr(
                f"percentile({metric}, {tail_prob!r}D) {valid_filter} AS {metric}_low"
            ),
            F.expr(
                f"percentile({metric}, {1 - tail_prob!r}D) {valid_filter} AS {metric}_high"
            ),
        ]
    return with_classification_metrics(replicates_df).groupBy(*by).agg(*agg_exprs)


def select_best_models(
    counts_df: DataFrame,
    by: Sequence[str],
    tie_breakers: Sequence[str],
    recall_target: float = RECALL_TARGET,
) -> DataFrame:
    """Select each group's highest-F1 row with `target_met`, falling back to the highest recall."""
    metrics_df = with_classification_metrics(counts_df).withColumn(
        "target_met", F.col("recall") >= recall_target
    )
    score = F.when(F.col("target_met"), f1_sort_key()).otherwise(
        exact_ratio(F.col("tp"), F.expr("tp + fn"))
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc("target_met"), score.desc(), *tie_breakers
    )
    ranked_df = metrics_df.withColumn("_place", F.row_number().over(rank_window))
    return ranked_df.where("_place = 1").drop("_place")
