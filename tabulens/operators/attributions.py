"""Data preparation for feature attribution plots.

Input rows have `features` and `attributions` arrays, both in the order of `names`.
Ties in magnitude are broken by that order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulens.functions.arrays import literal_array, get_name_at, cumulative_sums
from tabulens.functions.scalars import EPSILON, equal_width_bin
from tabulens.operators.ordering import top_k
from tabulens.operators.profile import reindex_by_feature
from tabulens.operators.quantiles import summarize
from tabulens.operators.selection import melt_array
from tabulens.runtime import Lookup

TOP_FEATURES = 20
WATERFALL_BARS = 15

_SORT_BY_MAGNITUDE_SQL = (
    "sort_array(transform(attributions,"
    " (own, i) -> named_struct('order', -abs(own), 'feature_no', i, 'attribution', own)))"
)


def explode_attributions(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode to rows of `keep_cols`, `feature_no`, `feature_value` and `attribution`."""
    pairs = melt_array(df, "arrays_zip(features, attributions)", keep_cols)
    return pairs.select(
        *keep_cols,
        "feature_no",
        F.expr("value.features AS feature_value"),
        F.expr("value.attributions AS attribution"),
    )


def importance(
    df: DataFrame, names: Sequence[str], top: int | None = None
) -> DataFrame:
    """Return each `feature` with its `importance` (mean absolute attribution) and `rank`."""
    grouped = melt_array(df, "attributions").groupBy("feature_no")
    means = reindex_by_feature(
        grouped.agg(F.expr("avg(abs(value)) AS importance")), names
    )
    ranked = top_k(means, [F.desc("importance"), "feature_no"], top or len(names))
    return ranked.select("feature", "importance", "rank")


def summary_by_value(
    df: DataFrame, names: Sequence[str], top: int = TOP_FEATURES, bins: int = 10
) -> DataFrame:
    """Summarize the top features' attributions by value `bin`, with missing values in bin -1.

    The input is scanned several times, so pass a stored or materialized table.
    """
    exploded = explode_attributions(df)
    feature_stats = exploded.groupBy("feature_no").agg(
        F.expr("avg(abs(attribution)) AS importance"),
        F.expr("min(feature_value) AS lowest"),
        F.expr("max(feature_value) AS highest"),
    )
    top_features = Lookup.of(
        top_k(feature_stats, [F.desc("importance"), "feature_no"], top)
    )
    bin_idx = equal_width_bin(
        F.col("feature_value"), F.col("lowest"), F.col("highest"), bins
    )
    binned = top_features.attach(exploded, ["feature_no"]).withColumn(
        "bin", F.coalesce(bin_idx, F.lit(-1))
    )
    stats = summarize(
        binned, ["feature_no", "rank", "bin"], "attribution", {"median": 0.5}
    )
    return stats.select(
        get_name_at(names, "feature_no").alias("feature"),
        "bin",
        "rank",
        "n",
        F.expr("mean AS mean_attribution"),
        F.expr("min_value AS min_attribution"),
        F.expr("median AS median_attribution"),
        F.expr("max_value AS max_attribution"),
    )


def waterfalls(
    df: DataFrame,
    names: Sequence[str],
    base_value: float,
    keep_cols: Sequence[str],
    max_bars: int = WATERFALL_BARS,
) -> DataFrame:
    """Compute each row's waterfall from the base value (last `step`) to the raw output (step 1).

    Steps are ordered by descending absolute attribution. If there are more than `max_bars`
    features, the last step aggregates the remainder under the name "other".
    """
    n_shown = len(names) if len(names) <= max_bars else max_bars - 1
    steps = f"slice(ranked, 1, {n_shown})"
    if n_shown < len(names):
        remainder = f"slice(ranked.attribution, {n_shown + 1}, {len(names)})"
        total = f"aggregate({remainder}, 0D, (total, term) -> total + term)"
        other = f"named_struct('order', 0D, 'feature_no', {len(names)}, 'attribution', {total})"
        steps = f"concat({steps}, array({other}))"
    return (
        df.withColumn("ranked", F.expr(_SORT_BY_MAGNITUDE_SQL))
        .withColumn("path", F.expr(f"reverse({steps})"))
        .withColumn("climbed", cumulative_sums("path.attribution", base_value))
        .select(
            *keep_cols,
            "features",
            "climbed",
            F.expr("posexplode_outer(path) AS (taken, bar)"),
        )
        .select(
            *keep_cols,
            F.expr(f"{min(max_bars, len(names))} - taken AS step"),
            get_name_at([*names, "other"], F.col("bar.feature_no")).alias("feature"),
            F.expr("get(features, bar.feature_no) AS feature_value"),
            "bar.attribution",
            F.expr("climbed[taken] AS start_value"),
            F.expr("climbed[taken + 1] AS end_value"),
        )
    )


def compute_force_plot_data(
    df: DataFrame,
    names: Sequence[str],
    keep_cols: Sequence[str],
    positive_label: str = "up",
    negative_label: str = "down",
) -> DataFrame:
    """Return the contributing `features`, `running` sums and `total` per row and `direction`."""
    names_array = literal_array(names, "string")
    same_sign_sql = f"filter(ranked, entry -> sign * entry.attribution > {EPSILON}D)"
    return (
        df.select(*keep_cols, F.expr(f"{_SORT_BY_MAGNITUDE_SQL} AS ranked"))
        .withColumn("sign", F.expr("explode(array(1, -1))"))
        .withColumn("pushing", F.expr(same_sign_sql))
        .withColumn("sums", cumulative_sums("pushing.attribution"))
        .select(
            *keep_cols,
            F.when(F.col("sign") > 0, positive_label)
            .otherwise(negative_label)
            .alias("direction"),
            F.transform("pushing.feature_no", lambda i: F.get(names_array, i)).alias(
                "features"
            ),
            F.expr("slice(sums, 2, size(sums)) AS running"),
            F.expr("element_at(sums, -1) AS total"),
        )
    )


def summarize_top_features(
    df: DataFrame, names: Sequence[str], n_shown: int = WATERFALL_BARS - 1
) -> DataFrame:
    """Summarize waterfall and force plot data in one output row per input row.

    `features`, `feature_values` and `attributions` list the top `n_shown` by magnitude, and
    `other` sums the rest. `upward` and `downward` sum all positive and all negative attributions.
    """
    names_array = literal_array(names, "string")
    top_features = F.slice("ranked", 1, n_shown)

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    columns = {
        "features": F.transform(
            top_features["feature_no"], lambda i: F.get(names_array, i)
        ),
        "feature_values": F.transform(
            top_features["feature_no"], lambda i: F.get("inputs", i)
        ),
        "attributions": top_features["attribution"],
        "other": sum_array(F.slice("ranked.attribution", n_shown + 1, len(names))),
        "upward": sum_array(F.filter("attributions", lambda x: x > 0)),
        "downward": sum_array(F.filter("attributions", lambda x: x < 0)),
    }
    ranked = df.withColumns(
        {"ranked": F.expr(_SORT_BY_MAGNITUDE_SQL), "inputs": F.col("features")}
    )
    return ranked.withColumns(columns).drop("ranked", "inputs")


def top_positive_feature(names: Sequence[str]) -> Column:
    """Return the feature with the row's highest attribution, or null if none is positive."""
    position = F.expr("int(array_position(attributions, array_max(attributions))) - 1")
    return F.when(F.array_max("attributions") > EPSILON, get_name_at(names, position))


def expand_to_both_classes(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Expand positive-class `prob`, `base_value` and `attributions` to one row per `outcome`."""
    return df.select(
        *keep_cols,
        F.expr(
            "stack(2, 1, prob, base_value, attributions,"
            " 0, 1 - prob, 1 - base_value, transform(attributions, own -> 0D - own))"
            " AS (outcome, prob, base_value, attributions)"
        ),
    )
