"""Gain-based feature importance for tree models, with label permutation significance tests."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulens.models.ensemble import TreeModel
from tabulens.models.learners import TrainingSet, TreeLearner
from tabulens.operators.splitting import shuffled_labels
from tabulens.sources.model_store import models_to_tables

NULL_RUNS = 20
NULL_QUANTILE = 0.95


def gain_importance(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute `n_splits`, `importance` and `rank` per `model` and `feature` from the model tables.

    Importance is the mean gain of the feature's splits, normalized to sum to 1 per model.
    """
    features = models.selectExpr(
        "model", "posexplode(features) AS (feature_no, feature)"
    )
    splits = (
        nodes.where("left_no >= 0")
        .groupBy("model", "feature")
        .agg(F.expr("count(*) AS n_splits"), F.expr("avg(gain) AS score"))
    )
    scored = features.join(splits, ["model", "feature"], "left").fillna(
        0, ["n_splits", "score"]
    )
    model_window = Window.partitionBy("model")
    normalized = F.coalesce(
        F.try_divide("score", F.sum("score").over(model_window)), F.lit(0.0)
    )
    rank = F.row_number().over(model_window.orderBy(F.desc("importance"), "feature_no"))
    return scored.withColumn("importance", normalized).select(
        "model", "feature", "n_splits", "importance", rank.alias("rank")
    )


def null_importance(
    learner: TreeLearner,
    data: TrainingSet,
    n_runs: int = NULL_RUNS,
    model: TreeModel | None = None,
) -> DataFrame:
    """Compare a model's gain importances with those of models refitted on shuffled labels.

    A feature is significant if its `actual_importance` exceeds the 95th percentile of its
    `null_importances` (Altmann et al. 2010). Pass `model` to reuse a fit on the true labels.
    """
    spark = data.rows.sparkSession
    permutations = shuffled_labels(data.rows, "row_id", range(n_runs))
    fitted = learner.fit_each(
        data, permutations if model else [*permutations, F.col("label")]
    )
    models = [
        replace(null_model, name=str(run))
        for run, null_model in enumerate(fitted[:n_runs])
    ]
    models.append(replace(model or fitted[n_runs], name="actual"))
    sorted_runs_sql = (
        "sort_array(collect_list(struct(run, importance)) FILTER (WHERE run >= 0))"
    )
    importances = (
        gain_importance(*models_to_tables(spark, models))
        .withColumn("run", F.expr("try_cast(model AS int)"))
        .groupBy("feature")
        .agg(
            F.expr("max(importance) FILTER (WHERE run IS NULL) AS actual_importance"),
            F.expr(f"{sorted_runs_sql}.importance AS null_importances"),
        )
    )
    return compare_to_null_distribution(importances)


def compare_to_null_distribution(importances: DataFrame) -> DataFrame:
    """Add `null_95th_percentile`, and set `is_significant` if `actual_importance` exceeds it."""
    ordered = F.sort_array("null_importances")
    position = (F.size(ordered) - 1) * NULL_QUANTILE
    lower, upper = (
        F.get(ordered, fn(position).cast("int")) for fn in (F.floor, F.ceil)
    )
    percentile = lower + (upper - lower) * (position - F.floor(position))
    return importances.withColumn("null_95th_percentile", percentile).withColumn(
        "is_significant", F.expr("actual_importance > null_95th_percentile")
    )
