"""Column expressions for scoring tree models. They need no shuffle and support streaming."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulens.functions.arrays import to_list_array, to_matrix
from tabulens.functions.scalars import as_column
from tabulens.functions.special import sigmoid
from tabulens.models.ensemble import BOOSTED_CLASSIFIER, FOREST_CLASSIFIER, TreeModel


def raw_output(model: TreeModel, features: Column | str = "features") -> Column:
    """Return the model's raw output for a feature array, treating nulls as missing values."""

    @F.arrow_udf("double")
    def sum_leaves(batch: pa.Array) -> pa.Array:
        rows = to_matrix(batch, len(model.features))
        total = sum((tree.outputs(rows) for tree in model.trees), np.zeros(len(rows)))
        return pa.array(model.offset + model.tree_weight * total)

    return sum_leaves(features)


def split_pattern(model: TreeModel, features: Column | str = "features") -> Column:
    """Bin features by split threshold. Rows with equal bins take the same branch at every split."""
    split_features = np.concatenate([tree.feature for tree in model.trees])
    thresholds = np.concatenate([tree.split_value for tree in model.trees])
    edges = [
        np.unique(thresholds[split_features == i]) for i in range(len(model.features))
    ]

    @F.arrow_udf("array<int>")
    def bin_features(batch: pa.Array) -> pa.Array:
        rows = to_matrix(batch, len(edges))
        bins = np.column_stack(list(map(np.searchsorted, edges, rows.T)))
        return to_list_array(np.where(np.isnan(rows), -1, bins).astype(np.int32))

    return bin_features(features)


def prediction(model: TreeModel, features: Column | str = "features") -> Column:
    """Return a regressor's predicted value or a classifier's positive-class probability."""
    raw = raw_output(model, features)
    return sigmoid(raw) if model.kind == BOOSTED_CLASSIFIER else raw


def predict_label(model: TreeModel, prob: Column | str = "prob") -> Column:
    """Return the predicted label. The threshold is exclusive for forests, otherwise inclusive."""
    prob = as_column(prob)
    is_forest = model.kind == FOREST_CLASSIFIER
    return (prob > model.threshold if is_forest else prob >= model.threshold).cast(
        "int"
    )
