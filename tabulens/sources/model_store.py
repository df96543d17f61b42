"""Save and load tree models as two tables, `stored_models` and `tree_nodes`.

Models trained by this library and externally trained models share this format, so the same jobs
can score, explain and query both.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulens.models.ensemble import MAX_NODES, TreeModel, trees_from_nodes
from tabulens.runtime import collect_bounded, create_local_dataframe
from tabulens.sources.tables import ResultFolder, table_path

MODELS_SCHEMA = (
    "model string, dataset string, kind string, intercept double, threshold double,"
    " features array<string>"
)
NODES_SCHEMA = (
    "node_id bigint, model string, tree_no int, node_no int, feature string, split_value double,"
    " missing_left boolean, left_no int, right_no int, leaf_value double, cover double, gain double"
)


def read_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the `stored_models` and `tree_nodes` tables from `folder`."""
    return (
        spark.read.schema(MODELS_SCHEMA).parquet(table_path(folder, "stored_models")),
        spark.read.schema(NODES_SCHEMA).parquet(table_path(folder, "tree_nodes")),
    )


def load_model(spark: SparkSession, folder: str, name: str) -> TreeModel:
    """Load the named model from `folder` for scoring and explanation."""
    models, nodes = read_model_tables(spark, folder)
    model_rows = collect_bounded(
        models.where(F.col("model") == name), 1, f"models named {name}"
    )
    if not model_rows:
        raise ValueError(f"{folder} holds no model named {name}.")
    return model_from_tables(model_rows[0], nodes)


def model_from_tables(row: Row, all_nodes: DataFrame) -> TreeModel:
    """Build a model from a `stored_models` row and its nodes in `tree_nodes`."""
    nodes = all_nodes.where(F.col("model") == row.model).limit(MAX_NODES + 1).toArrow()
    feature_indices = pc.index_in(nodes["feature"], pa.array(row.features, pa.string()))
    indexed_nodes = nodes.append_column("feature_no", feature_indices.fill_null(-1))
    trees = trees_from_nodes(indexed_nodes.append_column("value", nodes["leaf_value"]))
    features = tuple(row.features)
    return TreeModel(
        row.kind, features, trees, row.intercept, row.threshold, row.model, row.dataset
    )


def models_to_tables(
    spark: SparkSession, models: Sequence[TreeModel]
) -> tuple[DataFrame, DataFrame]:
    """Convert uniquely named models to the `stored_models` and `tree_nodes` tables."""
    rows = [
        (m.name, m.dataset, m.kind, m.intercept, m.threshold, m.features)
        for m in models
    ]
    nodes = pa.concat_tables(map(_build_node_table, models))
    indexed_nodes = nodes.add_column(
        0, "node_id", pa.array(np.arange(1, nodes.num_rows + 1))
    )
    return create_local_dataframe(spark, rows, MODELS_SCHEMA), spark.createDataFrame(
        indexed_nodes, NODES_SCHEMA
    )


def get_model_folder(output_dir: str) -> str:
    """Return a job's model subfolder, kept separate to avoid overwriting a data folder's models."""
    return f"{str(output_dir).rstrip('/')}/model"


def save_model(output: ResultFolder, model: TreeModel) -> TreeModel:
    """Save `model` under `get_model_folder(output.path)` and return the reloaded copy."""
    folder = ResultFolder(output.spark, get_model_folder(output.path))
    models, nodes = models_to_tables(folder.spark, [model])
    folder.write_all({"stored_models": models, "tree_nodes": nodes})
    return load_model(folder.spark, folder.path, model.name)


def _build_node_table(model: TreeModel) -> pa.Table:
    def concat_field(field: str) -> np.ndarray:
        return np.concatenate([getattr(tree, field) for tree in model.trees])

    node_counts = [len(tree.value) for tree in model.trees]
    is_leaf = concat_field("is_leaf")
    return pa.table(
        {
            "model": pa.repeat(model.name, sum(node_counts)),
            "tree_no": np.repeat(np.arange(len(node_counts)), node_counts),
            "node_no": np.concatenate([np.arange(count) for count in node_counts]),
            "feature": pa.array(["", *model.features]).take(
                concat_field("feature") + 1
            ),
            "split_value": np.where(is_leaf, 0.0, concat_field("split_value")),
            "missing_left": concat_field("missing_left") & ~is_leaf,
            "left_no": concat_field("left"),
            "right_no": concat_field("right"),
            "leaf_value": np.where(is_leaf, concat_field("value"), 0.0),
            "cover": concat_field("cover"),
            "gain": np.where(is_leaf, 0.0, concat_field("gain")),
        }
    )
