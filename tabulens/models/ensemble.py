"""Fitted tree ensembles stored as NumPy arrays, small enough to serialize with every task."""

from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa

# About 100 MB of arrays. Larger models are rejected rather than sent to the executors.
MAX_NODES = 2_000_000

BOOSTED_REGRESSOR = "boosted_regressor"
BOOSTED_CLASSIFIER = "boosted_classifier"
FOREST_CLASSIFIER = "forest_classifier"


@dataclass(frozen=True)
class Tree:
    """A decision tree as parallel arrays indexed by node, with the root at index 0.

    For leaves, `feature`, `left` and `right` are -1.
    """

    feature: np.ndarray
    split_value: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left < 0

    def goes_left(self, node: int | np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each feature value goes to the node's left child. NaN means missing."""
        return (values <= self.split_value[node]) | (
            np.isnan(values) & self.missing_left[node]
        )

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted leaf value for each row of a feature matrix."""
        node = np.zeros(len(features), np.intp)
        active_rows = np.arange(len(features))
        while len(active_rows := active_rows[self.left[node[active_rows]] >= 0]):
            current = node[active_rows]
            goes_left = self.goes_left(
                current, features[active_rows, self.feature[current]]
            )
            node[active_rows] = np.where(
                goes_left, self.left[current], self.right[current]
            )
        return self.value[node]

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth."""
        levels = [np.array([0])]
        while len(splits := levels[-1][self.left[levels[-1]] >= 0]):
            levels.append(np.concatenate([self.left[splits], self.right[splits]]))
        return levels

    def cut_at(self, depth: int) -> "Tree":
        """Return the tree truncated to `depth`. Internal nodes must also have values."""
        levels = self.levels()
        if len(levels) <= depth + 1:
            return self
        retained_nodes = np.sort(np.concatenate(levels[: depth + 1]))
        truncated = Tree(
            *(getattr(self, field.name)[retained_nodes] for field in fields(self))
        )
        is_leaf = truncated.is_leaf | np.isin(retained_nodes, levels[depth])
        return replace(
            truncated,
            feature=np.where(is_leaf, -1, truncated.feature),
            left=np.where(is_leaf, -1, np.searchsorted(retained_nodes, truncated.left)),
            right=np.where(
                is_leaf, -1, np.searchsorted(retained_nodes, truncated.right)
            ),
        )


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble over `features`.

    A forest's raw output is the mean of its trees' outputs, a probability. A boosted model's is
    their sum plus the `intercept`: the prediction for a regressor, or log-odds for a classifier.
    """

    kind: str
    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    intercept: float = 0.0
    threshold: float = 0.5
    name: str = "model"
    dataset: str = ""

    @property
    def tree_weight(self) -> float:
        return 1 / len(self.trees) if self.kind == FOREST_CLASSIFIER else 1.0

    @property
    def offset(self) -> float:
        return 0.0 if self.kind == FOREST_CLASSIFIER else self.intercept

    @property
    def base_value(self) -> float:
        """The expected raw output when no feature is known, with leaves weighted by cover."""
        means = (
            np.average(t.value[t.is_leaf], weights=t.cover[t.is_leaf])
            for t in self.trees
        )
        return float(self.offset + self.tree_weight * sum(means))


def trees_from_nodes(nodes: pa.Table) -> tuple[Tree, ...]:
    """Build trees from a node table in which splits reference their feature by `feature_no`."""
    if nodes.num_rows > MAX_NODES:
        raise ValueError(f"The model has more than {MAX_NODES} nodes.")
    sorted_nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    _, starts, sizes = np.unique(
        sorted_nodes["tree_no"], return_index=True, return_counts=True
    )
    return tuple(
        _tree_from_nodes(sorted_nodes.slice(*span)) for span in zip(starts, sizes)
    )


def _tree_from_nodes(nodes: pa.Table) -> Tree:
    def get_column(name: str) -> np.ndarray:
        return nodes[name].to_numpy()

    is_leaf = get_column("left_no") < 0
    if (get_column("feature_no")[~is_leaf] < 0).any():
        raise ValueError("A tree splits on a feature that its model does not list.")
    return Tree(
        feature=np.where(is_leaf, -1, get_column("feature_no")),
        split_value=get_column("split_value"),
        missing_left=get_column("missing_left"),
        left=np.where(
            is_leaf, -1, np.searchsorted(get_column("node_no"), get_column("left_no"))
        ),
        right=np.where(
            is_leaf, -1, np.searchsorted(get_column("node_no"), get_column("right_no"))
        ),
        value=get_column("value"),
        cover=get_column("cover"),
        gain=get_column("gain"),
    )
