"""Exact per-row SHAP values for tree models.

Uses the path-dependent TreeSHAP formulation of Lundberg et al. (2020): a row follows its own
branch at a split on a known feature, and at any other split both branches are weighted by cover.

SHAP values are additive over leaves. A leaf's contribution depends only on which features fail a
split condition on its path, so it is computed once per such bitmask and then looked up. Large
trees apply the same technique to small subtrees, so that each row costs one lookup per subtree
instead of one per leaf.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulens.functions.arrays import to_list_array, to_matrix
from tabulens.functions.scalars import EPSILON
from tabulens.models.ensemble import Tree, TreeModel

# The distinct features on a root-to-leaf path must fit in an integer bitmask.
MAX_PATH_FEATURES = 62

_LARGE_TREE_NODES = 256
_MAX_SMALL_SUBTREE_SPLITS = 16
# Each small subtree is evaluated once per batch, so large trees use batches of this many values.
_VALUES_AT_ONCE = 2**20
# Keys below this limit are deduplicated with a lookup table, and larger ones by sorting.
_TABLE_KEYS = 2**18


def _gauss_legendre(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature points and weights on [0, 1], exact for polynomial degree < 2 * size."""
    points, weights = np.polynomial.legendre.leggauss(size)
    return (points.reshape(-1, 1, 1) + 1) / 2, weights.reshape(-1, 1, 1) / 2


_QUADRATURE = {
    size: _gauss_legendre(size) for size in range(1, MAX_PATH_FEATURES // 2 + 1)
}


def attributions(model: TreeModel, features: Column | str = "features") -> Column:
    """Return SHAP values in feature order. Their sum plus `base_value` is the row's raw output."""

    def explain_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_model_shap_values(model, to_matrix(batch, len(model.features)))
        )

    def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            explain_batch,
            _coalesce_batches(batches, _VALUES_AT_ONCE // len(model.features)),
        )

    explain = (
        explain_batches if any(map(_is_large_tree, model.trees)) else explain_batch
    )
    return F.arrow_udf(explain, "array<double>")(features)


def _coalesce_batches(batches: Iterator[pa.Array], min_rows: int) -> Iterator[pa.Array]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _compute_model_shap_values(model: TreeModel, rows: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(rows.T)
    total = np.zeros(columns.shape)
    for tree in model.trees:
        subtrees = _find_small_subtrees(tree) if _is_large_tree(tree) else {}
        unique_rows, inverse = (
            [slice(None)] * 2
            if subtrees
            else _deduplicate_by_split_pattern(tree, columns)
        )
        if used_features := np.unique(tree.feature[~tree.is_leaf]).tolist():
            feature_values = {
                feature: columns[feature, unique_rows] for feature in used_features
            }
            root_mask = np.zeros(len(feature_values[used_features[0]]), np.int64)
            for feature, values in _compute_subtree_shap_values(
                tree, 0, feature_values, root_mask, {}, subtrees
            ).items():
                total[feature] += values[inverse]
    total *= model.tree_weight
    total[np.abs(total) <= EPSILON] = 0.0
    return total.T


def _is_large_tree(tree: Tree) -> bool:
    return len(tree.left) > _LARGE_TREE_NODES


def _find_small_subtrees(tree: Tree) -> dict[int, list[int]]:
    """Return the split nodes of each subtree with 1 to `_MAX_SMALL_SUBTREE_SPLITS`, by root."""
    left = tree.left.tolist()
    right = tree.right.tolist()
    splits_by_root = {}
    for node in np.concatenate(tree.levels()[::-1]).tolist():
        splits_by_root[node] = (
            [node, *splits_by_root[left[node]], *splits_by_root[right[node]]]
            if left[node] >= 0
            else []
        )
    return {
        node: splits
        for node, splits in splits_by_root.items()
        if 0 < len(splits) <= _MAX_SMALL_SUBTREE_SPLITS
    }


def _deduplicate_by_split_pattern(
    tree: Tree, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct pattern of split decisions, and the inverse indices."""
    patterns = np.zeros(columns.shape[1], np.int64)
    for n_splits, node in enumerate(np.flatnonzero(~tree.is_leaf), start=1):
        patterns = 2 * patterns + tree.goes_left(node, columns[tree.feature[node]])
        if n_splits % 32 == 0:
            patterns = np.unique(patterns, return_inverse=True)[1]
    return _deduplicate_keys(patterns)


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, and the inverse indices mapping each row to those."""
    keys = keys.astype(np.int64, copy=False)
    if (table_size := int(keys.view(np.uint64).max(initial=0)) + 1) > _TABLE_KEYS:
        keys, table_size = np.unique(keys, return_inverse=True)[1], len(keys)
    table = np.full(table_size, -1)
    table[keys] = np.arange(len(keys))
    unique_keys = np.flatnonzero(table >= 0)
    unique_rows = table[unique_keys]
    table[unique_keys] = np.arange(len(unique_keys))
    return unique_rows, table.take(keys)


def _compute_subtree_shap_values(
    tree: Tree,
    top: int,
    readings: Mapping[int, np.ndarray],
    turned_away: np.ndarray,
    cover_shares: dict[int, float],
    subtrees: Mapping[int, list[int]],
) -> dict[int, np.ndarray]:
    """Compute the SHAP contributions of the subtree rooted at `top` for each feature in `readings`.

    `cover_shares` holds the cover fraction of each feature on the path so far. `turned_away` is a
    per-row bitmask in which bit i is set if the i-th of those features fails a split on that path.
    """
    values = {feature: np.zeros(len(turned_away)) for feature in readings}
    split_cache = {}

    def goes_left(node: int) -> np.ndarray:
        key = tree.feature[node], tree.split_value[node], tree.missing_left[node]
        if key not in split_cache:
            split_cache[key] = np.packbits(
                tree.goes_left(node, readings[tree.feature[node]])
            )
        return np.unpackbits(split_cache[key], count=len(turned_away)).view(bool)

    def add_subtree(
        node: int, turned_away: np.ndarray, cover_shares: dict[int, float]
    ) -> None:
        patterns = np.zeros(len(turned_away), np.uint16)
        for split in subtrees[node]:
            patterns += patterns
            patterns += goes_left(split)
        unique_rows, inverse = _deduplicate_keys(
            _deduplicate_keys(patterns)[1] << len(cover_shares) | turned_away
        )
        used_features = {*cover_shares, *tree.feature[subtrees[node]].tolist()}
        feature_values = {
            feature: readings[feature].take(unique_rows) for feature in used_features
        }
        terms = _compute_subtree_shap_values(
            tree, node, feature_values, turned_away[unique_rows], cover_shares, {}
        )
        for feature_idx, term in terms.items():
            values[feature_idx] += term.take(inverse)

    def visit(
        node: int, turned_away: np.ndarray, cover_shares: dict[int, float]
    ) -> None:
        feature = int(tree.feature[node])
        if feature < 0:
            fractions = np.array(list(cover_shares.values()))
            for feature_idx, term in zip(
                cover_shares, _leaf_values(tree.value[node], fractions, turned_away)
            ):
                values[feature_idx] += term
        elif (
            node in subtrees
            and len(cover_shares) + _MAX_SMALL_SUBTREE_SPLITS <= MAX_PATH_FEATURES
        ):
            add_subtree(node, turned_away, cover_shares)
        else:
            is_left = tree.goes_left(node, readings[feature])
            for child, is_off_path in (
                (tree.right[node], is_left),
                (tree.left[node], ~is_left),
            ):
                fraction = (
                    cover_shares.get(feature, 1.0)
                    * tree.cover[child]
                    / tree.cover[node]
                )
                path = cover_shares | {feature: fraction}
                stack.append(
                    (
                        child,
                        turned_away | is_off_path * (1 << list(path).index(feature)),
                        path,
                    )
                )

    stack = [(top, turned_away, cover_shares)]
    while stack:
        visit(*stack.pop())
    return values


def _leaf_values(
    value: float, cover_shares: np.ndarray, turned_away: np.ndarray
) -> np.ndarray:
    """Compute a leaf's SHAP contributions, indexed by path feature and row.

    A Shapley value is the integral over t in [0, 1] of a feature's expected marginal contribution
    when each other feature is known with probability t (Owen 1972). Here it is a polynomial in t
    that is integrated.
    """
    n_features = len(cover_shares)
    if n_features > MAX_PATH_FEATURES:
        raise ValueError(
            f"Cannot explain a path over more than {MAX_PATH_FEATURES} features."
        )
    use_lookup = 2**n_features <= len(turned_away)
    patterns = np.arange(2**n_features) if use_lookup else turned_away
    one_fractions = 1 - ((patterns >> np.arange(n_features)[:, np.newaxis]) & 1)
    zero_fractions = cover_shares[:, np.newaxis]

    t, weights = _QUADRATURE[(n_features + 1) // 2]
    path_probs = zero_fractions + t * (one_fractions - zero_fractions)
    integrals = (weights * path_probs.prod(axis=1, keepdims=True) / path_probs).sum(
        axis=0
    )
    contributions = value * (one_fractions - zero_fractions) * integrals
    return contributions.take(turned_away, axis=1) if use_lookup else contributions
