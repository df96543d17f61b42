"""Histogram-based training of gradient-boosted trees, used by the tasks in `models.boosting`.

Gradients and weights are quantized to fixed-point integers before aggregation. All sums are
therefore exact, and the fitted tree does not depend on how rows are partitioned across tasks.

The log loss Hessian is at most a quarter of a row's weight. Using that bound, a node with gradient
G and weight W has the value -soft_threshold(G, l1) / (W/4 + l2).
"""

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BINS = 32
# Each row adds at most 2^14 in fixed point, so a block's gradient and weight sums fit in one int64.
MAX_BLOCK_ROWS = 2**17 - 1

_FIXED_POINT_BITS = 14
_HESSIAN_BOUND = 0.25


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters and random seed for `BoostedClassifier`."""

    trees: int
    max_depth: int
    learning_rate: float
    pos_weight: float
    child_weight: float
    row_share: float
    column_share: float
    l1: float
    l2: float
    seed: int

    @property
    def unit(self) -> float:
        """The fixed-point scale factor, i.e. the quantized value of a weight of 1."""
        return 2.0 ** (
            _FIXED_POINT_BITS - math.ceil(math.log2(max(self.pos_weight, 1)))
        )

    def prior(self, n_negative: int, n_positive: int) -> float:
        """Return the class-weighted prior log-odds, using a count of 0.5 for an absent class."""
        return math.log(self.pos_weight * (n_positive or 0.5) / (n_negative or 0.5))

    def draws(self, n_features: int) -> list[tuple[np.uint64, np.ndarray]]:
        """Return each tree's hash multiplier for row sampling and its sampled column indices."""
        rng = np.random.default_rng(self.seed)
        samples = rng.integers(0, 2**64, (self.trees, n_features + 1), np.uint64)
        columns = samples[:, 1:].argsort(axis=1)[
            :, : max(1, round(self.column_share * n_features))
        ]
        return list(zip(samples[:, 0] | np.uint64(1), np.sort(columns, axis=1)))


class BinnedTree(NamedTuple):
    """A tree that routes rows to `left`, or `left + 1` if bin > `last_bin`. Leaves self-loop."""

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray


# Maps each active run to its partial tree and the nodes that need histograms.
HistogramRequests = dict[int, tuple[BinnedTree, np.ndarray]]


class TrainingBlock:
    """Training state for a block of binned rows: labels, random `keys` and current log-odds."""

    def __init__(
        self, bins: np.ndarray, labels: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ):
        self.labels = labels
        self.keys = keys
        self.scores = scores
        self.by_column = np.ascontiguousarray(bins.T)
        self._rows = np.arange(len(bins))

    def start(
        self, params: BoostingParams, multiplier: np.uint64, columns: np.ndarray
    ) -> None:
        """Start a new tree: compute gradients, subsample rows and reset all rows to the root."""
        weights = np.rint(params.unit * np.array([1, params.pos_weight])).take(
            self.labels
        )
        gradients = np.rint(weights * (1 / (1 + np.exp(-self.scores)) - self.labels))
        self._terms = gradients.astype(np.int64) << 32 | weights.astype(np.int64)
        self._is_drawn = self.keys * multiplier >> 11 < int(params.row_share * 2**53)
        self._chosen, self._pairs = self.by_column[columns], None
        self.nodes = np.zeros(len(self.keys), np.intp)

    def descend(self, tree: BinnedTree) -> None:
        nodes = self.nodes
        row_bins = self.by_column.take(
            (tree.feature * len(nodes)).take(nodes) + self._rows
        )
        self.nodes = tree.left.take(nodes) + (row_bins > tree.last_bin.take(nodes))

    def histograms(self, tree: BinnedTree, node_ids: np.ndarray) -> np.ndarray:
        """Return packed cumulative histograms of the sampled rows, by node, bin and column."""
        slots = np.full(len(tree.left), -1)
        slots[node_ids] = np.arange(len(node_ids))
        slots = slots.take(self.nodes)
        rows = np.flatnonzero((slots >= 0) & self._is_drawn)
        use_pairs = len(rows) >= (len(node_ids) + 1) * BINS**2
        aggregate = self._sum_in_pairs if use_pairs else self._sum_singly
        sums = aggregate(rows, slots.take(rows), len(node_ids))
        return np.add.accumulate(sums, axis=1).reshape(len(node_ids), -1)

    def _sum_singly(
        self, rows: np.ndarray, slots: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        n_columns = len(self._chosen)
        indices = self._chosen.take(rows, axis=1) + slots * BINS
        indices += np.arange(n_columns)[:, np.newaxis] * (n_nodes * BINS)
        sums = np.zeros((n_columns, n_nodes, BINS), np.int64)
        np.add.at(
            sums.ravel(), indices.ravel(), np.tile(self._terms.take(rows), n_columns)
        )
        return sums.transpose(1, 2, 0)

    def _sum_in_pairs(
        self, rows: np.ndarray, slots: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Like `_sum_singly`, but use joint histograms of column pairs to halve the additions."""
        n_columns = len(self._chosen)
        n_pairs = math.ceil(n_columns / 2)
        if self._pairs is None:
            self._pairs = (
                self._chosen[:n_pairs] * np.uint16(BINS) + self._chosen[-n_pairs:]
            )
        terms = self._terms.take(rows)
        offsets = slots * BINS**2
        sums = np.empty((n_columns, n_nodes, BINS), np.int64)
        for i, bins in enumerate(self._pairs):
            if len(rows) < len(bins):
                bins = bins.take(rows)
            joint = np.zeros((n_nodes, BINS, BINS), np.int64)
            np.add.at(
                joint.ravel(),
                bins + offsets if n_nodes > 1 else bins.astype(np.intp),
                terms,
            )
            sums[i], sums[i - n_pairs] = joint.sum(axis=2), joint.sum(axis=1)
        return sums.transpose(1, 2, 0)


def leaf_values(tree_arrays: Sequence[np.ndarray], by_column: np.ndarray) -> np.ndarray:
    """Return each row's leaf value, given the first four arrays of a fitted `BinnedTree`."""
    feature, last_bin, left = (array.tolist() for array in tree_arrays[:3])
    index_type = np.min_scalar_type(len(left)).type

    def find_leaves(node: int) -> np.ndarray:
        if left[node] == node:
            return index_type(node)
        low = find_leaves(left[node])
        high = find_leaves(left[node] + 1)
        return low ^ (by_column[feature[node]] > last_bin[node]).view(np.uint8) * (
            low ^ high
        )

    return tree_arrays[3].take(find_leaves(0))


def unpack_gradient_sums(
    sums: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Extract gradients and weights from bit-packed block sums or complex multi-block sums."""
    if sums.dtype.kind == "c":
        return sums.real.astype(dtype), sums.imag.astype(dtype)
    return (sums >> 32).astype(np.int32).astype(dtype), sums.astype(np.int32).astype(
        dtype
    )


def warm_up_allocator() -> None:
    """Allocate and free a large array so that the allocator reuses memory for smaller ones."""
    np.empty(2**24, np.uint8)


def fit_boosted_trees(block: TrainingBlock, params: BoostingParams) -> list[BinnedTree]:
    """Fit all trees on a single block of rows."""

    def build_histograms(depth: int, requests: HistogramRequests) -> list[np.ndarray]:
        tree, nodes = requests[0]
        if depth:
            block.descend(tree)
        return [block.histograms(tree, nodes)]

    warm_up_allocator()
    trees = []
    for multiplier, columns in params.draws(len(block.by_column)):
        block.start(params, multiplier, columns)
        trees += grow_trees(build_histograms, params, columns, len(block.keys))
        block.descend(trees[-1])
        block.scores = block.scores + trees[-1].value.take(block.nodes)
    return trees


def grow_trees(
    build_histograms: Callable[[int, HistogramRequests], list[np.ndarray]],
    params: BoostingParams,
    columns: np.ndarray,
    n_rows: int,
    n_runs: int = 1,
) -> list[BinnedTree]:
    """Grow one tree per run, batching the histogram requests of all runs at each depth."""
    growers = [_grow_tree_levelwise(params, columns, n_rows) for _ in range(n_runs)]
    requests = dict(enumerate(map(next, growers)))
    trees = {}
    depth = 0
    while requests:
        for run, sums in zip(list(requests), build_histograms(depth, requests)):
            try:
                requests[run] = growers[run].send(sums)
            except StopIteration as stop:
                trees[run] = stop.value
                del requests[run]
        depth += 1
    return [trees[run] for run in range(n_runs)]


def _grow_tree_levelwise(
    params: BoostingParams, columns: np.ndarray, n_rows: int
) -> Generator[tuple[BinnedTree, np.ndarray], np.ndarray, BinnedTree]:
    """Grow a tree level by level, using histogram subtraction for the higher-weight sibling."""
    max_nodes = min(2 ** (params.max_depth + 1), 2 * n_rows + 1)
    scale = params.unit
    l1 = params.l1 * scale
    l2 = max(params.l2 * scale / _HESSIAN_BOUND, 1e-9)
    min_child_weight = max(params.child_weight * scale, 1)
    structure = (
        np.zeros(max_nodes, np.intp),
        np.full(max_nodes, BINS - 1, np.int16),
        np.arange(max_nodes),
    )
    tree = BinnedTree(*structure, *np.zeros((3, max_nodes)))

    level, n_nodes = np.zeros(1, np.intp), 1
    sums = yield tree, level
    totals = np.full(max_nodes, sums[0, -1])
    for depth in range(1, params.max_depth + 1):
        best_splits, gains = _find_best_splits(sums, l1, l2, min_child_weight)
        splittable = np.flatnonzero(gains > 0)
        if not len(splittable):
            break
        parents = level[splittable]
        best_splits = best_splits[splittable]
        left = np.arange(n_nodes, n_nodes := n_nodes + 2 * len(parents), 2)
        tree.last_bin[parents], column = np.divmod(best_splits, len(columns))
        tree.feature[parents], tree.left[parents] = columns[column], left
        tree.gain[parents] = gains[splittable]
        totals[left] = sums[splittable, best_splits]
        totals[left + 1] = totals[parents] - totals[left]
        if depth < params.max_depth:
            _, weights = unpack_gradient_sums(totals[left[0] : n_nodes], np.float64)
            is_left_larger = weights[::2] > weights[1::2]
            level = np.concatenate([left + is_left_larger, left + ~is_left_larger])
            smaller_child_sums = yield tree, level[: len(left)]
            sums = np.concatenate(
                [smaller_child_sums, sums[splittable] - smaller_child_sums]
            )

    gradients, weights = unpack_gradient_sums(totals[:n_nodes], np.float64)
    value = (
        -params.learning_rate
        * _soft_threshold(gradients, l1)
        / (_HESSIAN_BOUND * (weights + l2))
    )
    gain = tree.gain[:n_nodes] / (2 * _HESSIAN_BOUND * scale)
    return BinnedTree(
        *(array[:n_nodes] for array in structure), value, weights / scale, gain
    )


def _soft_threshold(gradients: np.ndarray, l1: float) -> np.ndarray:
    return gradients - gradients.clip(-l1, l1) if l1 else gradients


def _find_best_splits(
    sums: np.ndarray, l1: float, l2: float, min_child_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best flattened (bin, column) index and its gain. Ties take the first."""
    left, left_weight = unpack_gradient_sums(sums, np.float32)
    right = left[:, -1:] - left
    right_weight = left_weight[:, -1:] - left_weight
    is_valid = np.minimum(left_weight, right_weight) >= min_child_weight
    for gradients, weights in ((left, left_weight), (right, right_weight)):
        np.square(_soft_threshold(gradients, l1), out=gradients)
        weights += l2
        gradients /= weights
    parent_scores = left[:, -1].copy()
    left += right
    left *= is_valid
    best_splits = left.argmax(axis=1)
    return best_splits, left[np.arange(len(best_splits)), best_splits] - parent_scores
