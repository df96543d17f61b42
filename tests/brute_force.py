"""Brute-force reference implementations for testing the library's optimized algorithms."""

import math
from itertools import combinations

import numpy as np

from tabulens.models.ensemble import Tree, TreeModel


def expected_output(
    model: TreeModel, row: np.ndarray, known: set[int] | None = None
) -> float:
    """Return the expected raw output conditioned on the `known` features (all by default)."""
    total = sum(_tree_expected_output(tree, row, known) for tree in model.trees)
    return model.offset + model.tree_weight * total


def _tree_expected_output(
    tree: Tree, row: np.ndarray, known: set[int] | None, node: int = 0
) -> float:
    feature = tree.feature[node]
    left = tree.left[node]
    right = tree.right[node]
    if left < 0:
        return tree.value[node]
    if known is None or feature in known:
        value = row[feature]
        go_left = (
            value <= tree.split_value[node]
            if np.isfinite(value)
            else tree.missing_left[node]
        )
        return _tree_expected_output(tree, row, known, left if go_left else right)
    weighted_sum = sum(
        tree.cover[child] * _tree_expected_output(tree, row, known, child)
        for child in (left, right)
    )
    return weighted_sum / tree.cover[node]


def shapley_values(model: TreeModel, row: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    values = np.zeros(len(row))
    for tree in model.trees:
        features = set(tree.feature[~tree.is_leaf].tolist())
        subsets = [
            set(s)
            for size in range(len(features) + 1)
            for s in combinations(features, size)
        ]
        outputs = {
            frozenset(subset): _tree_expected_output(tree, row, subset)
            for subset in subsets
        }
        for subset in outputs:
            for feature in features - subset:
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                values[feature] += weight * (
                    outputs[subset | {feature}] - outputs[subset]
                )
    return model.tree_weight * values


def nearest(
    matrix: np.ndarray, row_index: int, candidates: np.ndarray, k: int
) -> list[int]:
    """Return a row's k nearest neighbours in `candidates`, excluding itself.

    Ties are broken by the lowest row index.
    """
    other_indices = candidates[candidates != row_index]
    distances = ((matrix[other_indices] - matrix[row_index]) ** 2).sum(axis=1)
    return other_indices[np.lexsort((other_indices, distances))][:k].tolist()


def digamma(n: int) -> float:
    return sum(1 / term for term in range(1, n)) - np.euler_gamma


def mutual_information(values: np.ndarray, labels: np.ndarray, k: int = 5) -> float:
    counts = np.array([np.count_nonzero(labels == label) for label in labels])
    values, labels, counts = values[counts > 1], labels[counts > 1], counts[counts > 1]
    terms = []
    for value, label, class_count in zip(values, labels, counts):
        distances = np.abs(values - value)
        effective_k = min(k, class_count - 1)
        n_closer = np.count_nonzero(
            distances < np.sort(distances[labels == label])[effective_k]
        )
        terms.append(digamma(effective_k) - digamma(class_count) - digamma(n_closer))
    return max(0.0, digamma(len(values)) + np.mean(terms))


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(differences).mean() + 1) / 2


def recall_and_f1(labels: np.ndarray, predictions: np.ndarray) -> tuple[float, float]:
    true_positives = np.count_nonzero(predictions & (labels == 1))
    return true_positives / labels.sum(), 2 * true_positives / (
        labels.sum() + predictions.sum()
    )


def logistic_probabilities(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the predicted probabilities.

    An L2 penalty (C = 1) applies to all coefficients except the intercept.
    """
    design = np.column_stack([np.ones(len(matrix)), matrix])
    penalty = np.diag([0.0] + [1.0] * matrix.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        prob = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * prob * (1 - prob)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (prob - labels) + penalty @ weights
        )
    return prob


def joint_density(points: np.ndarray, grid: np.ndarray) -> np.ndarray:
    covariance = np.cov(points.T) * len(points) ** (-1 / 3)
    inv_cov = np.linalg.inv(covariance)
    total = np.zeros(len(grid))
    for point in points:
        total += np.exp(
            -0.5 * (((grid - point) @ inv_cov) * (grid - point)).sum(axis=1)
        )
    return total / (len(points) * 2 * np.pi * np.sqrt(np.linalg.det(covariance)))


def inflation_factors(matrix: np.ndarray) -> list[float]:
    """Return the variance inflation factor (VIF) of each column, followed by the intercept's.

    Each factor is computed with a separate regression.
    """

    def compute_rss(target: np.ndarray, design: np.ndarray) -> float:
        return ((target - design @ np.linalg.lstsq(design, target)[0]) ** 2).sum()

    ones = np.ones(len(matrix))
    vifs = [
        len(matrix)
        * column.var()
        / compute_rss(column, np.c_[ones, np.delete(matrix, index, 1)])
        for index, column in enumerate(matrix.T)
    ]
    return [*vifs, len(matrix) / compute_rss(ones, matrix)]
