"""Slow, exact NumPy reference implementations for validating the distributed models."""

from collections.abc import Callable

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


class ExactLogistic:
    """L2-regularized logistic regression on standardized features, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> None:
        self.means = x.mean(axis=0)
        self.deviations = x.std(axis=0, ddof=1)
        design = self._design(x)
        ridge = np.diag([0] + [penalty] * x.shape[1])
        self.weights = np.zeros(design.shape[1])
        for _ in range(50):
            p = sigmoid(design @ self.weights)
            gradient = design.T @ (p - y) / len(y) + ridge @ self.weights
            hessian = (design.T * (p * (1 - p))) @ design / len(y) + ridge
            self.weights -= np.linalg.solve(hessian, gradient)
        self.standardized = self.weights[1:]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._design(x) @ self.weights)

    def _design(self, x: np.ndarray) -> np.ndarray:
        scaled = (x - self.means) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )
        return np.column_stack([np.ones(len(x)), scaled])


def log_loss(y: np.ndarray, probability: np.ndarray) -> float:
    return -np.log(np.where(y == 1, probability, 1 - probability)).mean()


def roc_auc(y: np.ndarray, score: np.ndarray) -> float:
    differences = score[y == 1][:, None] - score[y == 0][None, :]
    return (np.sign(differences).mean() + 1) / 2


def fit_greedy_tree(
    x: np.ndarray, y: np.ndarray, max_depth: int = 5
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a Gini decision tree by exhaustive split search and return its probability function."""
    order = np.argsort(x, axis=0)
    sorted_values = np.take_along_axis(x, order, axis=0)
    splittable = sorted_values[:-1] < sorted_values[1:]
    if max_depth == 0 or y.min() == y.max() or not splittable.any():
        return lambda rows: np.full(len(rows), y.mean())
    left_n = np.arange(1, len(y))[:, None]
    left_pos = np.cumsum(y[order], axis=0)[:-1]
    right_n = len(y) - left_n
    right_pos = y.sum() - left_pos
    impurity = left_pos * (1 - left_pos / left_n) + right_pos * (
        1 - right_pos / right_n
    )
    row, feature = np.unravel_index(
        np.where(splittable, impurity, np.inf).argmin(), impurity.shape
    )
    threshold = sorted_values[row, feature]
    left_mask = x[:, feature] <= threshold
    left, right = (
        fit_greedy_tree(x[mask], y[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return lambda rows: np.where(rows[:, feature] <= threshold, left(rows), right(rows))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the lowest within-cluster sum of squares across converged k-means++ runs."""
    costs = []
    for seed in range(n_runs):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dist = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dist / min_sq_dist.sum())]
            )
        prev_centroids = None
        while not np.array_equal(prev_centroids, centroids):
            prev_centroids, labels = centroids, squared_distances(
                points, centroids
            ).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
