"""Gradient-boosted trees on small integer features, trained locally and scored in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are plain floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class Booster:
    """Second-order gradient boosting with logistic loss (Chen and Guestrin, "XGBoost", 2016)."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.4
    l2: float = 1.0
    min_gain: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> list[Split | float]:
        """Fit trees that sum to the label's log odds. ``weights`` holds each row's example count."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(self.trees):
            probs = sigmoid(margins)
            gradients = weights * (probs - labels)
            hessians = weights * probs * (1 - probs)
            trees.append(self._grow(features, gradients, hessians, self.depth))
            margins += predict_margins(trees[-1:], features)
        return trees

    def _grow(self, features, gradients, hessians, depth: int) -> Split | float:
        grad_sum = gradients.sum()
        hess_sum = hessians.sum()
        best_split = None
        best_gain = grad_sum**2 / (hess_sum + self.l2) + self.min_gain
        for feature, values in enumerate(
            features.T if depth and len(gradients) else []
        ):
            left_grad = np.bincount(values, gradients).cumsum()
            left_hess = np.bincount(values, hessians).cumsum()
            gains = left_grad**2 / (left_hess + self.l2)
            gains += (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + self.l2)
            if gains.max() > best_gain:
                best_split = (feature, int(gains.argmax()))
                best_gain = gains.max()
        if best_split is None:
            return float(-self.rate * grad_sum / (hess_sum + self.l2))
        is_left = features[:, best_split[0]] <= best_split[1]
        children = (
            self._grow(features[mask], gradients[mask], hessians[mask], depth - 1)
            for mask in (is_left, ~is_left)
        )
        return Split(*best_split, *children)


def predict_margins(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Return each row's raw margin, the sum of the tree outputs."""

    def evaluate_node(node):
        if not isinstance(node, Split):
            return node
        is_left = features[:, node.feature] <= node.at_most
        return np.where(is_left, evaluate_node(node.low), evaluate_node(node.high))

    return sum(map(evaluate_node, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Split | float], features: str) -> str:
    """Build the SQL equivalent of ``predict_margins`` over the ``features`` array."""

    def node_to_sql(node) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        is_left = f"{features}[{node.feature}] <= {node.at_most}"
        return f"IF({is_left}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

    return f"aggregate(array({', '.join(map(node_to_sql, trees))}), 0D, (sum, leaf) -> sum + leaf)"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to calibrated log odds (Platt, 1999)."""
    positives = weights[labels].sum()
    negatives = weights[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (weights * (probs - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray, beta: float
) -> float:
    """Return the probability threshold that maximizes F-beta, choosing the middle one on ties."""
    thresholds = np.arange(1, 20) / 20
    predicted_positives = (probs >= thresholds[:, None]) * weights
    scores = predicted_positives[:, labels].sum(axis=1) / (
        beta**2 * weights[labels].sum() + predicted_positives.sum(axis=1) + 1e-9
    )
    best_thresholds = thresholds[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])
