"""Gradient-boosted trees on small integer features, evaluated as native Spark SQL expressions."""

from dataclasses import dataclass

import numpy as np

L2_PENALTY = 2.0
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with ``feature <= limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose margin, the sum of its tree outputs, estimates the log-odds."""

    trees: list[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        num_rounds: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the model by Newton boosting on the logistic loss.

        Each row aggregates ``totals`` examples with identical features, of which ``positives`` have
        a positive label.
        """
        trees, margins = [], np.zeros(len(features))
        for _ in range(num_rounds):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals = positives - totals * probabilities
            hessians = totals * probabilities * (1 - probabilities)
            trees.append(
                _grow_tree(features, residuals, hessians, max_depth, learning_rate)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the margin of each row."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the margin from the array ``features_col``."""
        return " + ".join(_tree_to_sql(tree, features_col) for tree in self.trees)


def calibrated_threshold(
    margins: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    min_probability: float,
) -> float:
    """Return the margin threshold at which the held-out positive rate reaches ``min_probability``.

    This is where the isotonic regression of the labels on the margins crosses that probability.
    With no held-out examples, margins are assumed to be calibrated log-odds.
    """
    if not len(margins):
        return float(np.log(min_probability / (1 - min_probability)))
    unique_margins, inverse_idx = np.unique(margins, return_inverse=True)
    rejection_costs = np.cumsum(
        [0, *np.bincount(inverse_idx, positives - min_probability * totals)]
    )
    edges = [
        min(unique_margins[0], 0) - 1,
        *unique_margins,
        max(unique_margins[-1], 0) + 1,
    ]
    cutoff_idx = rejection_costs.argmin()
    return float(edges[cutoff_idx] + edges[cutoff_idx + 1]) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_score = residual_sum**2 / (hessian_sum + L2_PENALTY) + MIN_GAIN
    for feature in range(features.shape[1] if depth and len(features) else 0):
        low_residual = np.bincount(features[:, feature], residuals).cumsum()
        low_hessian = np.bincount(features[:, feature], hessians).cumsum()
        scores = low_residual**2 / (low_hessian + L2_PENALTY)
        scores += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + L2_PENALTY
        )
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    if best_split is None:
        return round(
            float(learning_rate * residual_sum / (hessian_sum + L2_PENALTY)), 4
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    subtrees = (
        _grow_tree(features[m], residuals[m], hessians[m], depth - 1, learning_rate)
        for m in (is_low, ~is_low)
    )
    return Split(*best_split, *subtrees)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    low_sql = _tree_to_sql(tree.low, features_col)
    high_sql = _tree_to_sql(tree.high, features_col)
    return f"CASE WHEN {features_col}[{tree.feature}] <= {tree.limit} THEN {low_sql} ELSE {high_sql} END"
