"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight vector, and ordered thresholds map the linear score to grades:
P(grade >= k-th grade) = sigmoid(score - threshold k).
"""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with at least one entry per row."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        sums = np.zeros(num_features, np.float32)
        entry_weights = np.repeat(row_weights.astype(np.float32), np.diff(self.offsets))
        np.add.at(sums, self.columns, entry_weights * self.values)
        return sums


class OrdinalModel(NamedTuple):
    """A fitted model in which ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= g) for each row and grade g, plus a final column of zeros."""
        margins = features.times(self.weights)[:, None] - [
            -np.inf,
            *self.thresholds,
            np.inf,
        ]
        return 0.5 + 0.5 * np.tanh(margins / 2)


def trend_scores(
    features: SparseRows, ratings: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the z-score of each feature's trend with the grade, or 0 if all grades are equal.

    Uses the Cochran-Armitage test for linear trend on the grade ranks.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return np.zeros(num_features, np.float32)
    ones = np.ones(len(ranks))
    sums = features.transposed_times(ones, num_features)
    sum_squares = features._replace(values=features.values**2).transposed_times(
        ones, num_features
    )
    trends = features.transposed_times(
        (ranks - ranks.mean()) / ranks.std(), num_features
    )
    return trends / np.sqrt(np.maximum(sum_squares - sums**2 / len(ranks), 1e-3))


def fit_ordinal(
    features: SparseRows,
    ratings: np.ndarray,
    num_features: int,
    l1: float,
    l2: float,
    steps: int,
) -> OrdinalModel:
    """Minimize the negative log-likelihood plus an elastic-net penalty using proximal Adam.

    The thresholds are parameterized as the first threshold and the log gaps between them,
    which keeps them ordered.
    """
    grades, ranks, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    cumulative_counts = np.cumsum(counts)[:-1]
    thresholds = np.log(cumulative_counts / (len(ratings) - cumulative_counts))
    threshold_params = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    params = np.concatenate([np.zeros(num_features), threshold_params]).astype(
        np.float32
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def build_model() -> OrdinalModel:
        gaps = np.concatenate(
            [
                params[num_features : num_features + 1],
                np.exp(params[num_features + 1 :]),
            ]
        )
        return OrdinalModel(
            grades, np.cumsum(gaps, dtype=np.float64), params[:num_features]
        )

    for step in range(1, steps + 1 if len(grades) > 1 else 0):
        gradient = _gradient(build_model(), features, ranks)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        lr = (
            0.3
            * min(1, 2 - 2 * step / steps)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.1)
        )
        params -= lr * first_moment
        weights = params[:num_features]
        weight_lr = lr[:num_features]
        params[:num_features] = (
            weights - np.clip(weights, -weight_lr * l1, weight_lr * l1)
        ) / (1 + weight_lr * l2)
    return build_model()


def _gradient(
    model: OrdinalModel, features: SparseRows, ranks: np.ndarray
) -> np.ndarray:
    """Compute the loss gradient with respect to the weights, first threshold and log gaps."""
    tail_probs = model.tails(features)
    row_indices = np.arange(len(ranks))
    p_ge = tail_probs[row_indices, ranks]
    p_gt = tail_probs[row_indices, ranks + 1]
    # p_ge - p_gt = p_ge * (1 - p_gt) * (1 - exp(-gap)), which gives a numerically stable gradient.
    weight_grad = features.transposed_times(p_ge + p_gt - 1, len(model.weights))
    threshold_grad = np.bincount(ranks, 1 - p_ge)[1:] - np.bincount(ranks, p_gt)[:-1]
    shift_grad = np.cumsum(threshold_grad[::-1])[::-1]
    gaps = np.diff(model.thresholds)
    gap_grad = shift_grad[1:] - np.bincount(ranks)[1:-1] / np.expm1(
        np.minimum(gaps, 50)
    )
    return np.concatenate(
        [weight_grad, shift_grad[:1], gap_grad * gaps], dtype=np.float32
    )
