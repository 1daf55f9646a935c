"""Cumulative-link (proportional odds) regression on sparse features.

A single weight vector maps each example to a latent score, and ordered thresholds divide the score
range into grades: ``P(grade > k) = sigmoid(score - thresholds[k])``. See McCullagh,
"Regression Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cotista.llm.fitting import minimise, sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model with an L1 penalty and return its weights and ascending thresholds.

    ``levels`` holds the ordinal labels 0, 1, ..., each of which must occur at least once.
    """
    num_features = features.shape[1]
    num_thresholds = int(levels.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.empty(0)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Add softplus increments to an unconstrained first threshold to keep them ordered."""
        return np.cumsum(
            np.r_[params[num_features], np.logaddexp(0, params[num_features + 1 :])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.r_[-np.inf, compute_thresholds(params), np.inf]
        scores = features.times(params[:num_features])
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into three terms to avoid catastrophic cancellation.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-100)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_increments = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.r_[1, sigmoid(params[num_features + 1 :])]
        )
        return (
            loss,
            np.r_[features.transposed_times(-grad_upper - grad_lower), grad_increments],
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.r_[
        np.zeros(num_features), prior_logits[0], np.log(np.expm1(np.diff(prior_logits)))
    ]
    fitted_params = minimise(
        loss_and_gradient,
        initial_params,
        np.r_[np.full(num_features, lasso), np.zeros(num_thresholds)],
        steps=400,
    )
    return fitted_params[:num_features], compute_thresholds(fitted_params)
