"""Sparse logistic regression over conjunctive rules (RuleFit), compiled to a column expression.

Candidate rules come from shallow gradient-boosted trees, one for the path to each node. L1 (lasso)
regularisation then selects a small subset. See Friedman and Popescu, "Predictive Learning via Rule
Ensembles" (2008).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cotista.llm.fitting import minimise, sigmoid

Statistics = Mapping[str, np.ndarray]

_CUTS_PER_STATISTIC = 255
_LEARNING_RATE = 0.15
_ROW_SUBSAMPLE = 0.7
_FEATURE_SUBSAMPLE = 0.6
_MIN_SPLIT_GAIN = 1.0


class Condition(NamedTuple):
    """A threshold test on one feature: ``statistic > cut`` if ``above``, otherwise ``<= cut``."""

    statistic: str
    above: bool
    cut: float

    def holds(self, features: Statistics | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = [
            F.when(holds(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        log_odds = F.aggregate(
            F.array(F.lit(self.intercept), *terms), F.lit(0.0), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def holds(rule: Rule, features: Statistics | Column) -> np.ndarray | Column:
    """Return whether all of the rule's conditions hold, given feature arrays or a struct column."""
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def fit_rule_ensemble(
    features: Statistics,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 0.05,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels with an L1 penalty of ``lasso * sqrt(len(labels))``.

    If either class is missing, the model has no rules and predicts the smoothed positive rate.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    has_both_classes = 0 < labels.sum() < len(labels)
    candidate_rules = (
        set(_tree_paths(features, labels, prior, num_trees, max_depth))
        if has_both_classes
        else set()
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    longest_first = sorted(candidate_rules, key=lambda rule: (-len(rule), rule))
    rules = [
        *{np.packbits(holds(r, features)).tobytes(): r for r in longest_first}.values()
    ]
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.array([holds(rule, features) for rule in rules], np.float32)
    support = design.mean(axis=1, dtype=float)
    design -= support[
        :, None
    ]  # Centre the rules to decouple their weights from the intercept

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[0] + (params[1:].astype(np.float32) @ design).astype(float)
        errors = sigmoid(log_odds) - labels
        gradient = np.r_[errors.sum(), design @ errors.astype(np.float32)]
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds), gradient

    penalty = np.r_[0, np.full(len(rules), lasso * math.sqrt(len(labels)))]
    centred_intercept, *weights = minimise(
        loss_and_gradient, np.r_[prior, np.zeros(len(rules))], penalty
    ).tolist()
    nonzero_weights = {rule: weight for rule, weight in zip(rules, weights) if weight}
    return RuleEnsemble(centred_intercept - float(support @ weights), nonzero_weights)


def _tree_paths(
    features: Statistics,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling and yield each path as a rule."""
    rng = np.random.default_rng(0)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(thresholds))[
            : math.ceil(_FEATURE_SUBSAMPLE * len(thresholds))
        ].tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < _ROW_SUBSAMPLE))]
        while nodes:
            path, rows = nodes.pop()
            node_stats = residuals[rows], hessians[rows]
            splits = (
                (*_find_best_split(bins[name][rows], *node_stats), name)
                for name in sampled_features
            )
            gain, split_bin, name = (
                max(splits) if len(path) < max_depth else (0.0, 0, "")
            )
            if gain < _MIN_SPLIT_GAIN:
                leaf_value = (
                    _LEARNING_RATE * node_stats[0].sum() / (node_stats[1].sum() + 1)
                )
                log_odds += leaf_value * (holds(path, features) if path else 1)
                continue
            for above in (False, True):
                rule = tuple(
                    sorted(
                        [
                            *path,
                            Condition(name, above, float(thresholds[name][split_bin])),
                        ]
                    )
                )
                nodes.append((rule, rows[(bins[name][rows] > split_bin) == above]))
                yield rule


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _CUTS_PER_STATISTIC), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the gain of the best Newton split and the index of the last bin in its left child."""
    left_residual, left_hessian = (
        np.cumsum(np.bincount(bins, values, 1)) for values in (residuals, hessians)
    )
    scores = left_residual**2 / (left_hessian + 1) + (
        left_residual[-1] - left_residual
    ) ** 2 / (left_hessian[-1] - left_hessian + 1)
    best_bins = np.flatnonzero(scores == scores.max())
    return float(scores.max() - scores[-1]), int(best_bins[len(best_bins) // 2])
