"""Shared training utilities: bounded sampling, fold assignment and a quasi-Newton optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""A function that maps parameters to a smooth loss and its gradient."""

_LBFGS_HISTORY_SIZE = 8
_MAX_LINE_SEARCH_STEPS = 30
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string falls in ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``row_count`` rows, for any partitioning."""
    row_count = df.count() if row_count is None else row_count
    sample_key = deterministic_uniform(*df.columns)
    # Pre-filter so that each of many partitions doesn't send its own ``max_rows`` rows.
    return (
        df.filter(sample_key * row_count < 2 * max_rows + 64)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labels and return their ``doc_id``, ``text`` and ``label``.

    Null labels and ids are dropped. An id with multiple sampled labels gets the highest one.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_df = (
        bounded_sample(valid_labels_df, max_examples)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return docs_df.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def minimise(
    objective: Objective,
    x0: np.ndarray,
    l1_penalty: np.ndarray | float = 0.0,
    steps: int = 200,
) -> np.ndarray:
    """Minimise ``objective(x) + sum(l1_penalty * abs(x))`` with orthant-wise L-BFGS (OWL-QN).

    The method follows Andrew and Gao, "Scalable Training of L1-Regularized Log-Linear Models"
    (2007). Parameters eliminated by the L1 penalty are returned as exact zeros.
    """
    x = x0
    is_penalised = np.broadcast_to(np.greater(l1_penalty, 0), x0.shape)
    loss, grad = objective(x)
    loss += np.sum(l1_penalty * np.abs(x))
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        subgrad_at_zero = np.sign(grad) * np.maximum(np.abs(grad) - l1_penalty, 0)
        pseudo_grad = np.where(x == 0, subgrad_at_zero, grad + l1_penalty * np.sign(x))
        if not pseudo_grad.any():
            break
        direction = -_apply_inverse_hessian(pseudo_grad, history)
        direction[is_penalised & (x == 0) & (direction * pseudo_grad >= 0)] = 0
        orthant = np.where(x == 0, -np.sign(pseudo_grad), np.sign(x))
        for num_backtracks in range(_MAX_LINE_SEARCH_STEPS):
            trial_x = x + direction / 2**num_backtracks
            trial_x[is_penalised & (trial_x * orthant < 0)] = 0
            trial_loss, trial_grad = objective(trial_x)
            trial_loss += np.sum(l1_penalty * np.abs(trial_x))
            if trial_loss < loss + _SUFFICIENT_DECREASE * min(
                0.0, pseudo_grad @ (trial_x - x)
            ):
                break
        else:
            break
        delta_x = trial_x - x
        delta_grad = trial_grad - grad
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        loss_decrease = loss - trial_loss
        x, loss, grad = trial_x, trial_loss, trial_grad
        if loss_decrease < _TOLERANCE * max(1.0, loss):
            break
    return x


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion using the stored parameter and gradient differences."""
    if not history:
        return grad / np.linalg.norm(grad)
    result, alphas = grad.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (alpha - delta_grad @ result / (delta_x @ delta_grad)) * delta_x
    return result
