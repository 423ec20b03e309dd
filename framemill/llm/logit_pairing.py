"""Sparse logistic regression with logit pairing, which penalises score gaps within text pairs."""

from typing import NamedTuple

import numpy as np

from framemill.llm.boosting import prior_logit, sigmoid

_MAX_SWEEPS = 100
_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse COO matrix with `count` rows, storing `values[i]` at (`rows[i]`, `columns[i]`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        boundaries = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return [
            (self.rows[idx], self.values[idx]) for idx in np.split(order, boundaries)
        ][:n_columns]


def fit_paired(
    examples: SparseRows,
    labels: np.ndarray,
    differences: SparseRows,
    n_features: int,
    pairing_weight: float,
    l1: float,
    l2: float,
) -> tuple[float, np.ndarray]:
    """Fit a bias and non-negative weights by coordinate descent, minimising the sum of:

    - the logistic loss on `examples`, plus the `l1` and `l2` penalties on the weights;
    - `pairing_weight` / 2 times the squared logit difference for each row of `differences`.
    """
    bias = prior_logit(labels)
    weights = np.zeros(n_features)
    if len(np.unique(labels)) < 2:
        return bias, weights

    logits = np.full(examples.count, bias)
    logit_diffs = np.zeros(differences.count)
    columns = list(
        zip(examples.by_column(n_features), differences.by_column(n_features))
    )
    for sweep in range(_MAX_SWEEPS):
        # Most weights stay at zero, so only the active set is updated between full sweeps.
        is_full_sweep = sweep % 10 == 0
        max_step = 0.0
        for column in range(n_features) if is_full_sweep else np.flatnonzero(weights):
            (rows, values), (pairs, deltas) = columns[column]
            probs = sigmoid(logits[rows])
            gradient = values @ (probs - labels[rows]) + pairing_weight * (
                deltas @ logit_diffs[pairs]
            )
            hessian = values**2 @ (probs * (1 - probs)) + pairing_weight * (
                deltas @ deltas
            )
            newton_step = -(gradient + l1 + l2 * weights[column]) / (hessian + l2)
            step = min(max(newton_step, -weights[column], -1.0), 1.0)
            if step:
                weights[column] += step
                logits[rows] += step * values
                logit_diffs[pairs] += step * deltas
                max_step = max(max_step, abs(step))

        probs = sigmoid(logits)
        step = (labels - probs).sum() / (probs @ (1 - probs) + 1)
        bias, logits = bias + float(step), logits + step
        if is_full_sweep and max(max_step, abs(step)) < _TOLERANCE:
            break
    return bias, weights
