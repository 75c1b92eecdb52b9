"""A linear support vector machine for a bounded set of sparse examples.

Trained by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).
"""

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]

_COST = 2.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.1
_CALIBRATION_STRIDE = 5
_PLATT_SLOPE_GRID = np.geomspace(1, 20, 40)


def _fit_max_margin_weights(
    examples: Sequence[SparseVector], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit maximum-margin weights with balanced class weighting. Examples must have unit norm."""
    class_fraction = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    diagonal = (class_fraction / _COST).tolist()
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            (indices, values), label = examples[row], float(labels[row])
            gradient = (
                label * float(weights[indices] @ values)
                - 1
                + diagonal[row] * duals[row]
            )
            step = max(-gradient / (1 + diagonal[row]), -duals[row])
            if step:
                duals[row] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _fit_platt_slope(signed_margins: np.ndarray) -> float:
    """Grid-search the Platt scaling slope that best maps held-out signed margins to log odds."""
    target = (len(signed_margins) + 1) / (len(signed_margins) + 2)
    logits = np.outer(_PLATT_SLOPE_GRID, signed_margins)
    loss = target * np.logaddexp(0, -logits) + (1 - target) * np.logaddexp(0, logits)
    return float(_PLATT_SLOPE_GRID[loss.sum(axis=1).argmin()])


def fit_svm(
    examples: Sequence[SparseVector], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit calibrated weights whose dot product with an example is the log odds of label +1."""
    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_rows = np.flatnonzero(~is_held_out)
    held_out_rows = np.flatnonzero(is_held_out)
    train_weights = _fit_max_margin_weights(
        [examples[row] for row in train_rows], labels[train_rows], n_features
    )
    margins = np.array(
        [train_weights[examples[row][0]] @ examples[row][1] for row in held_out_rows]
    )
    return _fit_platt_slope(margins * labels[held_out_rows]) * _fit_max_margin_weights(
        examples, labels, n_features
    )
