"""Small logistic models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float, steps: int = 300) -> np.ndarray:
    """Weights (a last row is the offset) of logistic models for the 0/1 columns of ``y``,
    by accelerated gradient descent on all rows. ``decay`` is the L2 penalty."""
    x, y = np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1), y.astype(x.dtype)  # one type: mixed products are slow
    rate = float(4 / (np.square(x).sum(1).mean() + 4 * decay))
    weights = np.zeros((x.shape[1], y.shape[1]), x.dtype)
    ahead = weights
    for step in range(steps):
        slope = x.T @ (sigmoid(x @ ahead) - y) / len(x) + decay * ahead
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
