"""Shared utilities for the small NumPy models."""

import math
from collections.abc import Mapping
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np

WeightLayout = Mapping[str, tuple[int, ...]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_zero_weights(layout: WeightLayout) -> np.ndarray:
    """Allocate a flat zero vector that holds all of a model's weight arrays."""
    return np.zeros(sum(map(math.prod, layout.values())), np.float32)


def named_views(weights: np.ndarray, layout: WeightLayout) -> SimpleNamespace:
    """Return a model's weight arrays by name, as writable views of its flat weight vector."""
    parts = [
        weights[start:end]
        for start, end in pairwise(
            accumulate(map(math.prod, layout.values()), initial=0)
        )
    ]
    return SimpleNamespace(
        **{
            name: part.reshape(shape)
            for (name, shape), part in zip(layout.items(), parts)
        }
    )


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by index into an array with ``size`` rows. This is the gradient of an embedding lookup."""
    return np.column_stack([np.bincount(indices, column, size) for column in rows.T])


class Adam:
    """In-place Adam optimizer. See Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015)."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        # The 1e-20 terms keep the moment estimates of unused weights from decaying into subnormals, which are slow.
        self._mean += 0.1 * (gradient - self._mean) + 1e-20
        self._square += 0.001 * (gradient * gradient - self._square) + 1e-20
        bias_correction = math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        self._weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )
