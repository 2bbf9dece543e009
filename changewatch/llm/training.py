"""Numeric helpers for models trained with NumPy."""

from collections.abc import Sequence

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.999
_EPSILON = 1e-8


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        lr = (
            self._learning_rate
            * (1 - _SECOND_MOMENT_DECAY**self._steps) ** 0.5
            / (1 - _FIRST_MOMENT_DECAY**self._steps)
        )
        for param, gradient, mean, mean_sq in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            mean += (1 - _FIRST_MOMENT_DECAY) * (gradient - mean)
            mean_sq += (1 - _SECOND_MOMENT_DECAY) * (gradient * gradient - mean_sq)
            param -= lr * mean / (np.sqrt(mean_sq) + _EPSILON)
