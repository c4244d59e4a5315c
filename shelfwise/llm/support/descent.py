"""Gradient descent for the small networks that are fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def adam(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> Weights:
    """Optimize ``weights`` using Adam with decoupled weight ``decay`` (AdamW).

    The learning ``rate`` decays linearly to zero over the second half of training.
    """
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    exp_avg = {name: np.zeros_like(value) for name, value in weights.items()}
    exp_avg_sq = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        lr = rate * min(1.0, 2 * (steps + 1 - step) / steps)
        for name, grad in grad_fn(weights).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad * grad - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + decay * weights[name]
            )
    return weights
