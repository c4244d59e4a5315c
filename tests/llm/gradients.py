"""Helpers for checking analytic gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradients(
    loss_fn: Callable[[dict], float], weights: dict, gradients: dict
) -> None:
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: weights[name] + sign * step}) for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name
