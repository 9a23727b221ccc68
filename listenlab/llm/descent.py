"""Full-batch gradient descent for small linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Follow `gradient` from `start` with a step of its own size for each coordinate (Adam)."""
    at, mean, spread = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for k in range(1, steps + 1):
        g = gradient(at)
        mean += 0.1 * (g - mean)
        spread += 0.01 * (g * g - spread)
        pace = rate * (1 - k / (steps + 1))
        at -= pace * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-9)
    return at
