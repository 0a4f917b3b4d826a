"""L-BFGS minimisation of smooth convex functions, with memory linear in the parameter count."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10


class OptimizationResult(NamedTuple):
    """The best point found and whether the optimiser converged."""

    point: np.ndarray
    converged: bool


def minimize(
    objective: Objective,
    point: np.ndarray,
    max_passes: int,
    tolerance: float,
    curvature: np.ndarray | float = 1.0,
) -> OptimizationResult:
    """Run L-BFGS until the gradient's max norm is within `tolerance` or `max_passes` is reached.

    `objective` returns a value and a gradient, usually from one pass over the data. `curvature`
    approximates the Hessian diagonal and acts as a preconditioner; it only speeds up convergence
    when the parameters differ in scale.
    """
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step = _search_direction(gradient, history, curvature)
    for _ in range(max_passes - 1):
        if np.abs(gradient).max() <= tolerance:
            break
        new_value, new_gradient = objective(point + step)
        # Armijo condition with slack: near the minimum, rounding error exceeds the true decrease.
        if not new_value <= value + 1e-4 * (gradient @ step) + 1e-12 * abs(value):
            step = step / 4
            continue
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        point = point + step
        value = new_value
        gradient = new_gradient
        step = _search_direction(gradient, history, curvature)
    return OptimizationResult(point, bool(np.abs(gradient).max() <= tolerance))


def _search_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    curvature: np.ndarray | float,
) -> np.ndarray:
    if not history:
        direction = -gradient / curvature
        return direction / max(1.0, np.abs(direction).max())
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = (
        direction
        / curvature
        * (step @ grad_diff)
        / (grad_diff @ (grad_diff / curvature))
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
