"""Limited-memory BFGS with an ask-and-tell interface (Nocedal and Wright, 2006, chapter 7).

The caller evaluates the objective, so trial points from many problems can share one Spark scan.
"""

import math
from collections import deque

import numpy as np

HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when a solver fails to converge, so a partial result is not mistaken for final."""


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the inner product, avoiding BLAS multithreading on long vectors."""
    return np.einsum("i,i", a, b)


class LbfgsOptimizer:
    """Minimize a smooth, convex, non-negative objective.

    Evaluate the objective at ``trial`` and call :meth:`report` until ``converged`` is set, meaning
    the predicted relative decrease is within ``tolerance``. ``point`` is the best iterate so far.
    """

    def __init__(
        self, start: np.ndarray, tolerance: float, history_size: int = HISTORY_SIZE
    ) -> None:
        self.point = self.trial = start
        self.value = math.inf
        self.converged = False
        self._tolerance = tolerance
        self._gradient = np.zeros_like(start)
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=history_size
        )

    def report(self, value: float, gradient: np.ndarray) -> bool:
        """Record the value and gradient at ``trial`` and return whether the step was accepted."""
        step = self.trial - self.point
        slope = dot(step, self._gradient)
        if not value <= self.value + _SUFFICIENT_DECREASE * slope:
            interpolated_step_size = -slope / (2 * (value - self.value - slope))
            self.trial = self.point + step * min(max(0.1, interpolated_step_size), 0.5)
            self.converged = -slope <= self._tolerance**2 * self.value
            return False
        grad_diff = gradient - self._gradient
        if (curvature := dot(step, grad_diff)) > 0:
            self._history.append((step, grad_diff, curvature))
        actual_decrease = self.value - value
        self.point, self.value, self._gradient = self.trial, value, gradient
        direction = self._direction()
        if step.any() and curvature <= 0:
            direction = 2 * step
        self.trial = self.point + direction
        predicted_decrease = -dot(direction, gradient) / 2
        self.converged = (
            not predicted_decrease
            or max(predicted_decrease, actual_decrease / 10) <= self._tolerance * value
        )
        return True

    def _direction(self) -> np.ndarray:
        direction, alphas = -self._gradient, []
        for step, grad_diff, curvature in reversed(self._history):
            alphas.append(dot(step, direction) / curvature)
            direction = direction - alphas[-1] * grad_diff
        if self._history:
            _, grad_diff, curvature = self._history[-1]
            direction = direction * (curvature / dot(grad_diff, grad_diff))
        for step, grad_diff, curvature in self._history:
            direction = (
                direction
                + (alphas.pop() - dot(grad_diff, direction) / curvature) * step
            )
        return direction
