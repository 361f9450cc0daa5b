"""Generator-based L-BFGS that yields for each loss evaluation, so optimizers can share a data pass.

Follows Nocedal and Wright, Numerical Optimization, algorithms 3.5, 3.6 and 7.4, with the
settings that MLlib uses to train perceptrons.
"""

from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 10
TOLERANCE = 1e-6
LOSS_WINDOW_SIZE = 20
MAX_LINE_SEARCH_ITERATIONS = 10
WOLFE_C1 = 1e-4
WOLFE_C2 = 0.9

# Yields the weights to evaluate, receives their loss and gradient, and returns the final weights.
Optimizer = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize_lbfgs(weights: np.ndarray, max_iter: int) -> Optimizer:
    """Minimize the loss, starting from ``weights``.

    Stops on convergence, after ``max_iter`` iterations, or after two consecutive line search
    failures.
    """
    loss, gradient = yield weights
    history = deque(maxlen=HISTORY_SIZE)
    recent_losses = deque([np.inf], LOSS_WINDOW_SIZE)
    initial_loss = loss
    n_iter = 0
    last_search_failed = False
    while (
        n_iter < max_iter
        and max(recent_losses) - loss > TOLERANCE * initial_loss
        and np.linalg.norm(gradient) > max(TOLERANCE * loss, 1e-8)
    ):
        direction = _compute_search_direction(gradient, history)
        step = 1.0 if n_iter else 1 / np.linalg.norm(direction)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        result = yield from _line_search(weights, direction, start, step)
        if result and result.step * np.linalg.norm(gradient) >= 1e-10:
            new_weights = weights + direction * result.step
            history.appendleft((new_weights - weights, result.gradient - gradient))
            weights = new_weights
            loss = result.loss
            gradient = result.gradient
            recent_losses.append(loss)
            n_iter, last_search_failed = n_iter + 1, False
        elif last_search_failed:
            break
        else:
            history.clear()
            last_search_failed = True
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Apply the two-loop recursion to (weight delta, gradient delta) pairs, given newest first."""
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in history:
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[0]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in reversed(history):
        direction += (
            alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    weights: np.ndarray, direction: np.ndarray, start: _LineSearchPoint, step: float
) -> Generator[np.ndarray, tuple[float, np.ndarray], _LineSearchPoint | None]:
    """Find a step that satisfies the strong Wolfe conditions, or return None on failure."""

    def evaluate_step(step: float):
        loss, gradient = yield weights + direction * step
        return _LineSearchPoint(step, loss, gradient @ direction, gradient)

    def violates_armijo(trial: _LineSearchPoint) -> bool:
        return trial.loss > start.loss + WOLFE_C1 * trial.step * start.slope

    def satisfies_curvature(trial: _LineSearchPoint) -> bool:
        return abs(trial.slope) <= WOLFE_C2 * abs(start.slope)

    def zoom(low: _LineSearchPoint, high: _LineSearchPoint):
        for _ in range(MAX_LINE_SEARCH_ITERATIONS):
            trial = yield from evaluate_step(
                _between(*sorted((low, high), key=lambda point: point.step))
            )
            if violates_armijo(trial) or trial.loss >= low.loss:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.step - low.step) >= 0 else high
                )
        return None

    if not start.slope <= 0:
        return None
    low = start
    for iteration in range(MAX_LINE_SEARCH_ITERATIONS):
        trial = yield from evaluate_step(step)
        if not np.isfinite(trial.loss):
            step /= 2
        elif violates_armijo(trial) or (iteration and trial.loss >= low.loss):
            return (yield from zoom(low, trial))
        elif satisfies_curvature(trial):
            return trial
        elif trial.slope >= 0:
            return (yield from zoom(trial, low))
        else:
            low, step = trial, step * 1.5
    return None


@np.errstate(invalid="ignore", divide="ignore")
def _between(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant, clipped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width)
