"""NumPy utilities for fitting small models: softmax, L-BFGS and probability calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted softmax cross-entropy and its gradient with respect to the logits."""
    rows = np.arange(len(labels))
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    errors = np.exp(log_probs)
    errors[rows, labels] -= 1
    return -float(weights @ log_probs[rows, labels]), errors * weights[:, None]


def logistic_loss(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[float, np.ndarray]:
    """Return the weighted binary cross-entropy and its gradient with respect to the logits."""
    softplus = np.logaddexp(0, logits)
    errors = np.exp(logits - softplus) - labels
    return float(np.sum(weights * (softplus - labels * logits))), weights * errors


@np.errstate(over="ignore", invalid="ignore")
def minimize(objective: Objective, start: np.ndarray, steps: int = 200) -> np.ndarray:
    """Minimize a smooth function with L-BFGS. ``objective`` returns its value and gradient.

    The backtracking line search halves a step that overflows, like any other rejected step.
    """
    params, (value, gradient) = start, objective(start)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        if not -np.vdot(step, gradient) > 1e-10 * (1 + abs(value)):
            break
        while not (trial := objective(params + step))[0] <= value + 1e-4 * np.vdot(
            step, gradient
        ):
            step /= 2
        if np.vdot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction


@dataclass(frozen=True)
class Calibration:
    """Converts a model's logits into calibrated probabilities for unseen texts.

    The logits are scaled and shifted. They are halved for a text with ``half_trust`` features,
    because an average over few features is noisy.
    """

    scale: float
    half_trust: float
    shifts: np.ndarray

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        feature_counts: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Calibration:
        """Fit on held-out examples. A weak prior regularizes small or perfectly classified sets."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scale, half_trust = np.exp(params[:2])
            shrinkage = feature_counts / (feature_counts + half_trust)
            scaled = logits * (scale * shrinkage)[:, None]
            loss, errors = cross_entropy(scaled + params[2:], labels, weights)
            log_scale_grad = (errors * scaled).sum(axis=1)
            gradient = np.concatenate(
                [
                    [log_scale_grad.sum(), log_scale_grad @ (shrinkage - 1)],
                    errors.sum(axis=0),
                ]
            )
            return loss + l2_weights @ params**2 / 2, gradient + l2_weights * params

        l2_weights = np.concatenate([[1.0, 0.1], np.full(logits.shape[1], 0.5)])
        best_params = minimize(objective, np.zeros(len(l2_weights)))
        return cls(*np.exp(best_params[:2]), best_params[2:])

    def probabilities(
        self, logits: np.ndarray, feature_counts: np.ndarray
    ) -> np.ndarray:
        shrinkage = feature_counts / (feature_counts + self.half_trust)
        return softmax(logits * (self.scale * shrinkage)[:, None] + self.shifts)
