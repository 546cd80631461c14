"""A linear-chain conditional random field with binary labels: good (1) and bad (0).

Sequences are processed in batches. They are concatenated, and ``offsets`` marks their boundaries.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a label sequence as ``features @ weights + bias`` for each good element,
    plus ``transitions[a, b]`` wherever label ``b`` follows label ``a``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each element is good, given its whole sequence."""
        emissions, alpha, beta = self._messages(features, offsets)
        return _softmax(alpha + emissions + beta)[:, 1]

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient in ``_unpack_parameters`` order."""
        emissions, alpha, beta = self._messages(features, offsets)
        logits = alpha + emissions + beta
        target_idx = np.delete(np.arange(len(labels)), offsets[:-1])
        left = (alpha + emissions)[target_idx - 1]
        right = (emissions + beta)[target_idx]
        pair_logits = (left[:, :, None] + self.transitions + right[:, None, :]).reshape(
            -1, 4
        )
        pair_counts = np.bincount(
            2 * labels[target_idx - 1] + labels[target_idx], minlength=4
        )

        log_partition = np.logaddexp.reduce(logits[offsets[:-1]], axis=1).sum()
        loss = (
            log_partition
            - emissions[:, 1] @ labels
            - self.transitions.ravel() @ pair_counts
        )
        error = _softmax(logits)[:, 1] - labels
        return loss, np.hstack(
            [error @ features, error.sum(), _softmax(pair_logits).sum(0) - pair_counts]
        )

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return emission scores and forward and backward log messages per element and label."""
        emissions = np.column_stack(
            [np.zeros(len(features)), features @ self.weights + self.bias]
        )
        lengths = np.diff(offsets)
        alpha = _forward_backward_pass(
            emissions, self.transitions, offsets[:-1], lengths, step=1
        )
        beta = _forward_backward_pass(
            emissions, self.transitions.T, offsets[1:] - 1, lengths, step=-1
        )
        return emissions, alpha, beta


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float = 5.0
) -> ChainCrf:
    """Fit a CRF by maximum likelihood, with L2 regularisation on standardised features."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    standardised = ((features - mean) / std).astype(np.float64)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _unpack_parameters(parameters).loss(
            standardised, offsets, labels
        )
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    fitted = _unpack_parameters(
        _minimise_lbfgs(objective, np.zeros(features.shape[1] + 5))
    )
    weights = fitted.weights / std
    return ChainCrf(weights, fitted.bias - weights @ mean, fitted.transitions)


def _unpack_parameters(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:-5], parameters[-5], parameters[-4:].reshape(2, 2))


def _forward_backward_pass(
    emissions: np.ndarray,
    transitions: np.ndarray,
    pos: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Run a forward or backward pass over sequences of the given lengths, starting at ``pos``."""
    messages = np.zeros_like(emissions)
    while len(pos := pos[lengths > 1]):
        lengths = lengths[lengths > 1] - 1
        previous_scores = messages[pos] + emissions[pos]
        pos = pos + step
        messages[pos] = np.logaddexp.reduce(
            previous_scores[:, :, None] + transitions, axis=1
        )
    return messages


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _minimise_lbfgs(
    objective: Objective, x: np.ndarray, max_iterations: int = 80
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(x), deque(maxlen=20)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x

        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        x = x + direction
        if loss - trial[0] <= 1e-6 * abs(loss):
            break
        history.append((direction, trial[1] - gradient))
        loss, gradient = trial
    return x
