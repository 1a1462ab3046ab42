"""A small linear-chain conditional random field on numpy.

Sequences lie end to end in one feature matrix; `counts` holds their lengths. Every pass walks all
sequences of a batch in step, so its cost follows the longest sequence and the total length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First rows of the sequences, longest first, and how many sequences are longer than each step."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    return first, np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")


@dataclass
class LinearChain:
    """Weights of states by features, and of states by following states."""

    emit: np.ndarray
    move: np.ndarray

    def _passes(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marginals by row, expected moves, and log likelihood of the normalisers (all sequences summed)."""
        score = features @ self.emit.T
        top = score.max(axis=1, keepdims=True)
        local, move = np.exp(score - top), np.exp(self.move)
        first, alive = _steps(counts)
        forward, backward = np.empty_like(local), np.ones_like(local)
        log_total = top.sum()
        for t, n in enumerate(alive):
            rows = first[:n] + t
            now = local[rows] * (forward[rows - 1] @ move if t else 1.0)
            scale = now.sum(axis=1, keepdims=True)
            forward[rows] = now / scale
            log_total += np.log(scale).sum()
        moves = np.zeros_like(move)
        for t in range(len(alive) - 2, -1, -1):
            rows = first[: alive[t + 1]] + t
            after = local[rows + 1] * backward[rows + 1]
            back = after @ move.T
            pair = forward[rows][:, :, None] * after[:, None, :] * move
            total = pair.sum(axis=(1, 2))
            moves += (pair / total[:, None, None]).sum(axis=0)
            backward[rows] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), moves, log_total

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each state for every row, given its whole sequence."""
        return self._passes(features, counts)[0]

    def best_path(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The likeliest states of every sequence (Viterbi)."""
        best = features @ self.emit.T
        came = np.zeros(best.shape, np.int64)
        first, alive = _steps(counts)
        for t, n in enumerate(alive[1:], 1):
            rows = first[:n] + t
            ways = best[rows - 1][:, :, None] + self.move
            came[rows] = ways.argmax(axis=1)
            best[rows] += ways.max(axis=1)
        states = best.argmax(axis=1)
        for t in range(len(alive) - 2, -1, -1):
            rows = first[: alive[t + 1]] + t
            states[rows] = came[rows + 1, states[rows + 1]]
        return states


def fit(
    features: np.ndarray, states: np.ndarray, counts: np.ndarray, n_states: int = 2, steps: int = 150, decay: float = 1e-3
) -> LinearChain:
    """Maximum likelihood with a quadratic penalty, by gradient steps of adaptive size."""
    hot = np.eye(n_states)[states]
    inner = np.ones(len(states), bool)
    inner[np.cumsum(counts)[counts > 0] - 1] = False
    before = np.flatnonzero(inner)
    seen = hot[before].T @ hot[before + 1]
    weights = np.zeros((n_states, features.shape[1] + n_states))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    chain = LinearChain(weights[:, :-n_states], weights[:, -n_states:])
    for step in range(1, steps + 1):
        expected, moves, _ = chain._passes(features, counts)
        slope = np.hstack([(hot - expected).T @ features, seen - moves]) / len(states) - decay * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return chain
