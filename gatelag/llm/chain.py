"""Forward-backward algorithm for a linear chain of binary tags.

The score of a tag sequence is the sum of ``scores[t]`` over tokens tagged 1, plus ``coupling`` for each
adjacent pair tagged 1. With two tags, a message is a scalar (the odds of tag 1) and each update is a
linear fractional map ``x -> (a x + b) / (c x + 1)``. These maps compose, so a parallel scan computes
all messages in O(log n) vectorised steps, even for a single long text.
"""

from __future__ import annotations

import numpy as np

# Clip scores here: probabilities already saturate in floating point, and the odds stay far from overflow.
_MAX_SCORE = 40.0


def compute_marginals(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of tag 1 for each token, and of both tags being 1 for each adjacent pair.

    The chains are concatenated and start at ``offsets``. The pairwise marginal is 0 across a chain boundary.
    """
    if not len(scores):
        return np.empty(0), np.empty(0)
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
    same_chain = np.ones(len(scores) + 1, dtype=bool)
    same_chain[offsets] = False
    edge_potentials = np.where(same_chain, np.exp(coupling), 1.0)
    forward = _solve_recurrence(odds * edge_potentials[:-1], odds, np.ones(len(odds)))
    backward = _solve_recurrence(
        (odds * edge_potentials[1:])[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]
    marginal_odds = forward * backward / odds
    pair_weights = forward[:-1] * backward[1:] * edge_potentials[1:-1]
    return marginal_odds / (1 + marginal_odds), same_chain[1:-1] * pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` with an initial value of 0."""
    if len(a) == 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[0], values[2::2] = b[0], (a[2::2] * previous + b[2::2]) / (
        c[2::2] * previous + 1
    )
    return values
