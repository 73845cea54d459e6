"""Linear-chain conditional random fields (Lafferty et al., 2001), vectorized across sequences.

``emissions`` has one row of label scores per position, with sequences concatenated and delimited
by ``offsets``. ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path. Ties go to the lower label."""
    timesteps = _positions_by_timestep(offsets)
    scores = emissions.copy()
    for pos in timesteps:
        scores[pos] += (scores[pos - 1].T[:, :, None] + transitions[:, None, :]).max(
            axis=0
        )
    labels = scores.argmax(axis=1)
    for pos in reversed(timesteps):
        labels[pos - 1] = (scores[pos - 1] + transitions.T[labels[pos]]).argmax(axis=1)
    return labels


def viterbi_batched(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode a batch of equal-length sequences, much faster than ``viterbi``.

    ``emissions`` is indexed by (position, label, sequence) and the result by (position, sequence).
    """
    scores = emissions.copy()
    for previous, current in pairwise(scores):
        current += (previous[:, None] + transitions[:, :, None]).max(axis=0)
    labels = [scores[-1].argmax(axis=0)]
    for previous in scores[-2::-1]:
        labels.append((previous + transitions.take(labels[-1], axis=1)).argmax(axis=0))
    return np.stack(labels[::-1])


def loss_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients using the forward-backward algorithm."""
    timesteps = _positions_by_timestep(offsets)
    emission_weights = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    transition_weights = np.exp(transitions, dtype=np.float64)
    alpha = _normalize_rows(emission_weights)
    beta = np.ones_like(emission_weights)
    for pos in timesteps:
        alpha[pos] = _normalize_rows(
            alpha[pos - 1] @ transition_weights * emission_weights[pos]
        )
    for pos in reversed(timesteps):
        beta[pos - 1] = _normalize_rows(
            (beta[pos] * emission_weights[pos]) @ transition_weights.T
        )

    emission_grad = _normalize_rows(alpha * beta)
    emission_grad[np.arange(len(labels)), labels] -= 1
    pos = np.concatenate([np.zeros(0, np.int64), *timesteps])
    prev_alpha = alpha[pos - 1]
    weighted_beta = beta[pos] * emission_weights[pos]
    weighted_beta /= (prev_alpha @ transition_weights * weighted_beta).sum(
        axis=1, keepdims=True
    )
    transition_grad = transition_weights * (prev_alpha.T @ weighted_beta)
    np.subtract.at(transition_grad, (labels[pos - 1], labels[pos]), 1)
    return emission_grad, transition_grad


def _positions_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group positions by timestep, skipping the first position of each sequence."""
    timesteps = []
    pos = offsets[:-1] + 1
    ends = offsets[1:]
    while (active := pos < ends).any():
        timesteps.append(pos[active])
        pos, ends = timesteps[-1] + 1, ends[active]
    return timesteps


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
