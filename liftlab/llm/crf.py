"""A linear-chain conditional random field over categorical token features (Lafferty et al., 2001).

Sequences are concatenated into one *chain*, with separators before, between and after them.
``features`` holds weight indices, with one row per feature type and one column per position.
Separators always have tag 0, so the sequences are independent of each other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from liftlab.llm.adam import adam_optimize
from liftlab.llm.arrays import find_run_bounds

_STEPS = 150
_SEQUENCES_PER_STEP = 128
_RATE = 0.25
_WEIGHT_DECAY = 2e-4


class LinearChainCRF(NamedTuple):
    """Emission weights per tag and feature value, and transition weights per pair of tags."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_separator: np.ndarray,
        tags: np.ndarray,
        shape: tuple[int, int],
    ) -> LinearChainCRF:
        """Maximize the likelihood of ``tags``; ``shape`` is (number of tags, number of features)."""
        first, last = find_run_bounds(is_separator)
        first, last = first[~is_separator[first]], last[~is_separator[first]]
        rng = np.random.default_rng(0)

        def compute_batch_gradients(weights: list[np.ndarray]) -> list[np.ndarray]:
            batch = rng.integers(len(first), size=_SEQUENCES_PER_STEP)
            steps = np.arange((last - first)[batch].max() + 3)[:, None]
            positions = np.minimum(first[batch] - 1 + steps, last[batch] + 1)
            grads = cls(*weights).gradients(
                features[:, positions], is_separator[positions], tags[positions]
            )
            return [
                grad / _SEQUENCES_PER_STEP + _WEIGHT_DECAY * weight
                for grad, weight in zip(grads, weights)
            ]

        initial_weights = [np.zeros(shape), np.zeros((shape[0], shape[0]))]
        return cls(
            *adam_optimize(initial_weights, compute_batch_gradients, _STEPS, _RATE)
        )

    def scores(self, features: np.ndarray, is_separator: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each position, relative to tag 0."""
        scores = np.zeros((len(self.emissions), *is_separator.shape))
        for score, weights in zip(scores[1:], self.emissions[1:] - self.emissions[0]):
            for feature_ids in features:
                score += weights.take(feature_ids)
            score[is_separator] = -np.inf
        return scores

    def gradients(
        self, features: np.ndarray, is_separator: np.ndarray, tags: np.ndarray
    ) -> LinearChainCRF:
        """Return the gradient of the negative log likelihood, given one sequence per column."""
        num_tags, num_features = self.emissions.shape
        scores = np.moveaxis(self.scores(features, is_separator), 0, -1)
        exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_scores.copy()
        backward = exp_scores.copy()
        for step in range(1, len(exp_scores)):
            forward[step] = _normalize(
                forward[step - 1] @ exp_transitions * exp_scores[step]
            )
            backward[-step - 1] = _normalize(
                backward[-step] @ exp_transitions.T * exp_scores[-step - 1]
            )
        joint = forward[:-1] @ exp_transitions * backward[1:]
        normalizer = joint.sum(axis=-1, keepdims=True)
        one_hot = np.eye(num_tags)[tags]
        residuals = (joint / normalizer - one_hot[1:]).reshape(-1, num_tags)
        feature_ids = features[:, 1:].ravel()
        grad_emissions = [
            np.bincount(feature_ids, np.tile(residual, len(features)), num_features)
            for residual in residuals.T
        ]
        axes = ([0, 1], [0, 1])
        expected_counts = exp_transitions * np.tensordot(
            forward[:-1], backward[1:] / normalizer, axes
        )
        return LinearChainCRF(
            np.array(grad_emissions),
            expected_counts - np.tensordot(one_hot[:-1], one_hot[1:], axes),
        )

    def decode(self, features: np.ndarray, is_separator: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for a chain."""
        return viterbi(self.scores(features, is_separator), self.transitions)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag path for ``scores[tag, position]``, with tag 0 before and after the chain.

    The chain is split into blocks that are vectorized together, so a million tokens take a few
    thousand array operations. Each block is scored for every pair of entry and exit tags, a Viterbi
    pass over the blocks selects those tags, and then all blocks are backtracked. The result is exact.
    """
    num_tags, length = scores.shape
    block_size = int(length**0.5 / 2) + 1
    num_blocks = length // block_size + 1
    block_scores = np.full((num_tags, num_blocks * block_size), -np.inf)
    block_scores[0] = 0
    block_scores[:, :length] = scores
    block_scores = (
        block_scores.reshape(num_tags, num_blocks, block_size).transpose(2, 0, 1).copy()
    )

    trellis = np.empty((block_size, num_tags, num_tags, num_blocks))
    trellis[0] = transitions.T[:, :, None] + block_scores[0][:, None]
    for step in range(1, block_size):
        np.max(
            trellis[step - 1][:, None] + transitions[:, :, None, None],
            axis=0,
            out=trellis[step],
        )
        trellis[step] += block_scores[step][:, None]

    path_scores = np.where(np.arange(num_tags), -np.inf, 0)
    backpointers = []
    for block_transitions in trellis[-1].transpose(2, 0, 1):
        candidates = block_transitions + path_scores
        backpointers.append(candidates.argmax(axis=1))
        path_scores = candidates.max(axis=1)
    boundary_tags = [0]
    for backpointer in reversed(backpointers):
        boundary_tags.append(backpointer[boundary_tags[-1]])
    boundary_tags = np.array(boundary_tags[::-1])

    tags = np.empty((block_size, num_blocks), np.int64)
    tags[-1] = boundary_tags[1:]
    entry_indices = boundary_tags[:-1] * num_blocks + np.arange(num_blocks)
    for step in reversed(range(block_size - 1)):
        prefix_scores = trellis[step].reshape(num_tags, -1).take(entry_indices, axis=1)
        tags[step] = (prefix_scores + transitions.take(tags[step + 1], axis=1)).argmax(
            axis=0
        )
    return tags.T.ravel()[:length]
