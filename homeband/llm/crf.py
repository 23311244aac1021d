"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging.

Each token has one feature index per template. Scores are relative to the outside tag, and every sequence
is implicitly padded with an outside token at both ends.
"""

import math
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_IMPOSSIBLE_SCORE = -1e9


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights[tag - 1, feature]`` for the begin and inside tags, and ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        num_features: int,
        num_steps: int = 80,
        l2: float = 0.1,
    ) -> "ChainModel":
        """Maximize the conditional likelihood of short tagged sequences with RMSProp.

        Feature indices must be less than ``num_features``.
        """
        lengths = np.diff(offsets)
        # Build a (position, sequence) grid, padding both ends of each sequence with outside tokens.
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        grid_index = np.arange(len(tags)) - offsets[sequence_ids] + 1, sequence_ids
        gold_tags = np.zeros((lengths.max(initial=0) + 2, len(lengths)), np.int64)
        gold_tags[grid_index] = tags
        observed_counts = np.bincount(
            (3 * gold_tags[:-1] + gold_tags[1:]).ravel(), minlength=9
        ).reshape(3, 3)
        potentials = np.zeros((*gold_tags.shape, 3))
        potentials[:, :, OUTSIDE] = 1

        params = np.zeros((2, num_features)), np.zeros((3, 3))
        model = cls(*params)
        squared_grads = [np.full_like(param, 1e-8) for param in params]
        for _ in range(num_steps):
            potentials[grid_index] = np.exp(model.emissions(features)).T
            marginals, expected_counts = _forward_backward(
                potentials, np.exp(model.transitions)
            )
            errors = (np.eye(3)[tags] - marginals[grid_index]).T[BEGIN:].copy()
            weight_grad = np.array(
                [
                    sum(
                        np.bincount(template, error, num_features)
                        for template in features
                    )
                    for error in errors
                ]
            )
            for param, grad, squared_grad in zip(
                params, (weight_grad, observed_counts - expected_counts), squared_grads
            ):
                grad = grad - l2 * param
                squared_grad[:] = 0.8 * squared_grad + grad**2
                param += 0.4 * grad / np.sqrt(squared_grad)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (tags, tokens) from ``features`` of shape (templates, tokens)."""
        scores = np.zeros((3, len(features[0])))
        for template in features:
            scores[BEGIN:] += self.weights.take(template, axis=1)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for concatenated sequences delimited by ``offsets``."""
        lengths = np.diff(offsets)
        positions = np.arange(offsets[-1]) + np.repeat(np.arange(len(lengths)), lengths)
        block_size = math.isqrt(int(offsets[-1]) + len(lengths)) + 1
        scores = np.full((3, block_size * block_size), _IMPOSSIBLE_SCORE)
        scores[OUTSIDE] = 0
        scores[:, positions] = self.emissions(features)
        return _viterbi(
            scores.reshape(3, block_size, block_size).transpose(2, 0, 1).copy(),
            self.transitions,
        ).T.ravel()[positions]


def _forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal tag probabilities for each grid cell and the expected transition counts."""
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scaled = potentials.copy()
    pair_sums = np.zeros((3, 3))
    for step in range(1, len(potentials)):
        forward_message = forward[step - 1] @ transition_potentials
        scaled[step] /= (forward_message * potentials[step]).sum(axis=1, keepdims=True)
        forward[step] = forward_message * scaled[step]
    for step in range(len(potentials) - 1, 0, -1):
        backward_message = scaled[step] * backward[step]
        backward[step - 1] = backward_message @ transition_potentials.T
        pair_sums += forward[step - 1].T @ backward_message
    return forward * backward, pair_sums * transition_potentials


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Find the best tag path, ending in the outside tag, for one chain reshaped to ``scores[step, tag, block]``.

    All blocks are decoded in parallel from every possible preceding tag and then stitched together. This yields the
    standard Viterbi path in about the square root of the number of steps.
    """
    num_steps, _, num_blocks = scores.shape
    best_scores = transitions[:, :, None] + scores[0]
    backpointers = np.zeros((num_steps, 3, 3, num_blocks), np.int8)
    for step in range(1, num_steps):
        outside, begin, inside = (
            best_scores[:, None, tag] + transitions[tag, :, None] for tag in TAGS
        )
        best_scores = np.maximum(outside, begin)
        backpointers[step] = np.where(inside > best_scores, INSIDE, begin > outside)
        best_scores = np.maximum(best_scores, inside) + scores[step]

    path_scores = np.array([0, _IMPOSSIBLE_SCORE, _IMPOSSIBLE_SCORE])
    block_backpointers = []
    for block in range(num_blocks):
        candidate_scores = path_scores[:, None] + best_scores[:, :, block]
        block_backpointers.append(candidate_scores.argmax(axis=0))
        path_scores = candidate_scores.max(axis=0)
    boundary_tags = np.zeros(num_blocks + 1, np.int64)
    for block in reversed(range(num_blocks)):
        boundary_tags[block] = block_backpointers[block][boundary_tags[block + 1]]

    tags = np.tile(boundary_tags[1:], (num_steps, 1))
    for step in range(num_steps - 1, 0, -1):
        tags[step - 1] = backpointers[
            step, boundary_tags[:-1], tags[step], np.arange(num_blocks)
        ]
    return tags
