"""A linear-chain conditional random field with batched training and decoding."""

import itertools
from typing import NamedTuple

import numpy as np

from riskloom.llm.solvers import adam
from riskloom.llm.words import counts_to_offsets, ranges


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step can be vectorised.

    ``order`` holds the item indices in packed order, and ``steps`` holds its slice for each time step.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        start_offsets = counts_to_offsets(lengths)[longest_first][
            ranges(0, batch_sizes)
        ]
        self.order = start_offsets + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.steps = list(
            itertools.starmap(
                slice, itertools.pairwise(counts_to_offsets(batch_sizes).tolist())
            )
        )

    def moves(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) item slices for each time step after the first."""
        return [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in itertools.pairwise(self.steps)
        ]


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature-to-tag emission weights and tag-to-tag transition weights."""

    emissions: np.ndarray
    transitions: np.ndarray

    def item_scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per item and tag; ``features`` has a column of feature ids per item."""
        scores = self.emissions.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.emissions.take(row, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely tags for concatenated sequences of the given lengths."""
        packed = PackedSequences(lengths)
        step_pairs = packed.moves()
        best_scores = np.ascontiguousarray(
            self.item_scores(features).take(packed.order, axis=0).T
        )
        transitions = self.transitions[:, :, None]
        for prev_step, step in step_pairs:
            best_scores[:, step] += (best_scores[:, None, prev_step] + transitions).max(
                axis=0
            )
        # Take each sequence's highest-scoring final tag, then backtrack to recover the others.
        path = best_scores.argmax(axis=0)
        for prev_step, step in reversed(step_pairs):
            path[prev_step] = (
                best_scores[:, prev_step] + self.transitions[:, path[step]]
            ).argmax(axis=0)
        tags = np.empty_like(path)
        tags[packed.order] = path
        return tags

    def marginals(
        self, features: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on packed items; return tag marginals and expected transition counts."""
        scores = self.item_scores(features)
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = likelihood / likelihood.sum(axis=1, keepdims=True)
        for prev_step, step in packed.moves():
            forward_message = forward[prev_step] @ exp_transitions
            likelihood[step] /= (forward_message * likelihood[step]).sum(
                axis=1, keepdims=True
            )
            forward[step] = forward_message * likelihood[step]
        backward = np.ones_like(forward)
        expected = np.zeros_like(exp_transitions)
        for prev_step, step in reversed(packed.moves()):
            backward_message = likelihood[step] * backward[step]
            backward[prev_step] = backward_message @ exp_transitions.T
            expected += forward[prev_step].T @ backward_message
        return forward * backward, expected * exp_transitions


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    steps: int = 60,
    l2_penalty: float = 0.05,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood; ``shape`` is (n_features, n_tags)."""
    packed = PackedSequences(lengths)
    n_tags = shape[1]
    feature_ids, features = np.unique(features[:, packed.order], return_inverse=True)
    targets = np.eye(n_tags)[tags[packed.order]]
    observed = sum(
        targets[prev_step].T @ targets[step] for prev_step, step in packed.moves()
    )

    def compute_gradient(weights: np.ndarray, _: int) -> np.ndarray:
        probabilities, expected = LinearChainCRF(
            weights[n_tags:], weights[:n_tags]
        ).marginals(features, packed)
        residuals = np.ascontiguousarray((probabilities - targets).T)
        emission_grad = [
            sum(np.bincount(row, r, len(feature_ids)) for row in features)
            for r in residuals
        ]
        return (
            np.vstack([expected - observed, np.transpose(emission_grad)])
            + l2_penalty * weights
        )

    weights = adam(
        compute_gradient,
        np.zeros((n_tags + len(feature_ids), n_tags)),
        steps,
        rate=0.25,
    )
    emissions = np.zeros(shape, np.float32)
    emissions[feature_ids] = weights[n_tags:]
    return LinearChainCRF(emissions, weights[:n_tags].astype(np.float32))
