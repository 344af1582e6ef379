"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in numpy.

Variable-length sequences are batched without padding. Their tokens are concatenated into flat
arrays, and each timestep of a recursion is vectorised across all sequences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from clicktide.llm.arrays import sizes_to_offsets

_ROUNDING = 1e-3


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights per feature and label, and transition weights per label pair.

    A token is a row of feature indices. Every sequence has implicit start and end tokens with
    label 0. A weight of minus infinity marks a forbidden transition.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, tokens: np.ndarray) -> np.ndarray:
        """Return the emission score of each label for each token."""
        return sum(self.weights[features] for features in tokens.T)

    def decode(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict the label of each token using Viterbi decoding."""
        return self.best_labels(self.emissions(tokens), lengths)

    def gains(self, emissions: np.ndarray) -> np.ndarray:
        """Return an upper bound on the path score each token can add with a nonzero label."""
        entry_gains = self.transitions[:, 1:].max(axis=0) - self.transitions[0, 0]
        return (emissions[:, 1:] + entry_gains).max(axis=1) - emissions[:, 0]

    def undecided(self, gains: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that may have a nonzero label on the best path.

        A run of nonzero labels must score at least as high as an all-zero run. A token outside all
        runs with sufficient :meth:`gains` therefore has label 0 and needs no decoding.
        """
        exit_gain = self.transitions[1:, 0].max() - self.transitions[0, 0]
        prefix_sums = np.append(0, np.cumsum(gains))
        max_run_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero(max_run_gains + exit_gain >= -_ROUNDING)

    def best_labels(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict labels as in :meth:`decode`, using precomputed emission scores."""
        scores = emissions.copy()
        timesteps = _indices_by_timestep(lengths)
        backpointers = np.zeros(scores.shape, np.uint8)
        scores[timesteps[0]] += self.transitions[0]
        for indices in timesteps[1:]:
            candidate_scores = scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = candidate_scores.argmax(axis=1)
            scores[indices] += candidate_scores.max(axis=1)
        labels = (scores + self.transitions[:, 0]).argmax(axis=1)
        for indices in reversed(timesteps[1:]):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def expectations(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals and expected transition counts using forward-backward."""
        scores = self.emissions(tokens)
        timesteps = _indices_by_timestep(lengths)
        exp_transitions = np.exp(self.transitions)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = _normalise_rows(exp_emissions * exp_transitions[0])
        for indices in timesteps[1:]:
            forward[indices] = _normalise_rows(
                (forward[indices - 1] @ exp_transitions) * exp_emissions[indices]
            )
        backward = np.tile(exp_transitions[:, 0], (len(exp_emissions), 1))
        expected_counts = np.zeros_like(exp_transitions)
        for indices in reversed(timesteps[1:]):
            weighted_backward = exp_emissions[indices] * backward[indices]
            prev_backward = weighted_backward @ exp_transitions.T
            normaliser = (forward[indices - 1] * prev_backward).sum(
                axis=1, keepdims=True
            )
            expected_counts += (
                (forward[indices - 1] / normaliser).T
                @ weighted_backward
                * exp_transitions
            )
            backward[indices - 1] = _normalise_rows(prev_backward)
        marginals = _normalise_rows(forward * backward)
        expected_counts[0] += marginals[timesteps[0]].sum(axis=0)
        expected_counts[:, 0] += marginals[np.cumsum(lengths) - 1].sum(axis=0)
        return marginals, expected_counts


def train_crf(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    n_features: int,
    allowed_transitions: np.ndarray,
    epochs: int = 8,
    batch_size: int = 32,
    learning_rate: float = 0.3,
    l2: float = 0.01,
) -> LinearChainCrf:
    """Maximise the L2-regularised likelihood of ``(tokens, labels)`` sequences with AdaGrad."""
    model = LinearChainCrf(
        np.zeros((n_features, len(allowed_transitions))),
        np.where(allowed_transitions, 0.0, -np.inf),
    )
    parameters = (model.weights, model.transitions)
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(sequences))
        for start in range(0, len(order), batch_size):
            batch = [sequences[index] for index in order[start : start + batch_size]]
            for param, accumulator, gradient in zip(
                parameters, accumulators, _compute_gradients(model, batch)
            ):
                gradient += l2 * np.where(np.isfinite(param), param, 0)
                accumulator += gradient**2
                param -= learning_rate * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: LinearChainCrf, batch: Sequence[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients as expected minus observed counts."""
    tokens, labels = (np.concatenate(arrays) for arrays in zip(*batch))
    errors, transition_grad = model.expectations(
        tokens, np.array([len(seq_labels) for _, seq_labels in batch])
    )
    errors[np.arange(len(labels)), labels] -= 1
    for _, seq_labels in batch:
        for prev_label, next_label in pairwise([0, *seq_labels, 0]):
            transition_grad[prev_label, next_label] -= 1
    weight_grad = np.zeros_like(model.weights)
    np.add.at(weight_grad, tokens, errors[:, None, :])
    return weight_grad, transition_grad


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat-array indices of the tokens at each timestep."""
    by_length = np.argsort(-lengths, kind="stable")
    starts = sizes_to_offsets(lengths)[by_length]
    active_counts = np.searchsorted(-lengths[by_length], -np.arange(lengths.max()))
    return [starts[:count] + timestep for timestep, count in enumerate(active_counts)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
