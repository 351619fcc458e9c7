"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO span tagging.

Features are a matrix with one row per template and one column per token. Sequences are processed as a batch, one
timestep at a time. Every sequence is implicitly padded with an OUTSIDE token at both ends.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import lengths_to_offsets

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)
MIN_FEATURE_COUNT = 4
TRAINING_STEPS = 80
LEARNING_RATE = 0.5
L2_PENALTY = 0.1


class Crf(NamedTuple):
    """A trained CRF. Per template, `weights` has a row of tag scores for each known value and one for unknowns."""

    known_values: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(
            self.weights.take(indices, axis=0)
            for indices in _iter_weight_indices(features, self.known_values)
        )

    def tag(self, features: np.ndarray, seq_starts: np.ndarray) -> np.ndarray:
        return decode_tags(self.emissions(features), self.transitions, seq_starts)


def decode_tags(
    emissions: np.ndarray, transitions: np.ndarray, seq_starts: np.ndarray
) -> np.ndarray:
    """Return the most likely tags for every sequence. `seq_starts` is true at each sequence's first token.

    A token whose OUTSIDE score leads by more than any pair of transitions can offset is OUTSIDE on the best path.
    Splitting sequences at these tokens preserves the result, so Viterbi only runs on the short spans between them.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
    span_upper_bound = np.maximum(
        emissions[:, BEGIN] + max_gain[BEGIN], emissions[:, INSIDE] + max_gain[INSIDE]
    )
    ambiguous = np.flatnonzero(span_upper_bound >= emissions[:, OUTSIDE])
    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[ambiguous] = viterbi(
        emissions[ambiguous],
        transitions,
        seq_starts[ambiguous] | (np.diff(ambiguous, prepend=-2) > 1),
    )
    return tags


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, seq_starts: np.ndarray
) -> np.ndarray:
    timesteps = _indices_by_timestep(seq_starts)
    best_scores = emissions + transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.int8)
    for idx in timesteps:
        path_scores = best_scores[idx - 1][:, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] = path_scores.max(axis=1) + emissions[idx]
    tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(timesteps):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def fit(features: np.ndarray, tags: np.ndarray, seq_starts: np.ndarray) -> Crf:
    """Train a CRF by maximizing the L2-regularized conditional log-likelihood of `tags` with RMSProp-style updates."""
    value_counts = (np.unique(values, return_counts=True) for values in features)
    known_values = [
        values[counts >= MIN_FEATURE_COUNT] for values, counts in value_counts
    ]
    indices = np.array(list(_iter_weight_indices(features, known_values)))
    weights = np.zeros((sum(map(len, known_values)) + len(known_values), len(TAGS)))
    transitions = np.zeros((len(TAGS), len(TAGS)))

    observed = np.eye(len(TAGS))[tags]
    observed_trans = np.zeros_like(transitions)
    np.add.at(
        observed_trans, (np.where(seq_starts, OUTSIDE, np.roll(tags, 1)), tags), 1
    )
    np.add.at(observed_trans, (tags[np.roll(seq_starts, -1)], OUTSIDE), 1)
    sq_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(TRAINING_STEPS):
        expected, expected_trans = forward_backward(
            weights.take(indices, axis=0).sum(axis=0), transitions, seq_starts
        )
        weight_grad = [
            sum(np.bincount(idx, errors, len(weights)) for idx in indices)
            for errors in (observed - expected).T
        ]
        grads = (
            np.transpose(weight_grad) - L2_PENALTY * weights,
            observed_trans - expected_trans - L2_PENALTY * transitions,
        )
        for params, grad, sq_grad_sum in zip(
            (weights, transitions), grads, sq_grad_sums
        ):
            sq_grad_sum[:] = 0.8 * sq_grad_sum + grad**2
            params += LEARNING_RATE * grad / np.sqrt(sq_grad_sum + 1)
    return Crf(known_values, weights.astype(np.float32), transitions.astype(np.float32))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, seq_starts: np.ndarray
) -> tuple:
    """Return each token's marginal tag probabilities and the expected count of each transition."""
    timesteps = _indices_by_timestep(seq_starts)
    seq_ends = np.roll(seq_starts, -1)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = _normalize_rows(exp_emissions * exp_trans[OUTSIDE])
    backward = np.tile(exp_trans[:, OUTSIDE], (len(exp_emissions), 1))
    for idx in timesteps:
        forward[idx] = _normalize_rows(
            forward[idx - 1] @ exp_trans * exp_emissions[idx]
        )
    for idx in reversed(timesteps):
        backward[idx - 1] = _normalize_rows(
            (backward[idx] * exp_emissions[idx]) @ exp_trans.T
        )

    prev_forward = np.where(
        seq_starts[:, None], np.eye(len(TAGS))[OUTSIDE], np.roll(forward, 1, axis=0)
    )
    incoming = prev_forward @ exp_trans
    outgoing = exp_emissions * backward
    outgoing /= (incoming * outgoing).sum(axis=1, keepdims=True)
    marginals = incoming * outgoing
    expected_trans = prev_forward.T @ outgoing * exp_trans
    expected_trans[:, OUTSIDE] += marginals[seq_ends].sum(axis=0)
    return marginals, expected_trans


def _indices_by_timestep(seq_starts: np.ndarray) -> list[np.ndarray]:
    """Group the token indices of all sequences by timestep, starting from each sequence's second token."""
    starts = np.flatnonzero(seq_starts)
    lengths = np.diff(starts, append=len(seq_starts))
    sorted_starts = starts[np.argsort(-lengths)]
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))
    return [
        sorted_starts[: active_counts[step]] + step
        for step in range(1, len(active_counts) - 1)
    ]


def _iter_weight_indices(
    features: np.ndarray, known_values: list[np.ndarray]
) -> Iterator[np.ndarray]:
    template_offsets = lengths_to_offsets([len(vocab) + 1 for vocab in known_values])
    for values, vocab, offset in zip(features, known_values, template_offsets):
        yield pc.index_in(values, pa.array(vocab)).fill_null(
            len(vocab)
        ).to_numpy() + offset


def _normalize_rows(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=1, keepdims=True)
