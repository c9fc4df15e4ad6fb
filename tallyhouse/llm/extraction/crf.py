"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each position has features, which determine its emission score, and a transition type, which
selects the transition matrix that scores the previous and current labels together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.adam import Adam
from tallyhouse.llm.arrays import segment_ids, start_offsets

NUM_TRANSITION_TYPES = 2
_STEPS, _LEARNING_RATE, _PENALTY = 80, 0.3, 0.3


@dataclass(frozen=True)
class LabelledSequences:
    """Flattened sequences, with `lengths` per sequence and `feature_counts` per position."""

    lengths: np.ndarray
    feature_counts: np.ndarray
    features: np.ndarray
    links: np.ndarray
    labels: np.ndarray


def fit(sequences: LabelledSequences, num_features: int) -> dict[str, np.ndarray]:
    """Fit the weights by maximising the L2-regularised conditional log-likelihood.

    `emission` holds each feature's contribution to the score of label 1, and
    `transition[transition_type, previous, current]` holds the score of each label pair.
    """
    weights = {
        "emission": np.zeros(num_features),
        "transition": np.zeros((NUM_TRANSITION_TYPES, 2, 2)),
    }
    optimiser = Adam(weights)
    for step in range(_STEPS if len(sequences.labels) else 0):
        regularised_gradients = {
            name: gradient + _PENALTY * weights[name]
            for name, gradient in compute_gradients(weights, sequences).items()
        }
        optimiser.step(regularised_gradients, _LEARNING_RATE * (1 - step / _STEPS))
    return weights


def compute_gradients(
    weights: dict[str, np.ndarray], sequences: LabelledSequences
) -> dict[str, np.ndarray]:
    """Compute the gradient of the negative log-likelihood: expected minus observed counts."""
    position_ids = segment_ids(sequences.feature_counts)
    num_positions = len(sequences.labels)
    scores = np.bincount(
        position_ids, weights["emission"][sequences.features], num_positions
    )
    potentials = np.exp(np.stack([-scores, scores], axis=1) / 2)
    transitions = np.exp(weights["transition"])[sequences.links]

    # Run forward-backward over all sequences at once, normalising each message to sum to 1.
    starts = start_offsets(sequences.lengths)
    indices_by_step = [
        starts[sequences.lengths > step] + step
        for step in range(1, sequences.lengths.max())
    ]
    forward = _normalise_rows(potentials)
    backward = np.ones((num_positions, 2))
    for indices in indices_by_step:
        forward_message = np.einsum(
            "ni,nij->nj", forward[indices - 1], transitions[indices]
        )
        forward[indices] = _normalise_rows(forward_message * potentials[indices])
    for indices in reversed(indices_by_step):
        backward_message = np.einsum(
            "nij,nj->ni", transitions[indices], potentials[indices] * backward[indices]
        )
        backward[indices - 1] = _normalise_rows(backward_message)

    errors = _normalise_rows(forward * backward)[:, 1] - sequences.labels
    non_initial = np.setdiff1d(np.arange(num_positions), starts, assume_unique=True)
    pairwise = (
        forward[non_initial - 1, :, None]
        * transitions[non_initial]
        * (potentials * backward)[non_initial, None]
    )
    pairwise = _normalise_rows(pairwise.reshape(-1, 4))
    pairwise[
        np.arange(len(non_initial)),
        2 * sequences.labels[non_initial - 1] + sequences.labels[non_initial],
    ] -= 1
    transition_gradients = [
        pairwise[sequences.links[non_initial] == type_id].sum(axis=0)
        for type_id in range(NUM_TRANSITION_TYPES)
    ]
    return {
        "emission": np.bincount(
            sequences.features, errors[position_ids], len(weights["emission"])
        ),
        "transition": np.reshape(transition_gradients, (NUM_TRANSITION_TYPES, 2, 2)),
    }


def viterbi(
    scores: Sequence[float], transition_types: Sequence[int], transition: Sequence
) -> list[bool]:
    """Return the most probable labels, given emission scores for label 1. Ties go to label 0."""
    if not scores:
        return []
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score, transition_type in zip(scores[1:], transition_types[1:]):
        (trans_00, trans_01), (trans_10, trans_11) = transition[transition_type]
        backpointers.append(
            (
                best_1 + trans_10 > best_0 + trans_00,
                best_1 + trans_11 > best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 > best_0]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.einsum("ni->n", rows)[:, None]
