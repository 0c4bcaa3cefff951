"""A linear-chain conditional random field with two labels (Lafferty et al. 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from citydesk.llm.batches import lengths_to_offsets

_STEPS, _STEP_SIZE = 80, 0.3


@dataclass(frozen=True)
class Chain:
    """An input sequence: each item's features, and whether it is linked (``bonded``) to the previous item."""

    features: Sequence[Sequence[str]]
    bonded: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: per-feature emission weights for label 1, and ``transitions[bonded][previous label][label]``."""

    weights: Mapping[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most probable labels using the Viterbi algorithm. Ties resolve to label 0."""
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features, bonded in zip(chain.features, chain.bonded):
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[bonded]
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            emission = sum(map(self.weights.get, features, repeat(0.0)))
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def pair_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute each item's (previous label, label) marginals, running forward-backward over all chains at once.

    ``scores`` holds the concatenated chains and has the same shape as the result. The previous label of a chain's first
    item is 0.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    for indices in indices_by_step:
        message = np.einsum("ia,iab->ib", forward[indices - 1], potentials[indices - 1])
        forward[indices] = message / message.sum(axis=1, keepdims=True)
    for indices in reversed(indices_by_step):
        message = np.einsum("iab,ib->ia", potentials[indices], backward[indices])
        backward[indices - 1] = message / message.sum(axis=1, keepdims=True)
    joint = forward[:, :, None] * potentials * backward[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def fit_chains(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]], l2_penalty: float = 0.5
) -> ChainModel:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with Adam (Kingma and Ba 2015)."""
    item_features = [features for chain in chains for features in chain.features]
    feature_names = sorted({name for features in item_features for name in features})
    feature_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}
    feature_ids = np.array(
        [feature_to_id[name] for features in item_features for name in features],
        np.int64,
    )
    item_indices = np.repeat(
        np.arange(len(item_features)), list(map(len, item_features))
    )
    bonded = np.array([bond for chain in chains for bond in chain.bonded], np.int64)
    label_pairs = np.array(
        [
            2 * prev_label + label
            for chain_labels in labels
            for prev_label, label in zip([0, *chain_labels], chain_labels)
        ],
        np.int64,
    )
    observed = np.eye(4)[label_pairs].reshape(-1, 2, 2)
    lengths = np.array(list(map(len, labels)), np.int64)

    parameters, first_moment, second_moment = np.zeros((3, 8 + len(feature_names)))
    for step in range(1, _STEPS + 1):
        scores = parameters[:8].reshape(2, 2, 2)[bonded]
        scores[:, :, 1] += np.bincount(
            item_indices, parameters[8:][feature_ids], len(item_features)
        )[:, None]
        residuals = pair_marginals(scores, lengths) - observed
        transition_grads = [
            residuals[bonded == bond].sum(axis=0).ravel() for bond in (0, 1)
        ]
        feature_grads = np.bincount(
            feature_ids,
            residuals[:, :, 1].sum(axis=1)[item_indices],
            len(feature_names),
        )
        gradient = (
            np.concatenate([*transition_grads, feature_grads]) + l2_penalty * parameters
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        parameters = parameters - _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
    return ChainModel(
        dict(zip(feature_names, parameters[8:].tolist())),
        parameters[:8].reshape(2, 2, 2).tolist(),
    )
