"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights of all items labelled true, plus a
transition weight for each adjacent pair. Transition weights depend on the pair's link kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

# Learning rate and decay rates (beta1, beta2) of the Adam optimizer.
_STEP, _MOMENTUM, _SMOOTHING = 0.15, 0.9, 0.99


class LabelledSequence(NamedTuple):
    """A labelled sequence. `links[i]` is the kind of link between items i - 1 and i."""

    features: Sequence[Sequence[str]]
    links: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """A fitted CRF. `transitions[kind][a][b]` is the weight of label b following label a."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to false."""
        if not features:
            return []
        scores = [sum(map(self.weights.get, item, repeat(0.0))) for item in features]
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score, kind in zip(scores[1:], links[1:]):
            from_false, from_true = self.transitions[kind]
            to_false = best_false + from_false[0], best_true + from_true[0]
            to_true = best_false + from_false[1], best_true + from_true[1]
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + score
        labels = [best_true > best_false]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class LogLikelihood:
    """The log-likelihood of labelled sequences as a function of a flat parameter vector.

    The sequences are concatenated. `_steps[t]` indexes the items at position t + 1 of each
    sequence, so the forward and backward passes are vectorized across sequences.
    """

    def __init__(
        self, sequences: Sequence[LabelledSequence], num_link_kinds: int
    ) -> None:
        items = [item for seq in sequences for item in seq.features]
        self.names = sorted({name for item in items for name in item})
        self.size = len(self.names) + 4 * num_link_kinds
        feature_index = {name: i for i, name in enumerate(self.names)}
        self._features = np.array(
            [feature_index[name] for item in items for name in item], int
        )
        self._item_of = np.repeat(np.arange(len(items)), [len(item) for item in items])
        self._links = np.concatenate([seq.links for seq in sequences]).astype(int)
        self._labels = np.concatenate([seq.labels for seq in sequences]).astype(int)
        self._lengths = np.array([len(seq.labels) for seq in sequences])
        self._firsts = np.cumsum(self._lengths) - self._lengths
        self._steps = [
            self._firsts[self._lengths > t] + t for t in range(1, self._lengths.max())
        ]
        self._followers = np.setdiff1d(np.arange(len(items)), self._firsts)

    def split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the parameter vector into feature weights and transition weights."""
        return params[: len(self.names)], params[len(self.names) :].reshape(-1, 2, 2)

    def value_and_gradient(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.split(params)
        emissions = np.zeros((len(self._labels), 2))
        emissions[:, 1] = np.bincount(
            self._item_of, weights[self._features], len(emissions)
        )
        log_potentials = transitions[self._links] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._steps:
            path_scores = forward[idx - 1, :, None] + log_potentials[idx]
            forward[idx] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for idx in reversed(self._steps):
            path_scores = log_potentials[idx] + backward[idx, None, :]
            backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        log_z = np.logaddexp(*(forward + backward)[self._firsts].T)
        backward -= np.repeat(log_z, self._lengths)[:, None]

        idx = self._followers
        observed = (self._links[idx], self._labels[idx - 1], self._labels[idx])
        expected = np.exp(
            forward[idx - 1, :, None] + log_potentials[idx] + backward[idx, None, :]
        )
        transition_grad = np.zeros_like(transitions)
        np.add.at(transition_grad, observed, 1)
        np.subtract.at(transition_grad, self._links[idx], expected)
        residuals = self._labels - np.exp(forward[:, 1] + backward[:, 1])
        feature_grad = np.bincount(
            self._features, residuals[self._item_of], len(weights)
        )
        value = (
            emissions[:, 1] @ self._labels + transitions[observed].sum() - log_z.sum()
        )
        return value, np.concatenate([feature_grad, transition_grad.ravel()])


def fit(
    sequences: Sequence[LabelledSequence],
    num_link_kinds: int,
    l2_penalty: float = 0.3,
    epochs: int = 120,
) -> ChainModel:
    """Fit a CRF by maximizing the log-likelihood minus `l2_penalty` times half the squared L2 norm.

    With no training items, all weights are 0 and the model labels everything false.
    """
    sequences = [seq for seq in sequences if seq.labels]
    if not sequences:
        return ChainModel({}, np.zeros((num_link_kinds, 2, 2)).tolist())
    likelihood = LogLikelihood(sequences, num_link_kinds)
    params, first_moment, second_moment = np.zeros((3, likelihood.size))
    for step in range(1, epochs + 1):
        gradient = likelihood.value_and_gradient(params)[1] - l2_penalty * params
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-8
        params += _STEP * first_moment / (1 - _MOMENTUM**step) / scale
    weights, transitions = likelihood.split(params)
    return ChainModel(
        dict(zip(likelihood.names, weights.tolist())), transitions.tolist()
    )
