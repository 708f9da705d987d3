"""Interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays.

Estimation follows Chen and Goodman (1999), with one discount per order. Each n-gram is a row of
code points, where the last is predicted from the preceding context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16

_DEFAULT_DISCOUNT = 0.75
# An odd multiplier taken from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row. Empty rows all hash to the same value."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table from hash to value, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NgramOrder:
    """Discounted n-gram probabilities and per-context backoff weights for one model order."""

    shares: HashArray
    backoffs: HashArray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> NgramOrder:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, weights=counts)
        discounted_probs = (counts - discount) / totals[context_ids]
        backoffs = discount * np.bincount(context_ids) / totals
        hashes = hash_ngrams(ngrams)
        sort_indices = np.argsort(hashes)
        return cls(
            HashArray(
                hashes[sort_indices], discounted_probs[sort_indices].astype(np.float32)
            ),
            HashArray(contexts, backoffs.astype(np.float32)),
        )


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model for one language, with orders stored from unigrams upward."""

    orders: tuple[NgramOrder, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model to the `counts` of one or more distinct highest-order n-grams.

        Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
        """
        orders = []
        while ngrams.shape[1]:
            orders.append(NgramOrder.estimate(ngrams, counts))
            suffixes = hash_ngrams(ngrams[:, 1:])
            _, first_indices, counts = np.unique(
                suffixes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(tuple(reversed(orders)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length, order in enumerate(self.orders, 1):
            probability *= order.backoffs.get(hash_ngrams(ngrams[:, -length:-1]), 1.0)
            probability += order.shares.get(hash_ngrams(ngrams[:, -length:]), 0.0)
        return -np.log2(probability)
