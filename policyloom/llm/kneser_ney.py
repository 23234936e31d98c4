"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from policyloom.llm.arrays import GOLDEN_GAMMA

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table from sorted hashes to values, queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """The discounted probability of each n-gram and the backoff weight of each context, for one n-gram order."""

    discounted: HashArray
    left_over: HashArray


def estimate_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Estimate a model's levels, lowest order first, from n-grams given as rows of code points.

    Counts of duplicate n-grams are summed. The highest order uses raw counts, while lower orders use
    continuation counts (the number of distinct preceding characters).
    """
    levels = []
    while ngrams.shape[1]:
        hashes, first_indices, ngram_indices = np.unique(
            hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_indices]
        counts = np.bincount(ngram_indices, counts)
        num_singletons = np.sum(counts == 1)
        num_doubletons = np.sum(counts == 2)
        discount = np.clip(
            num_singletons / max(num_singletons + 2 * num_doubletons, 1), 0.1, 0.9
        )
        contexts, context_indices = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        discounted_probs = HashArray(
            hashes, ((counts - discount) / totals[context_indices]).astype(np.float32)
        )
        backoff_weights = HashArray(
            contexts,
            (discount * np.bincount(context_indices) / totals).astype(np.float32),
        )
        levels.append(NgramLevel(discounted_probs, backoff_weights))
        ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
    return levels[::-1]


def compute_probabilities(
    models: Sequence[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order, levels in enumerate(zip(*models), 1):
        suffixes, suffix_indices = np.unique(
            hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, level in zip(probs, levels):
            model_probs *= level.left_over.get(contexts, 1)[context_indices]
            model_probs += level.discounted.get(suffixes, 0)[suffix_indices]
    return probs
