"""Embedders turn texts into vectors."""

import hashlib
from collections.abc import Sequence
from typing import Protocol

import numpy as np

from policyloom.errors import ModelError, require_positive
from policyloom.models.words import find_words

_WORD_CACHE_SIZE = 500_000


class Embedder(Protocol):
    """Anything picklable that returns one vector per text, in order. It is called inside tasks."""

    name: str
    dimensions: int

    def __call__(self, texts: Sequence[str]) -> Sequence[Sequence[float]]: ...


class HashingEmbedder:
    """Counts a text's words in buckets chosen by MD5 (feature hashing, Weinberger et al., 2009).

    It needs no network and no training, and measures shared words rather than shared meaning.
    With `call_limit` it times out, as a hosted model might, on calls of more texts than that.
    """

    def __init__(self, dimensions: int = 256, call_limit: int | None = None):
        require_positive("dimensions", dimensions)
        self.name = f"hash-{dimensions}"
        self.dimensions = dimensions
        self._call_limit = call_limit
        self._buckets = _BucketCache(dimensions)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        if self._call_limit is not None and len(texts) > self._call_limit:
            raise ModelError("Request Timed Out")
        found = find_words(texts)
        buckets = np.fromiter(
            map(self._buckets.__getitem__, found.words), np.intp, len(found.words)
        )
        counts = np.bincount(
            found.text * self.dimensions + buckets[found.word],
            minlength=len(texts) * self.dimensions,
        )
        return counts.reshape(len(texts), self.dimensions)


class _BucketCache(dict):
    """Each word's bucket: the first four bytes of its MD5, modulo the bucket count. Recent words are remembered."""

    def __init__(self, count: int):
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        digest = hashlib.md5(word.encode(), usedforsecurity=False).digest()
        self[word] = bucket = int.from_bytes(digest[:4], "big") % self._count
        return bucket
