"""TF-IDF passage vectors and their latent space, fitted by single-pass randomised SVD (Halko et al., 2011).

Each text is split into *strides* of words. A passage is two adjacent strides, so passages overlap by half.
Feature hashing bounds the size of every model in this module regardless of vocabulary size.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from policyloom.llm.arrays import (
    byte_slices,
    to_code_points,
    concat_ranges,
    decode_utf8,
    hash_spans,
    lengths_to_offsets,
    find_true_runs,
)
from policyloom.matrices import batch_slices, aggregate_matrix

STRIDE_WORDS = 24
PASSAGE_WORDS = 2 * STRIDE_WORDS

# Feature 0 is reserved for padding short rows and has zero weight.
NUM_FEATURES = 2**20
_OVERSAMPLING = 64


def encode_alphanumeric(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each lowercased character (0 if not alphanumeric), and the text offsets."""
    codes, offsets = to_code_points(
        [unicodedata.normalize("NFKC", text) for text in decode_utf8(texts)]
    )
    alphabet = np.union1d(np.arange(256), codes[codes > 255])
    lookup = np.zeros(alphabet[-1] + 1, np.uint16)
    lookup[alphabet] = [
        ord(chr(code).lower()[0]) % 0xFFFF + 1 if chr(code).isalnum() else 0
        for code in alphabet
    ]
    return lookup.take(codes), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each lowercased alphanumeric run, and each text's word offsets."""
    codes, offsets = encode_alphanumeric(texts)
    starts, ends = find_true_runs(codes > 0, offsets)
    return hash_spans(codes.view(np.uint8), 2 * starts, 2 * ends), np.searchsorted(
        starts, offsets
    )


def hashes_to_features(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to feature indices."""
    return np.maximum(word_hashes.astype(np.int32) & (NUM_FEATURES - 1), 1)


def distinct(rows: np.ndarray) -> np.ndarray:
    """Sort each row of features and replace duplicates with 0."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
    return rows


def feature_rows(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of distinct features per `width` words of each text, and each text's row offsets."""
    lengths = np.diff(offsets)
    row_offsets = lengths_to_offsets(-(-lengths // width))
    features = np.zeros(row_offsets[-1] * width, np.int32)
    features[np.repeat(row_offsets[:-1] * width, lengths) + concat_ranges(lengths)] = (
        hashes_to_features(word_hashes)
    )
    return distinct(features.reshape(-1, width)), row_offsets


def passage_strides(
    stride_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's text index and two stride indices. A single-stride text uses that stride twice."""
    stride_counts = np.diff(stride_offsets)
    passage_counts = np.maximum(stride_counts - 1, stride_counts > 0)
    text_indices = np.repeat(np.arange(len(stride_counts)), passage_counts)
    first_strides = stride_offsets[text_indices] + concat_ranges(passage_counts)
    return (
        text_indices,
        first_strides,
        first_strides + (stride_counts > 1)[text_indices],
    )


def iter_feature_rows(
    batch: pa.RecordBatch, width: int = PASSAGE_WORDS
) -> Iterator[np.ndarray]:
    """Yield `feature_rows` for the batch's `text` column in chunks."""
    for chunk in byte_slices(batch["text"]):
        yield feature_rows(*hash_words(batch["text"][chunk]), width)[0]


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's inverse document frequency over all strides of the `text` column, and the stride count."""

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        counts = total.reshape(-1)
        for strides in iter_feature_rows(batch, STRIDE_WORDS):
            np.add.at(counts, strides[strides > 0], 1.0)
            counts[0] += len(strides)

    counts = aggregate_matrix(
        texts.select("text"), (NUM_FEATURES // 1024, 1024), accumulate
    ).ravel()
    weights = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    weights[0] = 0
    return weights, int(counts[0])


@dataclass(frozen=True)
class LatentSpace:
    """Weighted latent vectors for `terms` (sorted feature indices starting at 0). Other features project to zero."""

    terms: np.ndarray
    vectors: np.ndarray

    def term_numbers(self) -> np.ndarray:
        """Return a lookup table from feature index to row of `vectors`."""
        lookup = np.zeros(NUM_FEATURES, np.int32)
        lookup[self.terms] = np.arange(len(self.terms))
        return lookup

    def project(self, term_rows: np.ndarray) -> np.ndarray:
        """Sum the latent vectors for each row of term indices."""
        sums = np.empty((len(term_rows), self.vectors.shape[1]), np.float32)
        for chunk in batch_slices(len(term_rows), 32):
            self.vectors.take(term_rows[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
        return sums


@dataclass(frozen=True)
class RandomisedSvd:
    """Finds the top `rank` right singular vectors of a matrix `A` of unit-norm TF-IDF rows, restricted to `terms`.

    `A` is never materialized. Executors accumulate `A'A` times a fixed random matrix, giving a *sketch* whose size is
    independent of the number of passages. Sketches of different tables can be combined as a weighted sum.
    """

    terms: np.ndarray
    idf: np.ndarray
    rank: int

    def sketch(
        self,
        df: DataFrame,
        extract_passages: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    ) -> np.ndarray:
        """Compute the sketch of all feature rows that `extract_passages` yields for the batches of `df`."""

        def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
            random_space = self._space(self._random_matrix())
            term_lookup = random_space.term_numbers()
            partial_sketch = np.zeros(total.shape, np.float32)
            for features in (
                passages[chunk]
                for passages in extract_passages(batch)
                for chunk in batch_slices(len(passages), 128)
            ):
                term_rows = term_lookup[features]
                is_used = np.bincount(term_rows.ravel()) > 0
                incidence = np.zeros((is_used.sum(), len(term_rows)), np.float32)
                incidence[
                    np.cumsum(is_used)[term_rows] - 1,
                    np.arange(len(term_rows))[:, None],
                ] = 1
                squared_norms = np.square(self.idf[features]).sum(axis=1, keepdims=True)
                partial_sketch[np.flatnonzero(is_used)] += incidence @ (
                    random_space.project(term_rows) / squared_norms
                )
            total += self.idf[self.terms, None] * partial_sketch

        return aggregate_matrix(
            df, (len(self.terms), self.rank + _OVERSAMPLING), accumulate
        )

    def solve(self, sketch: np.ndarray) -> LatentSpace:
        """Build a latent space from the top eigenvectors of the Nyström approximation of `A'A` given by `sketch`."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._random_matrix().T @ sketch)
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        factor = (
            sketch
            @ eigenvectors[:, is_significant]
            / np.sqrt(eigenvalues[is_significant])
        )
        return self._space(np.linalg.svd(factor, full_matrices=False).U[:, : self.rank])

    def _random_matrix(self) -> np.ndarray:
        return np.random.default_rng(0).standard_normal(
            (len(self.terms), self.rank + _OVERSAMPLING), np.float32
        )

    def _space(self, basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            self.terms, (self.idf[self.terms, None] * basis).astype(np.float32)
        )
