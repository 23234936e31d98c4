"""Word shingling, b-bit MinHash signatures (Li and König, 2010), and exact Jaccard verification."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from policyloom.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    hash_spans,
    mix64,
    pack_binary,
    run_offsets,
    find_true_runs,
)
from policyloom.matrices import batch_slices, to_vectors

# Maximum probability that a pair exactly at the threshold shares no LSH band. It is far lower for more similar pairs.
_MAX_BAND_MISS = 1e-5
# A pair remains a candidate unless its estimated similarity is this many standard deviations below the threshold.
_DEVIATIONS = 5.5


@dataclass(frozen=True)
class MinHashConfig:
    """Defines near duplicates as texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words has one shingle, and a text with no words has none. A signature stores `bits` bits
    of each of the `hashes` MinHash values.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.hashes, self.bits) < 1
            or self.hashes % 64
        ):
            raise ValueError(
                "Need a threshold in (0, 1], positive sizes, and a multiple of 64 hashes"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that meets the false negative bound, minimizing false positives."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= _MAX_BAND_MISS
            ),
            default=1,
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's distinct shingle count, packed signature and LSH band keys."""
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        sizes = np.zeros(len(texts), np.int64)
        minhashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        for row, hashes in enumerate(self._shingle_hashes(texts)):
            shingles = hashes.astype(np.uint32) | 1
            sizes[row] = len(shingles)
            for chunk in batch_slices(len(shingles), 512):
                np.minimum(
                    minhashes[row],
                    (shingles[chunk, None] * multipliers).min(axis=0),
                    out=minhashes[row],
                )

        # Multiplicative hashing has weak low bits, so apply a bijective mix before extracting them.
        minhashes = mix64(
            minhashes + (np.arange(self.hashes, dtype=np.uint64) << np.uint64(32))
        )
        bit_planes = (
            minhashes[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None]
        ).astype(np.uint8) & 1
        rows = self.band_rows
        bands = (
            minhashes[:, : self.hashes // rows * rows]
            .reshape(len(texts), -1, rows)
            .sum(axis=2)
        )
        signatures = pack_binary(
            np.packbits(bit_planes, axis=2), np.arange(len(texts) + 1)
        )
        return [pa.array(sizes), signatures, to_vectors(bands.view(np.int64), np.int64)]

    def estimates(self, signatures: list[bytes]) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the fraction of matching values, corrected for chance collisions."""
        bit_planes = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )
        bit_planes = np.ascontiguousarray(bit_planes.transpose(1, 2, 0))
        mismatches = np.empty((len(signatures), len(signatures)), np.float32)
        for chunk in batch_slices(len(signatures), 32):
            mismatch_mask = np.bitwise_or.reduce(
                bit_planes[:, :, chunk, None] ^ bit_planes[:, :, None, :]
            )
            mismatches[chunk] = np.bitwise_count(mismatch_mask).sum(
                axis=0, dtype=np.uint16
            )
        return 1 - mismatches / (self.hashes * (1 - 2.0**-self.bits))

    def likely(self, signatures: list[bytes]) -> np.ndarray:
        """Return a mask of candidate pairs whose estimated similarity is consistent with being near duplicates."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = (match_prob * (1 - match_prob) / self.hashes) ** 0.5 / (
            1 - collision_prob
        )
        # Allow two extra mismatches for thresholds near 1, where there are too few for the normal approximation.
        return (
            self.estimates(signatures)
            >= self.threshold - _DEVIATIONS * std_error - 2 / self.hashes
        )

    def confirmed(self, texts: list[bytes]) -> np.ndarray:
        """Return a mask of pairs whose exact Jaccard similarity meets the threshold, using integer comparison."""
        vocab: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            [vocab.setdefault(shingle, len(vocab)) for shingle in self.shingles(text)]
            for text in texts
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        rows = np.repeat(np.arange(len(texts)), sizes)
        shingles = np.concatenate(shingle_sets).astype(np.int64)
        is_shared = np.bincount(shingles) > 1
        rows = rows[is_shared[shingles]]
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

        overlap = np.zeros((len(texts), len(texts)), np.int64)
        width = 2**22 // len(texts)
        for chunk in batch_slices(is_shared.sum(), width):
            in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
            incidence = np.zeros(
                (len(texts), min(width, is_shared.sum() - chunk.start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - chunk.start] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        cutoff = Fraction(self.threshold).limit_denominator(10**6)
        return (overlap > 0) & (
            cutoff.denominator * overlap
            >= cutoff.numerator * (sizes + sizes[:, None] - overlap)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams of length `shingle_words`."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> list[pa.Array]:
        """Return a single column with the 64-bit hashes of each text's distinct shingles."""
        return [
            pa.array(
                [hashes.view(np.int64) for hashes in self._shingle_hashes(texts)],
                pa.list_(pa.int64()),
            )
        ]

    def remoteness(self, n_shingles: Column, n_unshared: Column) -> Column:
        """Return the fraction of a pair's allowed set difference taken up by shingles unique to this text.

        A pair's symmetric difference includes both texts' unshared shingles, and its intersection is bounded by
        either text's remaining shingles.
        """
        max_difference = (
            (n_shingles - n_unshared) * (1 - self.threshold) / self.threshold
        )
        return n_unshared / (max_difference + 1e-6)

    def _shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = flatten_bytes(texts)
        lowered = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
        starts, ends = find_true_runs(
            (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4), offsets
        )
        word_offsets = np.searchsorted(starts, offsets)
        # Zero-pad after each text's words so a short text produces its single shingle without a special case.
        padding = self.shingle_words - 1
        word_hashes = np.insert(
            hash_spans(lowered, starts, ends), np.repeat(word_offsets[1:], padding), 0
        )
        hashes = np.zeros(len(word_hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[shift : shift + len(hashes)]
        hashes, lengths = mix64(hashes), np.diff(word_offsets)
        text_starts = word_offsets[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(lengths - padding, lengths > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(text_starts, counts)
        )
        return [
            text_hashes[run_offsets(text_hashes)[:-1]] for text_hashes in sorted_hashes
        ]
