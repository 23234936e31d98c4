"""Tokenization and token counting with a public byte-pair encoding (BPE) vocabulary."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken

from policyloom.llm.arrays import (
    concat_ranges,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer words are encoded in chunks of about this size.
MAX_WORD_BYTES = 2048

# Delimits words that are encoded in one batch. It cannot occur in a word, which would be split at the space.
_SEPARATOR = b"< >"
_CACHE_SLOTS = 2**22


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. The first id after the vocabulary is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` rank file, defaulting to the multilingual vocabulary in `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
        ) as file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, file)
                }
            )

    @property
    def end_of_text(self) -> int:
        return len(self.ranks)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids, appending `end_of_text` to each text."""
        encode_words = self._word_encoder()

        def encode(texts: pa.Array) -> pa.ListArray:
            data, offsets = flatten_bytes(texts)
            boundaries = _find_word_boundaries(data, offsets)
            tokens, counts = encode_words(data, boundaries[:-1], boundaries[1:])
            token_offsets = lengths_to_offsets(counts)[
                np.searchsorted(boundaries, offsets)
            ]
            tokens_with_eot = np.insert(
                tokens, token_offsets[1:], self.end_of_text
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                (token_offsets + np.arange(len(offsets))).astype(np.int32),
                tokens_with_eot,
            )

        return encode

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts the tokens `encoder` would produce for each text, caching counts by word."""
        encode_words = self._word_encoder()
        cached_hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        cached_counts = np.zeros(_CACHE_SLOTS, np.uint16)

        def count_tokens(texts: pa.Array) -> np.ndarray:
            data, offsets = flatten_bytes(texts)
            boundaries = _find_word_boundaries(data, offsets)
            word_hashes = hash_spans(data, boundaries[:-1], boundaries[1:])
            slots = word_hashes.view(np.int64) & (_CACHE_SLOTS - 1)
            counts = cached_counts[slots]
            cache_misses = np.flatnonzero(cached_hashes[slots] != word_hashes)
            _, first_idx, inverse_idx = np.unique(
                word_hashes[cache_misses], return_index=True, return_inverse=True
            )
            new_idx = cache_misses[first_idx]
            counts[cache_misses] = encode_words(
                data, boundaries[new_idx], boundaries[new_idx + 1]
            )[1][inverse_idx]
            cached_hashes[slots[new_idx]], cached_counts[slots[new_idx]] = (
                word_hashes[new_idx],
                counts[new_idx],
            )
            return (
                np.diff(
                    lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
                )
                + 1
            )

        return count_tokens

    def _word_encoder(
        self,
    ) -> Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes byte spans into concatenated token ids and per-span token counts."""
        special_tokens = {_SEPARATOR.decode(): self.end_of_text}
        encoding = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

        def encode(
            data: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            text = data.tobytes()
            joined = _SEPARATOR.join(
                [
                    *(
                        text[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ),
                    b"",
                ]
            )
            tokens = encoding.encode_to_numpy(
                joined.decode(errors="replace"), allowed_special="all"
            )
            is_separator = tokens == self.end_of_text
            return (
                tokens[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )

        return encode


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token crosses: text boundaries, and before any space next to a visible ASCII character."""
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (
        is_visible[:-2] | is_visible[2:] & ~is_boundary[2:-1]
    )
    boundaries = np.flatnonzero(is_boundary)
    long_word_idx = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
    if not len(long_word_idx):
        return boundaries
    num_splits = (
        boundaries[long_word_idx + 1] - boundaries[long_word_idx] - 1
    ) // MAX_WORD_BYTES
    split_points = np.repeat(boundaries[long_word_idx], num_splits) + MAX_WORD_BYTES * (
        concat_ranges(num_splits) + 1
    )
    # Move each split point back to the start of its UTF-8 character, which has at most three continuation bytes.
    for _ in range(3):
        split_points -= data[split_points] & 0xC0 == 0x80
    return np.sort(np.concatenate([boundaries, split_points]))
