"""Word tokenization: lowercase the text and extract maximal runs of Unicode letters and numbers."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_PATTERN = re.compile(r"[^\W_]+")
_ASCII = bytes(range(128))
_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Below this batch size, Arrow's setup overhead outweighs the speedup.
_BULK = 8


class WordOccurrences(NamedTuple):
    """Word occurrences as parallel arrays: `text` indexes into the input texts and `word` indexes into `words`."""

    words: list[str]
    text: np.ndarray
    word: np.ndarray


def find_words(texts: Sequence[str]) -> WordOccurrences:
    """Tokenize each text in full. The result's `words` may contain duplicates."""
    if len(texts) < _BULK:
        matches = [_WORD_PATTERN.findall(text.lower()) for text in texts]
        words = sum(matches, [])
        return WordOccurrences(
            words,
            np.arange(len(texts)).repeat(list(map(len, matches))),
            np.arange(len(words)),
        )

    tokens = pc.ascii_split_whitespace(
        _replace_separators([text.lower() for text in texts])
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text = pc.list_parent_indices(tokens).filter(is_word)
    return WordOccurrences(
        encoded.dictionary.to_numpy(False).tolist(),
        np.asarray(text),
        np.asarray(encoded.indices),
    )


def _replace_separators(texts: Sequence[str]) -> pa.Array:
    """Replace every byte of each non-alphanumeric character with a space."""
    _, offsets, data = pa.array(texts, pa.large_string()).buffers()
    cleaned = data.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACES)
    for character in set(cleaned.translate(None, _ASCII).decode()):
        if not character.isalnum():
            cleaned = cleaned.replace(
                character.encode(), b" " * len(character.encode())
            )
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(cleaned))
