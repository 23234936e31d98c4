"""Lexicon term matching in potentially obfuscated text."""

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence

import ahocorasick

from policyloom.llm.arrays import CharacterMap

# Maps lowercase Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεζηικμνορτυχ", "abeznikmvoptux")),
}

# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")

_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    return HOMOGLYPHS.get(character, character) if category[0] in "LMN" else " "


_NORMALIZATION_MAP = CharacterMap(_normalize_character)


def _decode_leetspeak(run: re.Match) -> str:
    before = run.string[max(run.start() - 1, 0) : run.start()]
    after = run.string[run.end() : run.end() + 1]
    in_word = after.isalpha() or (before.isalpha() and run[0].isdigit())
    return run[0].translate(LEETSPEAK_MAP) if in_word else run[0]


def normalize_words(text: str) -> list[str]:
    """Split `text` into lowercase words, normalizing homoglyphs and leetspeak and removing invisible characters.

    Digits are decoded only when adjacent to a letter, so standalone numbers are unchanged. Accents are
    preserved because they distinguish words in most languages that use them.
    """
    lowered = unicodedata.normalize("NFKC", text).lower()
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, lowered)
        .translate(_NORMALIZATION_MAP)
        .split()
    )


def normalize_phrase(phrase: str) -> str:
    """Normalize a word or phrase for matching."""
    return " ".join(normalize_words(phrase))


class TermMatcher:
    """Aho-Corasick matcher for normalized terms, with exception phrases that suppress matches inside them."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if phrase:
                self._automaton.add_word(f" {phrase} ", (term_index, len(phrase)))
        self._automaton.make_automaton()

    def count(self, words: list[str]) -> Counter[int]:
        """Count whole-word matches by term index, excluding matches inside an exception phrase."""
        counts: Counter[int] = Counter()
        if not len(self._automaton):
            return counts
        matches = [
            (end - size, end, index)
            for end, (index, size) in self._automaton.iter(f" {' '.join(words)} ")
        ]
        exception_end = -1
        for _, end, term_index in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if term_index is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_index] += 1
        return counts
