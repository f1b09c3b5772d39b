"""Text normalisation for matching obfuscated words against a lexicon."""

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

from cliptally.llm.arrays import lengths_to_bounds, concat_ranges

# Maps lowercase Cyrillic, Greek and Latin letters to the ASCII letters that they or their uppercase forms resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw")),
    **dict(zip("đıłøɑɡ", "diloag")),
}
# Leetspeak substitutions for digits and symbols. "1" can mean "i" or "l", so both letters normalise to "i".
_DIGIT_TO_LETTER = dict(zip("01345789", "oieastbg"))
_INNER_SYMBOL_TO_LETTER = {"@": "a", "!": "i", "|": "i"}
_ASCII_CONFUSABLES = {"l": "i", "$": "s"}

_SPACE, _DROPPED, _UNSEEN = ord(" "), 1, 0


class TextNormalizer:
    """Normalises texts to plain lowercase words, each surrounded by single spaces.

    Case, character width and homoglyphs are normalised, and accents and invisible characters are removed. Digits
    map to letters only in words that contain a letter, so numbers are preserved. The symbols @, ! and | map to
    letters only inside a word.
    """

    def __init__(self) -> None:
        self._folded = np.full(sys.maxunicode + 1, _UNSEEN, "<u4")
        self._digit_letters = _build_ascii_table(_DIGIT_TO_LETTER)
        self._sign_letters = _build_ascii_table(_INNER_SYMBOL_TO_LETTER)

    def fold(self, texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the concatenated normalised texts, their offsets and their word counts."""
        raw_code_points = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
        )
        bounds = lengths_to_bounds([len(text) + 2 for text in texts])
        code_points = self._fold_characters(raw_code_points)

        symbol_indices = np.flatnonzero(
            np.logical_or.reduce(
                [raw_code_points == ord(symbol) for symbol in _INNER_SYMBOL_TO_LETTER]
            )
        )
        symbol_indices = symbol_indices[
            (code_points[symbol_indices - 1] != _SPACE)
            & (code_points[symbol_indices + 1] != _SPACE)
        ]
        code_points[symbol_indices] = self._sign_letters[
            raw_code_points[symbol_indices]
        ]

        code_points, bounds = _delete_code_points(
            code_points, bounds, np.flatnonzero(code_points == _DROPPED)
        )
        is_space = code_points == _SPACE
        is_repeated_space = is_space & np.roll(is_space, 1)
        is_repeated_space[bounds[:-1]] = False
        code_points, bounds = _delete_code_points(
            code_points, bounds, np.flatnonzero(is_repeated_space)
        )

        space_indices = np.flatnonzero(code_points == _SPACE)
        digit_indices = np.flatnonzero(code_points - ord("0") < 10)
        word_indices, first_digit, n_digits = np.unique(
            np.searchsorted(space_indices, digit_indices),
            return_index=True,
            return_counts=True,
        )
        has_letter = (
            n_digits < space_indices[word_indices] - space_indices[word_indices - 1] - 1
        )
        digit_indices = digit_indices[
            concat_ranges(first_digit[has_letter], n_digits[has_letter])
        ]
        code_points[digit_indices] = self._digit_letters[code_points[digit_indices]]
        return (
            code_points.tobytes().decode("utf-32-le"),
            bounds,
            np.diff(np.searchsorted(space_indices, bounds)) - 1,
        )

    def _fold_characters(self, raw_code_points: np.ndarray) -> np.ndarray:
        code_points = self._folded.take(raw_code_points)
        cache_misses = np.unique(raw_code_points[code_points == _UNSEEN])
        if not len(cache_misses):
            return code_points
        self._folded[cache_misses] = [
            _normalize_character(chr(code_point)) for code_point in cache_misses
        ]
        return self._folded.take(raw_code_points)


def _normalize_character(character: str) -> int:
    if unicodedata.combining(character) or unicodedata.category(character) == "Cf":
        return _DROPPED
    base_char = unicodedata.normalize("NFKD", character)[0].lower()[0]
    base_char = _HOMOGLYPHS.get(base_char, base_char)
    base_char = _ASCII_CONFUSABLES.get(base_char, base_char)
    return ord(base_char) if unicodedata.category(base_char)[0] in "LMN" else _SPACE


def _build_ascii_table(replacements: dict[str, str]) -> np.ndarray:
    return np.array(
        [
            ord(replacements.get(chr(code_point), chr(code_point)))
            for code_point in range(128)
        ],
        "<u4",
    )


def _delete_code_points(
    code_points: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(code_points, indices), bounds - np.searchsorted(indices, bounds)
