"""Convert text to code point arrays, normalizing case, punctuation and whitespace."""

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")
_UNKNOWN = np.uint32(sys.maxunicode + 1)


def normalize_code_points(text: str, categories: str) -> np.ndarray:
    """Return the case-folded words as code points, separated and surrounded by single spaces.

    A word is a run of characters whose Unicode category begins with one of ``categories``, such
    as ``"LM"`` for letters and marks. Text without words produces a single space.
    """
    code_points = np.frombuffer(f" {text.casefold()} ".encode("utf-32-le"), np.uint32)
    table = _get_replacement_table(categories)
    normalized = table.take(code_points)
    if normalized.max() == _UNKNOWN:
        for code_point in np.unique(code_points[normalized == _UNKNOWN]).tolist():
            table[code_point] = (
                code_point
                if unicodedata.category(chr(code_point))[0] in categories
                else SPACE
            )
        normalized = table.take(code_points)
    in_word = normalized != SPACE
    keep_mask = in_word.copy()
    keep_mask[0] = True
    keep_mask[1:] |= in_word[:-1]
    return normalized[keep_mask]


@cache
def _get_replacement_table(categories: str) -> np.ndarray:
    """Return the cached code point lookup table, populated lazily as characters are seen."""
    return np.full(sys.maxunicode + 1, _UNKNOWN, np.uint32)
