"""Word tokenization with Unicode script detection and hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from covermart.llm.arrays import code_points, offsets

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
}
NO_LETTER, OTHER_SCRIPT = 0, 1
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

_GRAM_BITS = 16
GRAM_BUCKETS = 1 << _GRAM_BITS
# Unicode has no letters at or above this code point.
_LETTERS_END = 0x34000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """The words in a batch of concatenated texts. A word is a run of Unicode letters and marks.

    ``grams`` holds the hash bucket of the n-gram around each character for n = 1 to 3, or 0
    between words. ``origins`` holds the start offset of each text.
    """

    counts: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]


def split_words(texts: Sequence[str]) -> Words:
    lowercase_table, script_table = _code_point_tables()
    codes = code_points(f" {' '.join(texts)} ").astype(np.intp)
    letters = lowercase_table.take(codes, mode="clip")
    in_word = letters > 0
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    text_offsets = offsets([len(text) + 1 for text in texts]) + 1

    ngrams, hashes = [], np.uint32(0)
    for shifted in (letters, np.roll(letters, 1), np.roll(letters, -1)):
        hashes = (hashes + shifted + np.uint32(1)) * _HASH_MULTIPLIER
        ngrams.append(
            ((hashes >> np.uint32(32 - _GRAM_BITS)) * in_word).astype(np.intp)
        )
    scripts = np.maximum.reduceat(script_table.take(codes, mode="clip"), starts)
    return Words(
        np.diff(np.searchsorted(starts, text_offsets)),
        text_offsets[:-1],
        starts,
        ends,
        scripts,
        ngrams,
    )


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables by code point: lowercase forms of letters and marks, and scripts of letters (else 0)."""
    characters = list(map(chr, range(_LETTERS_END + 1)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lowercase_table = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    script_table = np.full(len(characters), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    return lowercase_table * np.isin(categories, ["L", "M"]), script_table * (
        categories == "L"
    )
