"""Hashes of words and of word shingles, as numpy arrays."""

from __future__ import annotations

import string

import numpy as np
import xxhash

MARKS = string.punctuation.encode()


def word_hashes(text: str | None, marks: bool = True) -> np.ndarray:
    """A hash for each word of a text: what lies between blanks and the control characters 9
    to 13, with A-Z lower-cased. Without ``marks``, all letters are lower-cased, ASCII
    punctuation is left out of the words, and words of nothing else out of the text."""
    text = text or ""
    words = (text.encode().lower() if marks else text.lower().encode().translate(None, MARKS)).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in text order; one for the whole text if it is shorter."""
    width = min(width, len(words))
    if not width:
        return np.zeros(0, dtype=np.int64)
    size = len(words) - width + 1
    mixed = np.full(size, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    return np.unique(ngrams(word_hashes(text), width))
