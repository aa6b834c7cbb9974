"""Word shingles of a text as 64-bit hashes.

Texts are read as UTF-8 bytes: ``bytes.lower`` folds A-Z only and
``bytes.split`` cuts at space, tab, line feed, vertical tab, form feed and
carriage return, so a word is a run of any other characters.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
MEMO_WORDS = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word to 64-bit hash, computed once per word; emptied when it grows past ``MEMO_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value


_MEMO = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the whole text, A-Z lower-cased, in order."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(_MEMO) > MEMO_WORDS:
        _MEMO.clear()
    return np.fromiter(map(_MEMO.__getitem__, words), np.uint64, len(words))


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of the text's ``size``-word shingles.

    A text with fewer words gives one hash of its whole word sequence; one
    without words gives none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ words[i : i + n]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(mixed(out))
