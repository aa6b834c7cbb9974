"""A run-length index of a repetitive text, and the matches it holds.

The index is the Burrows-Wheeler transform reduced to its runs of equal bytes,
with the text positions of the suffixes at both ends of each run.  How far a
suffix matches its neighbour in sorted order only needs to be compared at those
ends: from there on through the text the length falls by one at each position.
So the matching statistics of the text against its own other suffixes stream
from two numbers per run, and in repetitive text there are few runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEPARATOR = 0xFF  # no byte of UTF-8


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian integer; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix in sorted order, by prefix doubling.

    Each round sorts only the suffixes that are not told apart yet.  The text
    must end with a byte other than zero, as one ending in a separator does.
    """
    n = len(text)
    key = _words(text)
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(n + 1, np.int64)
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = first + 1
    rank[n] = 0
    width = 8
    single = new & np.concatenate([new[1:], [True]])
    open_ = np.flatnonzero(~single)
    while len(open_):
        at = order[open_]
        key = (rank[at] << 32) | rank[np.minimum(at + width, n)]
        by = np.argsort(key, kind="stable")
        key, at = key[by], at[by]
        order[open_] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        open_ = open_[~(new & np.concatenate([new[1:], [True]]))]
        width *= 2
    return order


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, pair by pair."""
    words = np.concatenate([_words(text), [np.uint64(0)]])
    n = len(text)
    out = np.zeros(len(a), np.int64)
    rest = np.arange(len(a))
    a, b = a.copy(), b.copy()
    while len(rest):
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = np.where(differ == 0, 8, 0)
        unequal = differ > 0
        if unequal.any():
            # Leading zero bytes of the difference are equal bytes of the text.
            d = differ[unequal]
            zeros = np.zeros(len(d), np.int64)
            for k in range(1, 8):
                zeros += d < np.uint64(1 << (64 - 8 * k))
            same[unequal] = zeros
        step = np.minimum(same, n - np.maximum(a, b))
        out[rest] += step
        go = step == 8
        rest, a, b = rest[go], a[go] + 8, b[go] + 8
    return out


@dataclass(frozen=True)
class RunLengthIndex:
    """``symbols`` and ``lengths`` of the transform's runs, and the suffix at each run's first and last row."""

    text: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def matching_statistics(self) -> np.ndarray:
        """For each position the longest match with a suffix that starts elsewhere."""
        before = common_prefixes(self.text, self.first[1:], self.last[:-1])
        above = self._streamed(self.first, np.concatenate([[0], before]))
        below = self._streamed(self.last, np.concatenate([before, [0]]))
        return np.maximum(above, below)

    def _streamed(self, samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at = np.zeros(len(self.text), np.int64)
        end = np.zeros(len(self.text), np.int64)
        at[samples] = samples
        end[samples] = samples + lengths
        latest = np.maximum.accumulate(at)
        return np.maximum(end[latest] - np.arange(len(self.text)), 0)


def build_index(text: np.ndarray) -> RunLengthIndex:
    order = suffix_array(text)
    # Position 0 has no byte before it; a symbol of its own keeps it a run of one.
    transform = np.where(order > 0, text[order - 1].astype(np.int16), -1)
    start = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))
    end = np.concatenate([start[1:], [len(text)]]) - 1
    return RunLengthIndex(text, transform[start], end - start + 1, order[start], order[end])


def long_matches(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string the starts of its ``length``-byte parts that also start elsewhere in the strings."""
    if not strings:
        return []
    text = np.frombuffer(b"".join(s + bytes([SEPARATOR]) for s in strings), np.uint8)
    repeated = build_index(text).matching_statistics() >= length
    out, at = [], 0
    for s in strings:
        out.append(np.flatnonzero(repeated[at : at + max(0, len(s) - length + 1)]))
        at += len(s) + 1
    return out
