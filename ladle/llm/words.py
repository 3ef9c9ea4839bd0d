"""Words of many texts at once: numpy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ladle.llm.batches import text_buffers

# Lower-case ASCII; letters, digits and all non-ASCII bytes belong to words, the rest (0 here) parts them.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0
                     for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15  # any large odd number
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and those of its inverse."""
    global _powers
    if len(_powers[0]) < length:
        size = max(length, 1 << 21)
        steps = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.multiply.accumulate(s) for s in steps)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, the same wherever the bytes stand."""
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def marked_runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest runs of marked bytes begin and end; a run never crosses from one text into the next."""
    inside = np.zeros(len(marked) + 2, bool)
    inside[1:-1] = marked
    borders = offsets[np.flatnonzero(np.diff(offsets))]  # where texts with bytes begin
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    opens[borders] = inside[borders + 1]
    closes[borders[1:] - 1] = inside[borders[1:]]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


class Words:
    """Places, owners and hashes of the words of a column; a null text has none.

    ``letters`` gives each byte the value it is compared by, 0 for bytes that part words.
    """

    def __init__(self, texts: pa.Array, letters: np.ndarray = _LETTERS):
        data, self.offsets = text_buffers(texts)
        self.data = letters[data]
        self.starts, self.ends = marked_runs(self.data != 0, self.offsets)
        self.text = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.hashes = range_hashes(self.data, self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every run of ``size`` words; a text with fewer words is one run."""
        n = len(self.hashes)
        runs = np.zeros(max(n - size + 1, 0), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(_BASE) + self.hashes[k:k + len(runs)]
        whole = self.text[:len(runs)] == self.text[size - 1:]
        hashes, owners = [mixed(runs[whole])], [self.text[:len(runs)][whole]]
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if len(short):
            first = np.searchsorted(self.text, short)
            one = np.zeros(len(short), np.uint64)
            for k in range(size - 1):
                more = k < self.counts[short]
                at = np.minimum(first + k, n - 1)
                one = np.where(more, one * np.uint64(_BASE) + self.hashes[at], one)
            hashes.append(mixed(one))
            owners.append(short)
        return np.concatenate(hashes), np.concatenate(owners)
