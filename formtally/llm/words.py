"""The words of a text as numbers, computed for the whole text at once.

Classifiers that look at word forms (endings, beginnings, letter pairs) need no
Python object per word: the UTF-8 bytes of a text are one array, and each kind
of feature is a few array operations over it.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[0xC3:] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Odd, so it has an inverse modulo 2**64.
_BASE = 0x100000001B3


class Words:
    """Words of ``text`` (UTF-8) between ASCII white space, lower-cased for A-Z and Latin-1 letters."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        low = _LOWER[raw]
        if len(raw) > 1:
            # Latin-1 capitals are the bytes C3 80 to C3 9E; their small letters lie 32 higher.
            low[1:] += np.uint8(32) * ((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E))
        filled = np.empty(len(raw) + 2, bool)
        filled[0] = filled[-1] = False
        np.logical_not(_SPACE[raw], out=filled[1:-1])
        turns = np.flatnonzero(filled[1:] != filled[:-1])
        self.raw, self.low = raw, low
        self.starts, self.ends = turns[::2], turns[1::2]

    def __len__(self) -> int:
        return len(self.starts)

    def endings(self, *sizes: int) -> list[np.ndarray]:
        """Each word's last bytes as one number, for each of ``sizes``; shorter words as they are."""
        return self._packed(self.ends - 1, -1, sizes)

    def beginnings(self, *sizes: int) -> list[np.ndarray]:
        """Each word's first bytes as one number, for each of ``sizes``; shorter words as they are."""
        return self._packed(self.starts, 1, sizes)

    def _packed(self, at: np.ndarray, step: int, sizes: tuple[int, ...]) -> list[np.ndarray]:
        lengths = self.ends - self.starts
        padded = np.concatenate([self.low, np.zeros(max(sizes), np.uint8)])
        out = padded[at].astype(np.uint64)
        for i in range(1, max(sizes)):
            out <<= np.uint64(8)
            out |= padded[at + step * i] * (lengths > i)
        return [out >> np.uint64(8 * (max(sizes) - size)) for size in sizes]

    def whole(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self):
            return np.empty(0, np.uint64)
        up, down = powers(len(self.low))
        sums = np.add.reduceat((self.low.astype(np.uint64) + np.uint64(1)) * up * ~_SPACE[self.low], self.starts)
        return sums * down[self.starts]

    def grams(self, *sizes: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of so many characters inside words, one row per size, and where each word's begin.

        There is a column per character; a run that would leave its word ends with it.
        """
        up, down = powers(len(self.low))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((self.low.astype(np.uint64) + np.uint64(1)) * up)])
        # A character begins with each word and at each byte that does not continue one.
        begins = ~_SPACE[self.low] & ((self.low & 0xC0) != 0x80)
        begins[self.starts] = True
        at = np.flatnonzero(begins)
        firsts = np.searchsorted(at, self.starts)
        last = np.repeat(self.ends, np.diff(np.append(firsts, len(at))))
        after = np.concatenate([at, np.full(max(sizes), len(self.low))])
        return np.stack([(sums[np.minimum(after[n:n + len(at)], last)] - sums[at]) * down[at] for n in sizes]), firsts

    def capitals(self) -> np.ndarray:
        """0 for words that begin with a small letter, 1 with one capital, 2 with two."""
        second = np.minimum(self.starts + 1, self.ends - 1)
        capital = self.raw != self.low
        return capital[self.starts].astype(np.uint64) + (capital[self.starts] & capital[second])

    def lettered(self) -> np.ndarray:
        """Which words have a letter."""
        if not len(self):
            return np.empty(0, bool)
        return np.logical_or.reduceat(_LETTER[self.low], self.starts)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses modulo 2**64, kept for the longest text so far."""
    if size > len(_kept[0]):
        longest = 1 << max(16, size.bit_length())
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(longest, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _kept[:] = both
    return _kept[0][:size], _kept[1][:size]


_kept = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def bucket(keys: np.ndarray, kind: int, buckets: int) -> np.ndarray:
    """Feature numbers below ``buckets`` (a power of two) for the keys of one kind of feature."""
    mixed = (keys + np.uint64(kind * 0x51ED270B)) * _MIX
    return (mixed >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)
