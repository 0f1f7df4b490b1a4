"""FM-index: finds every occurrence of phrases in a sequence of word codes.

The suffixes of the sequence are sorted, and for each the code before it is kept.
A phrase is searched from its last word to its first: each word narrows the range
of suffixes that start with the phrase so far, by counting codes in a prefix of
the kept ones. A wavelet matrix gives these counts. Positions are stored for a
part of the suffixes only; from any other, steps to the left lead to a stored one.
"""

from __future__ import annotations

import numpy as np

SAMPLING = 8  # one in so many positions is stored


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``codes`` in order; every 0 differs from all others.

    Groups of suffixes with equal beginnings are split by what follows, which the
    ranks so far tell for twice as many codes in each round. The last code is 0.
    """
    slots = np.arange(len(codes))
    order = np.argsort(codes, kind="stable")
    ranks = np.zeros(len(codes), np.int64)
    keys, known = codes[order].astype(np.int64), 0
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (keys[1:] == 0))
    while len(slots):
        ranks[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        known = known * 2 or 1
        starts = order[slots]
        keys = ranks[starts] * len(codes) + ranks[np.minimum(starts + known, len(codes) - 1)]
        by = np.argsort(keys, kind="stable")
        order[slots], keys = starts[by], keys[by]
        fresh = np.append(True, keys[1:] != keys[:-1])[:len(slots)]
    return order


class Bitmap:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(np.append(bits, np.zeros(128 - len(bits) % 64, bool)),
                                 bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(
            self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """A sequence of codes by binary places, each level sorted by the places before."""

    def __init__(self, codes: np.ndarray, largest: int):
        self.levels = []
        for place in reversed(range(largest.bit_length())):
            bits = codes >> place & 1 == 1
            self.levels.append((place, Bitmap(bits), int(len(codes) - bits.sum())))
            codes = np.concatenate([codes[~bits], codes[bits]])

    def ends(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each code occurs before its place, plus a constant of the code."""
        for place, bits, zeros in self.levels:
            ones = bits.ones(places)
            places = np.where(codes >> place & 1 == 1, zeros + ones, places - ones)
        return places

    def at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code at each place, and its ``ends``."""
        codes = np.zeros(len(places), np.int64)
        for _, bits, zeros in self.levels:
            one, ones = bits.at(places), bits.ones(places)
            codes = codes << 1 | one
            places = np.where(one, zeros + ones, places - ones)
        return codes, places


class FMIndex:
    """Index of a sequence of codes from 0 to ``largest``; phrases never hold the code 0."""

    def __init__(self, codes: np.ndarray, largest: int):
        codes = np.append(codes, 0).astype(np.int64)
        order = suffix_order(codes)
        before = codes[order - 1]
        self.before = WaveletMatrix(before, largest)
        every = np.arange(largest + 1)
        first = np.searchsorted(codes[order], every)  # of the suffixes that start with each code
        self.shift = first - self.before.ends(every, np.zeros(largest + 1, np.int64))
        self.size = len(codes)
        # Nothing can be searched to the left of a 0, so the position after one is stored.
        stored = (order % SAMPLING == 0) | (before == 0)
        self.stored, self.positions = Bitmap(stored), order[stored]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence of phrases of one length, one a row."""
        number = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for codes in phrases.T[::-1]:
            codes = codes[number]
            low, high = (self.shift[codes] + self.before.ends(codes, place) for place in (low, high))
            found = low < high
            number, low, high = number[found], low[found], high[found]
        times = high - low
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(number, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions, steps = np.zeros(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            known = self.stored.at(rows)
            positions[waiting[known]] = self.positions[self.stored.ones(rows[known])] + steps
            waiting, rows, steps = waiting[~known], rows[~known], steps + 1
            codes, ends = self.before.at(rows)
            rows = self.shift[codes] + ends
        return positions
