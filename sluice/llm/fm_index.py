"""An FM-index over a sequence of numbered words, searched for many phrases at once.

Words are numbered from 1; 0 separates runs of words that no phrase crosses.
The index holds the Burrows-Wheeler transform of the sequence in a wavelet
matrix, and the text position of every eighth suffix. All steps are vectorised
over the phrases or occurrences.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class BitRanks:
    """A bit sequence that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64)


class WaveletMatrix:
    """A sequence of numbers that answers "how many ``c`` before ``i``" by one bit level after another."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, BitRanks(ones), len(values) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))

    def rank(self, value: np.ndarray, *at: np.ndarray) -> list[np.ndarray]:
        """Occurrences of ``value`` before each of ``at``."""
        places = np.stack((np.zeros_like(at[0]), *at))
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(places)
            places = np.where((value >> bit) & 1 == 1, zeros + ones, places - ones)
        return list(places[1:] - places[0])

    def get(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros_like(at)
        for bit, ranks, zeros in self.levels:
            one, ones = ranks.get(at), ranks.ones(at)
            value |= one << bit
            at = np.where(one == 1, zeros + ones, at - ones)
        return value


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, each separator counting as a letter of its own.

    Suffixes are ranked by their first 1, 2, 4, ... words; only those still
    tied are sorted again, so long repeats cost no more than their own length.
    """
    size = len(symbols)
    key = symbols.astype(np.int64) + size
    breaks = np.flatnonzero(symbols == 0)
    key[breaks] = np.arange(len(breaks))
    order = np.argsort(key)
    ranked = key[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    heads = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    rank = np.empty(size, dtype=np.int64)
    rank[order] = heads
    alone = fresh & np.concatenate((fresh[1:], [True]))
    tied, step = order[~alone], 1
    while len(tied):
        following = np.where(tied + step < size, rank[np.minimum(tied + step, size - 1)] + 1, 0)
        pairs = rank[tied] * (size + 1) + following
        sorting = np.argsort(pairs)
        tied, pairs, old = tied[sorting], pairs[sorting], rank[tied[sorting]]
        at = np.arange(len(tied))
        fresh = np.concatenate(([True], pairs[1:] != pairs[:-1]))
        group = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), at, 0))
        rank[tied] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - group
        tied = tied[~(fresh & np.concatenate((fresh[1:], [True])))]
        step *= 2
    order = np.empty(size, dtype=np.int64)
    order[rank] = np.arange(size)
    return order


class FMIndex:
    """Index ``symbols``, which must begin with a separator and end with one."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        before = symbols[order - 1].astype(np.int64)
        self.tree = WaveletMatrix(before)
        counts = np.bincount(symbols)
        self.smaller = np.concatenate(([0], np.cumsum(counts)))
        # A walk to the left ends at a run's first word, so those are sampled too.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.positions = BitRanks(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase.

        ``phrases`` has a phrase per row, its words at the right end. Words
        that do not occur in the index may have any number above the largest.
        """
        known = len(self.smaller) - 1
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.smaller[-1])
        for back in range(1, phrases.shape[1] + 1):
            word = phrases[:, -back].astype(np.int64)
            active = np.flatnonzero((back <= lengths) & (low < high))
            missing = active[word[active] >= known]
            high[missing] = low[missing]
            active = active[word[active] < known]
            if not len(active):
                break
            word = word[active]
            left, right = self.tree.rank(word, low[active], high[active])
            low[active], high[active] = self.smaller[word] + left, self.smaller[word] + right
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the phrase and the text position of every occurrence."""
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(len(phrase)) + np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        position, steps = np.empty(len(row), dtype=np.int64), np.zeros(len(row), dtype=np.int64)
        walking = np.arange(len(row))
        while len(walking):
            here = row[walking]
            done = self.sampled.get(here) == 1
            position[walking[done]] = self.positions[self.sampled.ones(here[done])]
            walking, here = walking[~done], here[~done]
            word = self.tree.get(here)
            row[walking] = self.smaller[word] + self.tree.rank(word, here)[0]
            steps[walking] += 1
        return phrase, position + steps
