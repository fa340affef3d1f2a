"""An FM-index over integer symbols: wavelet-tree ranks, backward search and sampled suffix positions, in numpy.

All queries are answered for whole arrays of patterns or rows at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order; a suffix sorts before its extensions.

    Suffixes are first sorted by as many symbols as fit into 62 bits. Each later round doubles the compared length
    and touches only the suffixes that are still tied, so long repeats cost a logarithmic number of small sorts.
    """
    n = len(symbols)
    width = max(1, int(symbols.max()).bit_length())
    depth = max(1, 62 // width)
    key = np.zeros(n, np.int64)
    for j in range(depth):
        key <<= width
        key[: max(0, n - j)] |= symbols[j:]
    order = np.argsort(key, kind="stable")
    place = np.arange(n)
    opens = np.r_[True, np.diff(key[order]) != 0]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(opens, place, 0))
    tied = order[~(opens & np.r_[opens[1:], True])]
    while tied.size:
        group, following = rank[tied], rank[np.minimum(tied + depth, n)]
        by = np.lexsort((following, group))
        tied, group, following = tied[by], group[by], following[by]
        index = np.arange(len(tied))
        new_group = np.r_[True, np.diff(group) != 0]
        slot = group + index - np.maximum.accumulate(np.where(new_group, index, 0))
        order[slot] = tied
        opens = new_group | np.r_[True, np.diff(following) != 0]
        rank[tied] = np.maximum.accumulate(np.where(opens, slot, 0))
        tied = tied[~(opens & np.r_[opens[1:], True])]
        depth *= 2
    return order


class BitRanks:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class FMIndex:
    """Index of a sequence of symbols from 1 to n_symbols - 1; the end marker 0 is added here."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 16):
        text = np.r_[symbols, 0]
        order = suffix_order(text)
        column = text[order - 1]
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols))]
        self.levels: list[tuple[int, BitRanks, int]] = []
        for shift in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            bits = (column >> shift) & 1 == 1
            self.levels.append((shift, BitRanks(bits), int(len(bits) - bits.sum())))
            column = np.r_[column[~bits], column[bits]]
        every = np.arange(n_symbols)
        self.first = self._descend(every, np.zeros(n_symbols, np.int64))
        sampled = order % sample_every == 0
        self.sampled, self.positions = BitRanks(sampled), order[sampled]
        self.size = len(text)

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows that start with each pattern, as half-open ranges; patterns are rows padded on the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.arange(len(patterns))
        for step in range(int(lengths.max(initial=0))):
            alive = alive[(lengths[alive] > step) & (low[alive] < high[alive])]
            symbol = patterns[alive, lengths[alive] - 1 - step]
            base = self.smaller[symbol] - self.first[symbol]
            low[alive] = base + self._descend(symbol, low[alive])
            high[alive] = base + self._descend(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row: step back through the text until a sampled position is met."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while open_.size:
            hit = self.sampled.bit(rows)
            found[open_[hit]] = self.positions[self.sampled.ones(rows[hit])] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol, at = np.zeros(len(rows), np.int64), rows
            for shift, ranks, zeros in self.levels:
                one, ones = ranks.bit(at), ranks.ones(at)
                symbol |= one.astype(np.int64) << shift
                at = np.where(one, zeros + ones, at - ones)
            rows = self.smaller[symbol] + at - self.first[symbol]
            steps += 1
        return found
