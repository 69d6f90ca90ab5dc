"""A compressed full-text index over a sequence of symbols.

The Burrows-Wheeler transform of the sequence is kept in a wavelet tree: one bit vector per
bit of a symbol, with running counts every 64 bits.  Backward search extends a match one
symbol to the left and gives the number of its occurrences, for many matches at a time.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes in the order of their first ``depth`` symbols at least,
    by doubling the sorted prefix length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    # The first sort takes as many symbols as fit in one number; 0 is past the end.
    bits = (n + 1).bit_length()
    length = 63 // bits
    key = np.zeros(n, np.int64)
    for ahead in range(length):
        key <<= bits
        key[:max(0, n - ahead)] += rank[ahead:] + 1
    while True:
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if n else order
        if not n or length >= depth or new[-1] == n - 1:
            return order
        rank[order] = new
        key = rank * (n + 1)
        key[:max(0, n - length)] += rank[length:] + 1
        length *= 2


class BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, upto: np.ndarray) -> np.ndarray:
        """How many of the first ``upto`` bits are set."""
        word = upto >> 6
        low = (np.uint64(1) << (upto & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """``symbols`` are whole numbers from 0; end the sequence with a symbol that no search uses.
    Matches of up to ``longest`` symbols can be searched for."""

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        last = symbols[suffix_order(symbols, longest) - 1]
        count = np.bincount(symbols)
        self.size = len(symbols)
        self.levels: list[tuple[int, BitVector, int]] = []
        for bit in reversed(range(max(1, int(symbols.max(initial=1)).bit_length()))):
            ones = (last >> bit & 1).astype(np.uint8)
            self.levels.append((bit, BitVector(ones), len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        # From a symbol's place in the last level to that of the suffixes it begins.
        every = np.arange(len(count))
        self.shift = np.cumsum(count) - count - self._descend(every, np.zeros(len(count), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each position of the transform leads in the last level by its symbol's bits."""
        for bit, ones, zeros in self.levels:
            found = ones.ones(at)
            at = np.where((symbol >> bit & 1).astype(bool), zeros + found, at - found)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of the matches after putting ``symbol`` in front of each."""
        both = np.concatenate([symbol, symbol])
        at = self._descend(both, np.concatenate([low, high])) + self.shift[both]
        return at[:len(symbol)], at[len(symbol):]
