"""An FM-index over a sequence of whole numbers, with vectorised search for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Each round doubles the compared length and sorts only what is still tied."""
    n, base = len(text), int(text.max()) + 2
    length = max(1, int(62 / np.log2(base)))
    key = np.zeros(n, np.int64)
    for k in range(length):
        key *= base
        key[: max(0, n - k)] += text[k:] + 1
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n, np.int64)
    tied, sorted_key = np.arange(n), key[order]
    while True:
        new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
        group = np.flatnonzero(new)
        rank[order[tied]] = tied[np.repeat(group, np.diff(np.append(group, len(new))))]
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return order
        at = order[tied]
        later = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
        key = rank[at] << 31 | later
        by = np.argsort(key, kind="stable")
        order[tied], sorted_key = at[by], key[by]
        length *= 2


class WaveletTree:
    """Counts a symbol's occurrences before a position by one bit vector with running sums for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            sums = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=sums[1:])
            self.levels.append((bit, sums, len(symbols) - int(sums[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, sums, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start, position = (np.where(one, zeros + sums[x], x - sums[x]) for x in (start, position))
        return position - start


class FMIndex:
    """Finds patterns in a text of numbers from 1 up by backward search; every `sample`-th position is kept to locate them."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.kept = np.where(order % sample == 0, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each pattern. patterns: a row each, filled up on the left."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        going = np.arange(len(patterns))
        for back in range(1, patterns.shape[1] + 1):
            going = going[(lengths[going] >= back) & (low[going] < high[going])]
            symbol = patterns[going, -back]
            known = symbol < len(self.first) - 1
            high[going[~known]] = low[going[~known]]
            going, symbol = going[known], symbol[known]
            low[going] = self.first[symbol] + self.tree.rank(symbol, low[going])
            high[going] = self.first[symbol] + self.tree.rank(symbol, high[going])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back in the text from each until one whose position is kept."""
        found, steps, at, open_ = np.zeros(len(rows), np.int64), 0, rows.copy(), np.arange(len(rows))
        while len(open_):
            kept = self.kept[at]
            done = kept >= 0
            found[open_[done]] = kept[done] + steps
            open_, at = open_[~done], at[~done]
            symbol = self.last[at]
            at = self.first[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return found
