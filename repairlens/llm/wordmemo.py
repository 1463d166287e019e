"""Remembered per-word results, so that costly work is done once for each distinct word and not for each occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordLists:
    """Lists of integers for words, found through a table with one slot for each low part of a word's hash.

    A word whose slot another word has taken is worked out again, so the table has a fixed size and any text gives the
    same lists. compute takes the positions of distinct words and returns their lists end to end and each one's length.
    """

    def __init__(self, bits: int = 20, pool: int = 1 << 21):
        self.mask, self.pool = np.uint64((1 << bits) - 1), pool
        self.clear()

    def clear(self) -> None:
        size = int(self.mask) + 1
        self.hashes, self.at = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        self.values, self.used = np.zeros(1 << 16, np.int32), 0
        self.begins, self.lengths, self.lists = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32), 0

    def _add(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Append lists to the pool; returns their positions among all lists."""
        while self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        while self.lists + len(lengths) > len(self.begins):
            self.begins = np.concatenate([self.begins, np.zeros_like(self.begins)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        at = np.arange(self.lists, self.lists + len(lengths))
        self.values[self.used : self.used + len(values)] = values
        self.begins[at] = self.used + np.cumsum(lengths) - lengths
        self.lengths[at] = lengths
        self.used += len(values)
        self.lists += len(lengths)
        return at

    def of(
        self, hashes: np.ndarray, compute: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all words end to end, and the n + 1 offsets between them."""
        if self.used > self.pool:
            self.clear()
        slots = (hashes & self.mask).astype(np.int64)
        at = np.where(self.hashes[slots] == hashes, self.at[slots], -1).astype(np.int64)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found = self._add(*compute(missing[first]))
            at[missing] = found[inverse]
            slots = (new & self.mask).astype(np.int64)
            self.at[slots] = found  # of words that share a slot, one stays
            stays = self.at[slots] == found
            self.hashes[slots[stays]] = new[stays]
        lengths = self.lengths[at]
        edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        take = np.repeat(self.begins[at] - edges[:-1], lengths) + np.arange(edges[-1])
        return self.values[take], edges
