"""Token ids of whole texts by a word-end BPE vocabulary, worked out once for each distinct word."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from repairlens.llm.textbytes import BYTE_VALUE, SPACES, prefix_hashes, range_hashes, text_buffers, word_ranges
from repairlens.llm.wordmemo import WordLists

WORD_END = "</w>"
#: Bytes of words that are left whole to the tokenizer: digits, apostrophes, "<" (special pieces begin with it), control
#: characters, and all of UTF-8 beyond the letters from U+00C0 to U+00FF.
INTRICATE = np.isin(np.arange(256), [*range(0x20), 0x7F, *b"0123456789'<", 0x97, 0xB7, *range(0xC0, 0xC3), *range(0xC4, 0x100)])
LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where the tokenizer does: at white space and, in plain words, between letters and punctuation.

    Returns the bytes (plain words in lower case), start and end of each part, whether it is plain, and each text's
    offsets among the parts.
    """
    starts, ends, _ = word_ranges(data, offsets, SPACES)
    odd = np.concatenate([[0], np.cumsum(INTRICATE[data], dtype=np.int32)])
    plain = odd[ends] == odd[starts]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[plain]] += 1
    inside[ends[plain]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)  # bytes of plain words
    letter = LETTER[data]
    cut = np.flatnonzero((letter[1:] != letter[:-1]) & inside[1:] & inside[:-1]) + 1
    first = np.zeros(len(data) + 1, bool)
    last = np.zeros(len(data) + 1, bool)
    first[starts] = last[ends] = True
    cut = cut[~first[cut]]
    first[cut] = last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return np.where(inside, LOWER[data], data), starts, ends, inside[starts], np.searchsorted(starts, offsets)


class Vocabulary:
    """Encodes texts as the tokenizer in the given file does, without special tokens around them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        pieces = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(pieces.values()) + 1, bool)
        self.is_end[[i for piece, i in pieces.items() if piece.endswith(WORD_END)]] = True
        self.words = WordLists()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the n + 1 offsets of each text's ids. A null text has none."""
        data, starts, ends, plain, of_text = parts(*text_buffers(texts))

        def compute(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            cut = [raw[a:b].decode() for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]
            simple = plain[which]
            lengths = np.zeros(len(which), np.int64)
            ids = self._ids([" ".join(x for x, y in zip(cut, simple, strict=True) if y)])[0]
            edges = np.concatenate([[0], np.flatnonzero(self.is_end[ids]) + 1])
            if len(edges) != simple.sum() + 1:
                raise ValueError("the vocabulary does not end each word with a word-end piece")
            lengths[simple] = np.diff(edges)
            if simple.all():
                return ids, lengths
            other = self._ids([x for x, y in zip(cut, simple, strict=True) if not y])
            lengths[~simple] = [len(x) for x in other]
            values = np.zeros(lengths.sum(), np.int32)
            of_simple = np.repeat(simple, lengths)
            values[of_simple], values[~of_simple] = ids, np.concatenate(other)
            return values, lengths

        hashes = range_hashes(prefix_hashes(data, BYTE_VALUE), starts, ends) ^ plain.astype(np.uint64)
        ids, edges = self.words.of(hashes, compute)
        return ids, edges[of_text]


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, kept for later tasks of the same Python worker."""
    return Vocabulary(path)
