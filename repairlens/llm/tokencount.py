"""Count greedy word-piece tokens in linear time, without building the pieces."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.textbytes import BYTE_VALUE, SPACES, prefix_hashes, range_hashes, slices, text_buffers, word_ranges
from repairlens.llm.wordmemo import WordLists

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


class LongestMatch:
    """An automaton that reads a word once and counts the pieces that greedy longest match would cut it into.

    Its states are the prefixes of all pieces. Where no longer prefix follows, a failure link leads to the state of the
    text that is left once the pieces found for certain are popped; how many that are is worked out beforehand. A
    character without a piece counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        every = {piece: 1 for piece in pieces if piece}
        for char in {char for piece in every for char in piece}:
            every.setdefault(char, len(char.encode()))
        for piece, pops in every.items():
            state = 0
            for char in piece:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                state = self.next[state][char]
            cost[state] = pops
        self.fail, self.popped = [0] * len(cost), [0] * len(cost)
        level = [0]
        while level:
            below = []
            for state in level:
                for char, child in self.next[state].items():
                    below.append(child)
                    if cost[child]:
                        self.popped[child] = cost[child]
                        continue
                    at, popped = self.fail[state], self.popped[state]
                    while char not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    self.fail[child], self.popped[child] = self.next[at][char], popped
            level = below

    def count(self, word: str) -> int:
        """Pieces of one word; the mark of a word's start is put before it here."""
        follow, fail, popped, first = self.next, self.fail, self.popped, self.next[0]
        state, total = first.get(WORD_START, 0), 0
        for char in word:
            if char not in first or char == WORD_START:
                while state:
                    total += popped[state]
                    state = fail[state]
                total += len(char.encode())
                continue
            while (after := follow[state].get(char)) is None:
                total += popped[state]
                state = fail[state]
            state = after
        while state:
            total += popped[state]
            state = fail[state]
        return total


@functools.lru_cache(maxsize=1)
def automaton(path: str) -> tuple[LongestMatch, WordLists]:
    """The automaton of a SentencePiece vocabulary file and its counts so far, kept for later tasks of the same worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return LongestMatch(map(model.id_to_piece, plain)), WordLists()


def count_tokens(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words and greedy word-piece tokens of every whole text.

    Words lie between ASCII white space. Each distinct word goes through the automaton once for each Python worker, and
    nothing is shuffled.

    Returns id_column, n_words and n_tokens, one row for each row of `docs`; repeated rows and null ids are kept. Null and
    empty texts have no words. An empty table gives no rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, known = automaton(vocabulary_path)
        for batch in batches:
            for some in slices(batch, "text"):
                data, offsets = text_buffers(some.column("text"))
                starts, ends, of_text = word_ranges(data, offsets, SPACES)
                raw = data.tobytes()

                def compute(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    cut = zip(starts[which].tolist(), ends[which].tolist(), strict=True)
                    return np.array([matcher.count(raw[a:b].decode()) for a, b in cut], np.int32), np.ones(len(which), np.int64)

                counts, _ = known.of(range_hashes(prefix_hashes(data, BYTE_VALUE), starts, ends), compute)
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                columns = [some.column("id"), pa.array(np.diff(of_text)), pa.array(np.diff(sums[of_text]))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_tokens"])

    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return named.mapInArrow(run, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_column)
