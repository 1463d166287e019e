"""Pack tokenised documents into fixed training windows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.textbytes import slices
from repairlens.llm.tokens import vocabulary

SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows with room left, by how much: a segment tree over the amounts finds the tightest that fits."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.by_room: dict[int, list[int]] = {}

    def add(self, window: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least need, and its room."""
        count, node = self.count, need + self.size
        while not count[node]:
            while node & 1:  # a right child: what is larger lies above
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.size:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.size
        self._change(room, -1)
        return self.by_room[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece of 1 to `window` tokens, longest first, and how many windows there are."""
    where, offsets, windows, tree = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0, OpenWindows(window)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found, windows = (windows, window), windows + 1
        at, room = found
        where[piece], offsets[piece] = at, window - room
        if room > length:
            tree.add(at, room - length)
    return where, offsets, windows


def refill(
    doc: np.ndarray, start: np.ndarray, length: np.ndarray, where: np.ndarray, offset: np.ndarray, windows: int, window: int
) -> tuple[np.ndarray, ...]:
    """Cut the pieces of the emptiest windows so that they fill the larger gaps of the others.

    Best fit leaves the last windows partly empty. Their tokens are dealt out again in order: first full windows, then
    windows whose lengths are powers of two, which need no padding.
    """
    fill = np.bincount(where, length, windows).astype(np.int64)
    poor = (fill < window - window // 64) & (fill & (fill - 1) != 0)
    again = np.flatnonzero(poor[where])
    if not len(again):
        return doc, start, length, where, offset
    total = int(length[again].sum())
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    edges = np.cumsum([0, *sizes])
    ends = np.cumsum(length[again])
    cuts = np.union1d(edges[:-1], ends - length[again])
    source = np.searchsorted(ends, cuts, "right")
    target = np.searchsorted(edges, cuts, "right") - 1
    stay = np.flatnonzero(~poor[where])
    new_start = start[again][source] + cuts - (ends - length[again])[source]
    return (
        np.concatenate([doc[stay], doc[again][source]]),
        np.concatenate([start[stay], new_start]),
        np.concatenate([length[stay], np.diff(np.append(cuts, total))]),
        np.concatenate([where[stay], windows + target]),
        np.concatenate([offset[stay], cuts - edges[target]]),
    )


def pack(doc_tokens: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents of the given lengths: document, start, length, window and offset there."""
    parts = -(-doc_tokens // window)
    doc = np.repeat(np.arange(len(doc_tokens)), parts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
    length = np.minimum(window, doc_tokens[doc] - start)
    return refill(doc, start, length, *best_fit_decreasing(length, window), window)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    load_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenise every document, end it with end_id, and pack all of them into windows of at most `window` tokens.

    Documents longer than a window are first cut into full windows. Each task packs its documents in loads of about
    load_tokens tokens by best-fit decreasing, so memory is bounded and nothing is shuffled. Windows shorter than
    `window` are to be padded, unless their length is a power of two.

    Returns a row for each piece: id, start (tokens of its document before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id (unique, not gapless) and offset in that sequence. A null or empty text is its end_id
    alone. Repeated rows are packed as often as they stand there; null ids are kept; an empty table gives no rows. Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = vocabulary(tokenizer_path), TaskContext.get().partitionId() << 36
        ids, tokens, counts, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            lengths = np.concatenate(counts)
            flat, first = np.concatenate(tokens), np.cumsum(lengths) - lengths
            doc, start, length, where, offset = pack(lengths, window)
            keys = pa.concat_arrays(ids)
            for a in range(0, len(doc), 2048):
                part = slice(a, a + 2048)
                pieces = [
                    flat[i : i + n].tobytes() for i, n in zip((first[doc] + start)[part].tolist(), length[part].tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(doc[part])),
                        *map(pa.array, (start[part], length[part])),
                        pa.array(pieces, pa.binary()),
                        *map(pa.array, (lengths[doc[part]], sequence + where[part], offset[part])),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            sequence += int(where.max()) + 1
            held = 0
            for x in (ids, tokens, counts):
                x.clear()

        for batch in batches:
            for some in slices(batch, "text", 256 << 10):
                values, edges = encoder.encode(some.column("text"))
                tokens.append(np.insert(values, edges[1:], end_id).astype("<u4"))
                counts.append(np.diff(edges) + 1)
                ids.append(some.column("id"))
                held += len(tokens[-1])
                if held >= load_tokens:
                    yield from flush()
        if held:
            yield from flush()

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, SCHEMA)
