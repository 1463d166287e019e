"""Vectorised hashing of text: words and byte windows straight from Arrow's buffers, with no Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Base of the polynomial hashes modulo 2**64 and its inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
PUNCTUATION = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, and the same with A-Z equal to a-z.
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base ("base") or of its inverse ("inverse")."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        size = max(n, 1 << 20)
        factors = np.full(size, BASE if kind == "base" else INVERSE, np.uint64)
        factors[0] = 1
        have = _powers[kind] = np.cumprod(factors)
    return have[:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts or binary values end to end, and the n + 1 offsets between them. A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most `most` bytes of text, or one longer row.

    After the last one, Arrow gives back what it holds in reserve, so that Python workers stay small between batches.
    """
    _, offsets = text_buffers(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which range_hashes takes the hash of any range of bytes."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values[data] * powers("base", len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes of equal length have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers("inverse", len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_ranges(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of each text's words. Words never cross texts."""
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words (A-Z only) in order, and the n + 1 offsets of each text's words."""
    data, offsets = text_buffers(column)
    starts, ends, of_text = word_ranges(data, offsets, separators)
    return range_hashes(prefix_hashes(data, LOWER_VALUE), starts, ends), of_text
