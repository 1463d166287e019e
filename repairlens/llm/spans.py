"""Spans of bytes in texts: found as runs of marks, carried as Arrow lists, and cut out of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.llm.textbytes import slices, text_buffers

#: Spark's type of a text's spans, each from its first byte to the byte after its last.
SPANS = "array<struct<start:long,end:long>>"


def runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last + 1 position of each run of marks, and the n + 1 offsets of each text's runs. Runs end with their text."""
    first, last = marked.copy(), marked.copy()
    first[1:] &= ~marked[:-1]
    last[:-1] &= ~marked[1:]
    edges = offsets[(offsets > 0) & (offsets < len(marked))]
    first[edges] = marked[edges]
    last[edges - 1] = marked[edges - 1]
    first = np.flatnonzero(first)
    return first, np.flatnonzero(last) + 1, np.searchsorted(first, offsets)


def cover(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark every position inside any of the ranges."""
    change = np.bincount(starts, minlength=length + 1).astype(np.int64)
    change -= np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A list of (start, end) for each text."""
    structs = pa.StructArray.from_arrays([pa.array(starts.astype(np.int64)), pa.array(ends.astype(np.int64))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), structs)


def marked_bytes(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Marks of all bytes that the spans of each text cover. Null spans cover nothing; none reaches beyond its text."""
    flat, counts = spans.flatten(), spans.value_lengths().fill_null(0).to_numpy()
    texts, limits = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
    starts, ends = (np.minimum(flat.field(x).to_numpy() + texts, limits) for x in ("start", "end"))
    return cover(int(offsets[-1]), starts, ends)


def kept_bytes(data: np.ndarray, offsets: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes without a mark end to end, and each text's offsets among them."""
    kept = np.concatenate([[0], np.cumsum(~marked, dtype=np.int64)])
    return data[~marked], kept[offsets]


def whole_characters(data: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Take the mark from characters of which only some bytes are marked, so that what is left is valid UTF-8."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(begins):
        return marked
    return np.repeat(np.logical_and.reduceat(marked, begins), np.diff(np.append(begins, len(data))))


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from their bytes end to end."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def text_without(text: str, spans: str) -> Column:
    """The text of one column without the spans in another, which come in order and begin and end between characters.

    This stays within the JVM, so no second Python worker is needed beside the one that finds the spans.
    """
    raw = F.col(text).cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda span: span["end"]))
    ends = F.concat(F.transform(spans, lambda span: span["start"]), F.array(F.octet_length(raw).cast("long")))
    parts = F.zip_with(begins, ends, lambda a, b: raw.substr((a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(F.col(text))


def cut_own_spans(docs: DataFrame, spans_column: str = "spans", text_column: str = "text") -> DataFrame:
    """Take out of each text the spans that its own row holds. The column of spans is dropped; rows and other columns stay.

    A character of which a span covers only some bytes stays. Rows with null spans are left as they are.
    """
    left_over = docs.drop(spans_column)
    columns = left_over.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, text_column):
                data, offsets = text_buffers(some.column(text_column))
                marked = whole_characters(data, marked_bytes(some.column(spans_column), offsets))
                left = strings(*kept_bytes(data, offsets, marked))
                left = pc.if_else(pc.is_valid(some.column(text_column)), left, None)
                yield pa.RecordBatch.from_arrays([left if x == text_column else some.column(x) for x in columns], columns)

    return docs.mapInArrow(run, left_over.schema)


def cut_spans(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take the given spans (id, spans), one row for each id, out of the texts of `docs`, which keeps its rows and columns."""
    found = spans.select(F.col("id").alias("_id"), F.col("spans").alias("_spans"))
    return cut_own_spans(docs.join(found, docs[id_column] == F.col("_id"), "left").drop("_id"), "_spans", text_column)
