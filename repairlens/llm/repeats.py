"""Cut out of each document the passages that stand in an earlier one, by hashing strings in buckets of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repairlens.llm.spans import SPANS, kept_bytes, marked_bytes, runs, span_lists
from repairlens.llm.textbytes import BYTE_VALUE, mix, prefix_hashes, range_hashes, slices, text_buffers

#: Bytes with which the suffixes of a bucket begin.
HEAD = 16
PLACE = np.uint64((1 << 24) - 1)
#: Bytes of which positions are taken at once, so that each fits into PLACE.
PIECE = 1 << 24
#: Bits of a head's hash that travel. Two heads that share them cost time, not correctness.
BITS = 48


def heads(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    n = len(data) - HEAD + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.empty(len(data), np.uint64)
    for k in range(8):
        part = eight[k::8]
        part[:] = padded[k : k + 8 * len(part)].view("<u8")
    return mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8 : n + 8]))


def cover_sample(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of which every `length` bytes of a text hold one with its head, and the hashes of their heads.

    Also returns the first and last start of the strings that pick each position.

    Each string of that length picks its position by its own bytes alone. Equal strings therefore have one at the same
    place, as in a difference cover, wherever they stand in their documents.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) > PIECE:  # pieces overlap by length - 1 bytes, so that each string lies in exactly one
        pieces = []
        for start in range(0, len(data) - length + 1, PIECE - length + 1):
            piece = data[start : start + PIECE]
            at, found, first, last = cover_sample(piece, np.clip(offsets - start, 0, len(piece)), length)
            pieces.append((at + start, found, first + start, last + start))
        return tuple(map(np.concatenate, zip(*pieces, strict=True)))
    hashes = heads(data)
    least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - HEAD + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    whole = np.ones(len(least), bool)  # strings within one text
    for back in range(1, length):
        inner = offsets[1:-1] - back
        whole[inner[(inner >= 0) & (inner < len(whole))]] = False
    starts = np.flatnonzero(whole)
    picked = (least[starts] & PLACE).astype(np.int64)  # never falls from one string to the next
    new = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]])) if len(picked) else picked
    at = picked[new]
    return at, hashes[at] >> np.uint64(64 - BITS), starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else at


def list_heads(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The distinct heads of each text's cover positions."""
    for batch in batches:
        for some in slices(batch, "text"):
            data, offsets = text_buffers(some.column("text"))
            at, found, _, _ = cover_sample(data, offsets, length)
            text = np.searchsorted(offsets, at, "right") - 1
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            columns = [some.column("id").take(pa.array(text[new])), pa.array(found[new].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "head"])


def suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every cover position whose head stands in other documents too, with all strings of `length` bytes that picked it."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("_shared")))
        for some in slices(batch, "text") if batch.num_rows else ():
            data, offsets = text_buffers(some.column("text"))
            at, found, first, last = cover_sample(data, offsets, length)
            text = np.searchsorted(offsets, at, "right") - 1
            lists = some.column("_shared")
            owner = np.repeat(np.arange(some.num_rows), lists.value_lengths().to_numpy())
            known = lists.flatten().to_numpy()
            wanted = mix((known & ((1 << BITS) - 1)).astype(np.uint64) + mix(owner.astype(np.uint64)))
            order = np.argsort(wanted)
            here = mix(found + mix(text.astype(np.uint64)))
            place = np.minimum(np.searchsorted(wanted[order], here), max(0, len(order) - 1))
            shared = np.flatnonzero(wanted[order][place] == here)
            blocks = (known >> BITS)[order][place][shared]
            at, first, last, text = at[shared], first[shared], last[shared], text[shared]
            sizes = last - first + length
            edges = np.concatenate([[0], np.cumsum(sizes)])
            around = data[np.repeat(first - edges[:-1], sizes) + np.arange(edges[-1])]
            # A bucket that is too large for one task is cut into blocks by document, and every two blocks meet once.
            own = np.zeros(len(at), np.int64)
            many = np.flatnonzero(blocks > 1)
            ids = some.column("id").take(pa.array(text))
            own[many] = (mix(ids.to_numpy().view(np.uint64)[many]) % blocks[many].astype(np.uint64)).astype(np.int64)
            copies = np.maximum(1, blocks - 1)
            row = np.repeat(np.arange(len(at)), copies)
            other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            other += (other >= own[row]) & (blocks[row] > 1)
            cell = np.minimum(own[row], other) * blocks[row] + np.maximum(own[row], other)
            buffers = [None, pa.py_buffer(edges.astype(np.int32).tobytes()), pa.py_buffer(around.tobytes())]
            columns = {
                "cell": pa.array(cell),
                "id": ids.take(pa.array(row)),
                "start": pa.array((first - offsets[text])[row].astype(np.int32)),
                "back": pa.array((at - first)[row].astype(np.int16)),
                "around": pa.Array.from_buffers(pa.binary(), len(at), buffers).take(pa.array(row)),
            }
            yield pa.RecordBatch.from_pydict(columns)


def repeated(rows: pa.Table, length: int) -> pa.RecordBatch:
    """For each suffix, what is covered by its strings that also stand in a document with a smaller id."""
    ids, start = rows.column("id").to_numpy(), rows.column("start").to_numpy().astype(np.int64)
    data, offsets = text_buffers(rows.column("around"))
    sums, strings = prefix_hashes(data, BYTE_VALUE), np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(ids)), strings)
    step = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    begin = offsets[row] + step
    name = range_hashes(sums, begin, begin + length)
    order = np.argsort(name)
    group = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[row][order], group), np.diff(np.append(group, len(order))))
    later = np.sort(order[least < ids[row][order]])
    hit, at = np.unique(row[later], return_index=True)
    first, last = step[later][at], step[later][np.append(at[1:], len(later)) - 1] if len(at) else at
    columns = [ids[hit], start[hit] + first, start[hit] + last + length]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "start", "end"])


def sort_buckets(batches: Iterator[pa.RecordBatch], length: int, load: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Take whole buckets, which come one after the other, in loads of about so many suffixes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= load:
            rows = pa.Table.from_batches(held)
            cell = rows.column("cell").to_numpy()
            data, offsets = text_buffers(rows.column("around"))
            head = data[(offsets[:-1] + rows.column("back").to_numpy())[:, None] + np.arange(HEAD)]
            inner = np.flatnonzero((head != head[-1]).any(axis=1) | (cell != cell[-1]))
            end = int(inner[-1]) + 1 if len(inner) else 0
            held = rows.slice(end).combine_chunks().to_batches()
            if end:
                yield repeated(rows.slice(0, end), length)
    if held:
        yield repeated(pa.Table.from_batches(held), length)


def remove_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's spans and take their bytes out."""
    for batch in batches:
        for some in slices(batch, "text"):
            data, offsets = text_buffers(some.column("text"))
            marked = marked_bytes(some.column("spans"), offsets)
            begin, end, spans = runs(marked, offsets)
            text = np.repeat(offsets[:-1], np.diff(spans))
            kept, edges = kept_bytes(data, offsets, marked)
            buffers = [None, pa.py_buffer(edges.astype(np.int32).tobytes()), pa.py_buffer(kept.tobytes())]
            columns = {
                "id": some.column("id"),
                "n_bytes": pa.array(np.diff(offsets)),
                "spans": span_lists(begin - text, end - text, spans),
                "kept": pa.Array.from_buffers(pa.binary(), some.num_rows, buffers),
            }
            yield pa.RecordBatch.from_pydict(columns)


def whole_copies(named: DataFrame, length: int) -> DataFrame:
    """id and size of each text of at least `length` bytes that a smaller id has too, byte for byte."""
    size = F.octet_length("text").cast("long")
    digests = named.filter((size >= length) & F.col("id").isNotNull()).select(
        "id", size.alias("size"), F.xxhash64("text").alias("mark1"), F.xxhash64(F.lit(1), "text").alias("mark2")
    )
    marks = ["size", "mark1", "mark2"]
    first = digests.groupBy(*marks).agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return digests.join(first, marks).filter("id > first").select("id", "size").distinct()


def repeated_spans(named: DataFrame, length: int = 50, most_suffixes: int = 1 << 20) -> DataFrame:
    """id and spans of the documents in which a string of `length` bytes also starts in a document with a smaller id.

    named has an id and a text. Its other columns stay unused but travel along, so that Spark shuffles the documents once,
    for this and for a join with its result.

    Only suffixes at cover positions are sorted, and of these only buckets whose first 16 bytes stand in more than one
    document. Whole copies of a document are left out of this, since all of it is repeated. A bucket's suffixes travel with the bytes around them, so that each bucket is settled by itself in bounded
    memory; one with more than most_suffixes documents is settled block by block. Spans of a document may overlap.
    """
    copies = whole_copies(named.select("id", "text"), length)
    others = named.join(copies.withColumnRenamed("size", "_size"), "id", "left").filter("_size is null")
    found = others.mapInArrow(lambda batches: list_heads(batches, length), "id long, head long").filter("id is not null")
    bucket = Window.partitionBy("head")
    blocks = F.least(F.ceil(2 * F.count("*").over(bucket) / most_suffixes), F.lit((1 << (63 - BITS)) - 1))
    several = F.min("id").over(bucket) < F.max("id").over(bucket)
    with_blocks = F.shiftleft(F.when(blocks > 2, blocks).otherwise(1), BITS) + F.col("head")
    shared = found.select("id", several.alias("several"), with_blocks.alias("head")).filter("several")
    lists = shared.groupBy("id").agg(F.collect_list("head").alias("_shared"))
    schema = "cell long, id long, start int, back short, around binary"
    head = F.substring("around", F.col("back") + 1, F.lit(HEAD))
    sorted_suffixes = (
        named.join(lists, "id", "left")
        .mapInArrow(lambda batches: suffixes(batches, length), schema)
        .repartition(head, "cell")
        .sortWithinPartitions(head, "cell")
    )
    spans = sorted_suffixes.mapInArrow(lambda batches: sort_buckets(batches, length), "id long, start long, end long")
    whole = copies.select("id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    return spans.unionByName(whole).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text", most_suffixes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document with a smaller id.

    length must be 24 to 16,000. Texts are judged as UTF-8 bytes, as they are before anything is cut. Returns id, n_bytes,
    spans (the runs of removed bytes) and kept (the bytes that are left), one row for each row of `docs`. Null texts are
    empty. Rows with a null id stay whole and match nothing. Ids should be unique: rows that share one are cut at the same
    places. An empty table gives no rows, and other columns are ignored.
    """
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spans = repeated_spans(named, length, most_suffixes)
    return named.join(spans, "id", "left").mapInArrow(remove_marked, f"id long, n_bytes long, spans {SPANS}, kept binary")
