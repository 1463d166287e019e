"""Find passages of evaluation sets in a corpus by backward search in an FM-index of each shard of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.llm.fmindex import FMIndex
from repairlens.llm.spans import SPANS, cover, marked_bytes, runs, span_lists
from repairlens.llm.textbytes import LOWER_VALUE, PUNCTUATION, mix, prefix_hashes, range_hashes, slices, text_buffers, word_ranges, words


class Phrases:
    """Windows of words to look for: each distinct one once, with the items that hold it."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        hashes, offsets = words(pa.array(texts, pa.string()), PUNCTUATION)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        self.items = sorted({item for item in items if item is not None})
        number = {item: i for i, item in enumerate(self.items)}
        counts = np.diff(offsets)
        windows = np.where(counts > 0, np.maximum(1, counts - window + 1), 0)
        start = np.arange(windows.sum()) + np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows)
        sizes = np.repeat(np.minimum(counts, window), windows).astype(np.int32)
        name = np.zeros(len(start), np.uint64)
        for back in range(1, window + 1):
            name = mix(name * np.uint64(3) + self._word(symbols, start, sizes, back).astype(np.uint64))
        _, first, which = np.unique(name, return_index=True, return_inverse=True)
        self.lengths = sizes[first]
        self.patterns = np.zeros((len(first), window), np.int32)
        for back in range(1, window + 1):
            self.patterns[:, -back] = self._word(symbols, start[first], self.lengths, back)
        owners = np.repeat(np.array([number.get(item, -1) for item in items], np.int64), windows)
        known = owners >= 0
        pairs = np.unique(which[known] * max(1, len(self.items)) + owners[known])
        pattern, self.owners = np.divmod(pairs, max(1, len(self.items)))
        self.owner_edges = np.searchsorted(pattern, np.arange(len(self.patterns) + 1))

    @staticmethod
    def _word(symbols: np.ndarray, start: np.ndarray, sizes: np.ndarray, back: int) -> np.ndarray:
        """The word so far from each window's end. 0 fills up short windows, 1 stands between runs in the index."""
        if not len(start):
            return np.zeros(0, np.int32)
        return np.where(back <= sizes, symbols[np.maximum(start + sizes - back, 0)] + 2, 0).astype(np.int32)

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and first word of every occurrence in a shard of texts, given by their words' hashes."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.patterns) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        # Only runs of known words that are as long as the shortest phrase can hold one; the index is built over these.
        starts, ends, _ = runs(known, offsets)
        long = ends - starts >= self.lengths.min()
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return none
        sizes = ends - starts + 1
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        word = np.repeat(starts, sizes) + place
        text = np.where(place < np.repeat(sizes - 1, sizes), at[np.minimum(word, len(at) - 1)] + 2, 1)
        index = FMIndex(text)
        low, high = index.search(self.patterns, self.lengths)
        found = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
        return found, word[index.locate(rows)]


def item_lists(texts: np.ndarray, items: np.ndarray, names: list[str], n: int) -> pa.ListArray:
    """The distinct items of each text in order."""
    pairs = np.unique(np.stack([texts, items], axis=1), axis=0)
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(pairs[:, 0], np.arange(n + 1)).astype(np.int32)),
        pa.array(names, pa.string()).take(pa.array(pairs[:, 1])),
    )


def search(batches: Iterator[pa.RecordBatch], phrases: Phrases, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join what is found in each text with the spans that it has from earlier phrases."""
    for batch in batches:
        for shard in slices(batch, "text", shard_bytes):
            data, offsets = text_buffers(shard.column("text"))
            starts, ends, of_text = word_ranges(data, offsets, PUNCTUATION)
            found, first = phrases.find(range_hashes(prefix_hashes(data, LOWER_VALUE), starts, ends), of_text)
            hit = cover(len(starts), first, first + phrases.lengths[found])
            if len(shard.column("spans").flatten()):
                hit |= marked_bytes(shard.column("spans"), offsets)[starts]
            begin, end, spans = runs(hit, of_text)
            text_of = np.repeat(np.arange(shard.num_rows), np.diff(spans))
            n_items = phrases.owner_edges[found + 1] - phrases.owner_edges[found]
            owner = np.arange(n_items.sum()) - np.repeat(np.cumsum(n_items) - n_items, n_items) + np.repeat(phrases.owner_edges[found], n_items)
            texts = np.repeat(np.searchsorted(of_text, first, "right") - 1, n_items)
            hits = np.concatenate([[0], np.cumsum(hit)])
            columns = {
                "id": shard.column("id"),
                "text": shard.column("text"),
                "n_words": pa.array(np.diff(of_text)),
                "n_hit": pa.array(np.diff(hits[of_text])),
                "spans": span_lists(starts[begin] - offsets[text_of], ends[end - 1] - offsets[text_of], spans),
                "items": shard.column("items"),
                "more": item_lists(texts, phrases.owners[owner], phrases.items, shard.num_rows),
            }
            if "carried" in shard.schema.names:
                columns["carried"] = shard.column("carried")
            yield pa.RecordBatch.from_pydict(columns)


def benchmark_blocks(benchmark: DataFrame, item_column: str, text_column: str, most: int) -> Iterator[tuple[list, list]]:
    """Items and texts of the evaluation sets in blocks of about `most` bytes, one at a time."""
    items, texts, held = [], [], 0
    for row in benchmark.select(F.col(item_column).cast("string"), text_column).distinct().toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= most:
            yield items, texts
            items, texts, held = [], [], 0
    yield items, texts


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = 1 << 20,
    block_bytes: int = 4 << 20,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Where documents repeat `window` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Each task indexes its documents in
    shards of about shard_bytes and searches all phrases in each shard; nothing is shuffled. The phrases reach the tasks
    in blocks of block_bytes at most; a larger benchmark takes one such step for each block.

    Returns id, text, n_words, n_hit (words inside any occurrence), items (ids of the items found, as sorted strings) and
    spans (the bytes from the first to the last word of each run of hit words). Repeated documents are separate rows;
    repeated items count once; an item with a null id is searched but not listed. Null and empty texts have no words.
    Empty tables give no rows, or rows without hits. The columns of `docs` that carry names come along in a struct, carried;
    others are ignored.
    """
    context = docs.sparkSession.sparkContext
    schema = StructType.fromDDL(
        f"id long, text string, n_words long, n_hit long, spans {SPANS}, items array<string>, more array<string>"
    )
    kept = [F.struct(*carry).alias("carried")] if carry else []
    out = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
        *kept,
    )
    if carry:
        schema = schema.add("carried", out.schema["carried"].dataType)
    for items, texts in benchmark_blocks(benchmark, item_column, item_text_column, block_bytes):
        phrases = context.broadcast(Phrases(items, texts, window))
        step = lambda batches, phrases=phrases: search(batches, phrases.value, shard_bytes)
        found = out.select("id", "text", "spans", "items", *(["carried"] if carry else [])).mapInArrow(step, schema)
        out = found.withColumn("items", F.array_sort(F.array_union("items", "more"))).drop("more")
    return out
