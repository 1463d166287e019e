"""Groups of near-duplicate documents: MinHash coordinates find candidates, whole shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.components import components, meeting_cells, spanning_links
from repairlens.llm.textbytes import SPACES, mix, slices, words
from repairlens.session import ensure_checkpoint_dir

COORDINATES = 32
#: Coordinates that candidates share at least. Of pairs with a similarity of 0.8, one in a million shares fewer.
MATCHES = 14
#: Cells in which the frequencies of coordinate values are counted. Their order only decides which values are posted.
CELLS = 1 << 16
SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, and the n + 1 offsets. A shorter text is one shingle."""
    hashes, offsets = words(texts, SPACES)
    counts = np.diff(offsets)
    rolled = np.zeros(len(hashes), np.uint64)
    length = np.minimum(np.repeat(counts, counts), size)
    left = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    for k in range(size):
        here = np.flatnonzero((k < length) & (left > k))
        rolled[here] = mix(rolled[here] * np.uint64(3) + hashes[here + k])
    whole = left >= length
    text = np.repeat(np.arange(len(counts)), counts)[whole]
    rolled = rolled[whole]
    order = np.lexsort((rolled, text))
    rolled, text = rolled[order], text[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    return rolled[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and MinHash coordinates of each text's shingle set."""
    for batch in batches:
        for some in slices(batch, "text", 1 << 20):
            sets, offsets = shingles(some.column("text"), size)
            full = np.flatnonzero(np.diff(offsets))
            signature = np.zeros((some.num_rows, COORDINATES), np.uint32)
            marks = np.zeros((2, some.num_rows), np.uint64)
            if len(full):
                for k, seed in enumerate(SEEDS):
                    signature[full, k] = np.minimum.reduceat(mix(sets ^ seed) >> np.uint64(32), offsets[full])
                marks[0, full] = np.add.reduceat(mix(sets), offsets[full])
                marks[1, full] = np.add.reduceat(mix(sets + np.uint64(1)), offsets[full])
            flat = pa.array(signature.reshape(-1).view(np.int32))
            edges = pa.array(np.arange(some.num_rows + 1, dtype=np.int32) * COORDINATES)
            columns = [some.column("id"), pa.array(np.diff(offsets)), *map(pa.array, marks.view(np.int64)), pa.ListArray.from_arrays(edges, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark1", "mark2", "signature"])


def postings(batches: Iterator[pa.RecordBatch], frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Post each signature under its rarest coordinate values: two that share MATCHES of all share one of these."""
    prefix = COORDINATES - MATCHES + 1
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = batch.column("signature").flatten().to_numpy().view(np.uint32).reshape(-1, COORDINATES)
        value = mix(signature.astype(np.uint64) ^ SEEDS)
        rare = np.lexsort((value, frequency[value % np.uint64(CELLS)]), axis=1)[:, :prefix]
        value = np.take_along_axis(value, rare, axis=1).reshape(-1).view(np.int64)
        row = pa.array(np.repeat(np.arange(batch.num_rows), prefix))
        short = [x.tobytes() for x in signature.astype(np.uint16)]
        columns = [pa.array(value), batch.column("id").take(row), batch.column("n").take(row), pa.array(short, pa.binary()).take(row)]
        yield pa.RecordBatch.from_arrays(columns, ["value", "id", "n", "signature"])


def shared_coordinates(rows: pa.Table, percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test of which of these rows are near enough in size and share enough coordinates to be candidates."""
    n = rows.column("n").to_numpy()
    signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, COORDINATES)

    def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(n[one], n[other]) >= percent * np.maximum(n[one], n[other])
        return near & ((signature[one] == signature[other]).sum(axis=1) >= MATCHES)

    return alike


def collisions(
    batches: Iterator[pa.RecordBatch], test: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Candidate links among documents posted together. Rows come sorted by value and cell; test tells which are alike."""
    held: list[pa.RecordBatch] = []

    def flush(rows: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        value, cell = rows.column("value").to_numpy(), rows.column("cell").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (cell[1:] != cell[:-1])]))
        end = len(value) if last else int(starts[-1])
        starts = np.append(starts[starts < end], end)
        ids = rows.column("id").to_numpy()[:end]
        alike = test(rows.slice(0, end))

        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        two = two[alike(two, two + 1)]
        a, b = [ids[two]], [ids[two + 1]]
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            links = spanning_links(size, lambda one, others, start=start: alike(np.array([start + one]), start + others))
            if links:
                pairs = np.array(links) + start
                a.append(ids[pairs[:, 0]])
                b.append(ids[pairs[:, 1]])
        out = pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
        return out, rows.slice(end)

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= 100_000:
            out, rest = flush(pa.Table.from_batches(held), False)
            held = rest.combine_chunks().to_batches()
            yield out
    if held:
        yield flush(pa.Table.from_batches(held), True)[0]


def confirmed(texts: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that join the same documents as all pairs of at least the given similarity, judged on whole shingle sets."""
    ids = texts.column("id").to_numpy()
    sets, offsets = shingles(texts.column("text").combine_chunks(), size)
    _, sets = np.unique(sets, return_inverse=True)
    n = np.diff(offsets)
    there = np.zeros(len(sets) + 1, bool)

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        near = others[100 * np.minimum(n[one], n[others]) >= percent * np.maximum(n[one], n[others])]
        if not len(near) or not n[one]:
            return np.zeros(len(others), bool)
        there[sets[offsets[one] : offsets[one + 1]]] = True
        take = np.repeat(offsets[near] - np.cumsum(n[near]) + n[near], n[near]) + np.arange(n[near].sum())
        shared = np.add.reduceat(there[sets[take]].astype(np.int64), np.cumsum(n[near]) - n[near])
        there[sets[offsets[one] : offsets[one + 1]]] = False
        return np.isin(others, near[100 * shared >= percent * (n[one] + n[near] - shared)])

    pairs = np.array(spanning_links(len(ids), linked), np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_postings: int = 1 << 15,
    most_shingles: int = 1 << 21,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least `percent` in a hundred.

    Equal sets become one class first. Classes are posted under their rarest MinHash coordinate values; those that meet
    there and share enough coordinates are candidates. Groups of candidates are then compared on the shingles of their
    whole texts. Only links that join something new are kept, so a group of any size gives fewer links than it has
    members. A value or group beyond most_postings or most_shingles is compared block by block in many tasks.

    percent must be 80 or more, on which the number of shared coordinates rests. Returns id, n_shingles, component (the
    smallest id that links reach) and kept (whether that is the row's own id), a row for each row of `docs`. Words lie
    between ASCII white space, with A-Z in lower case; a text with fewer words than a shingle is one shingle; null and
    empty texts have none and stay alone. Rows with a null id are kept and joined with nothing. Ids should be unique:
    rows that share one share its links. An empty table gives no rows, and other columns are ignored.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n long, mark1 long, mark2 long, signature array<int>"
    sketched = named.mapInArrow(lambda batches: sketches(batches, shingle_words), schema).checkpoint()
    marks = ["n", "mark1", "mark2"]
    classes = (
        sketched.filter("n > 0 and id is not null")
        .groupBy(*marks)
        .agg(F.min(F.struct("id", "signature")).alias("first"))
        .select(*marks, "first.*")
        .checkpoint()
    )

    frequency = np.zeros(CELLS, np.int64)
    cells = classes.mapInArrow(count_cells, "cell int, n long").groupBy("cell").agg(F.sum("n"))
    for cell, n in cells.collect():
        frequency[cell] = n
    posted = classes.mapInArrow(
        lambda batches: postings(batches, frequency), "value long, id long, n long, signature binary"
    )
    met = meeting_cells(posted, ["value"], F.lit(1), most_postings).repartition("value", "cell").sortWithinPartitions("value", "cell")
    test = lambda rows: shared_coordinates(rows, percent)
    candidates = components(met.mapInArrow(lambda batches: collisions(batches, test), "a long, b long"))

    sized = candidates.join(classes.select("id", "n"), "id")
    groups = meeting_cells(sized, ["component"], F.col("n"), most_shingles).join(named, "id").select("component", "cell", "id", "text")
    links = groups.groupBy("component", "cell").applyInArrow(
        lambda texts: confirmed(texts, shingle_words, percent), "a long, b long"
    )
    joined = classes.select(*marks, "id").join(components(links), "id", "left")
    reached = joined.select(*marks, F.coalesce("component", "id").alias("component"))
    return sketched.drop("signature").join(reached, marks, "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many coordinate values of these signatures fall into each cell."""
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        signature = batch.column("signature").flatten().to_numpy().view(np.uint32).reshape(-1, COORDINATES)
        counts += np.bincount((mix(signature.astype(np.uint64) ^ SEEDS) % np.uint64(CELLS)).reshape(-1).astype(np.int64), minlength=CELLS)
    cell = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(counts[cell])], ["cell", "n"])
