"""Join documents by the similarity of their word shingles, exactly: similar sets share a signature of a part of all shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repairlens.llm.components import components, meeting_cells
from repairlens.llm.neardup import collisions, confirmed, shingles
from repairlens.llm.textbytes import mix, slices
from repairlens.session import ensure_checkpoint_dir

#: Each part of the shingles is cut into three. Sets that differ there in one shingle agree on two of them.
PAIRS = ((0, 1), (1, 2), (0, 2))
#: One random value for each way to deal shingles to parts that is tried before a set is posted under single shingles.
DEALS = mix(np.arange(4, dtype=np.uint64))
#: 64-bit words in the parity bits of a set.
PARITY_WORDS = 8


class Bands:
    """Ranges of set sizes, and into how many parts the shingles are dealt in each.

    Two sets that are similar enough meet in the band of the larger one and differ there in at most `differ` shingles. With
    more parts than half of that, they agree in some part on two of its three thirds. `spare` parts more are dealt, since
    thirds without shingles tell nothing.
    """

    def __init__(self, percent: int, largest: int):
        self.percent = percent
        first, last = [1], [1]
        while last[-1] < largest:
            first.append(last[-1] + 1)
            last.append(max(first[-1], first[-1] * 8 // 5))
        self.first, self.last = np.array(first), np.array(last)
        self.differ = 2 * self.last * (100 - percent) // (100 + percent)
        need = self.differ // 2 + 1
        self.spare = 1 + need // 8
        self.parts = need + self.spare

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each set with every band in which it can meet a similar but different one: its own and those of larger partners."""
        own = np.searchsorted(self.last, sizes)
        most = np.searchsorted(self.last, np.minimum(100 * sizes // self.percent, self.last[-1]))
        counts = most - own + 1
        which = np.repeat(np.arange(len(sizes)), counts)
        band = np.repeat(own - np.cumsum(counts) + counts, counts) + np.arange(len(which))
        real = (self.differ[band] > 0) & (sizes[which] > 0)
        return which[real], band[real]


def gather(offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all members of the given sets end to end, and of which entry of `which` each is."""
    sizes = np.diff(offsets)[which]
    entry = np.repeat(np.arange(len(which)), sizes)
    return np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes - offsets[which], sizes), entry


def signatures(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, of which two similar but different ones share at least one, and the set of each.

    A signature stands for the shingles in two thirds of a part. A set with too many empty thirds is dealt anew; so is any
    similar one with which it shares nothing else. What is left after some deals is posted under its first shingles.
    """
    sizes = np.diff(offsets)
    bands = Bands(percent, int(100 * sizes.max(initial=1) // percent))
    which, band = bands.of(sizes)
    found, owners = [], []
    for deal, seed in enumerate(DEALS):
        if not len(which):
            break
        at, entry = gather(offsets, which)
        value = mix(sets[at] ^ seed)
        parts = bands.parts[band]
        base = np.cumsum(parts) - parts
        part = ((value >> np.uint64(32)) * parts[entry].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        third = ((value & np.uint64(0xFFFFFFFF)) * np.uint64(3) >> np.uint64(32)).astype(np.int64)
        cell, n = 3 * (base[entry] + part) + third, 3 * int(parts.sum())
        value = mix(value)
        low, high = (np.bincount(cell, half.astype(np.float64), n).astype(np.uint64) for half in (value & np.uint64(0xFFFFFFFF), value >> np.uint64(32)))
        sums = (low + (high << np.uint64(32))).reshape(-1, 3)
        filled = np.bincount(cell, minlength=n).reshape(-1, 3) > 0
        of_part = np.repeat(np.arange(len(which)), parts)
        place = np.arange(len(of_part)) - base[of_part] + (band[of_part] << 32) + (deal << 48)
        hollow = np.zeros(len(of_part), bool)
        for k, (i, j) in enumerate(PAIRS):
            full = filled[:, i] | filled[:, j]
            hollow |= ~full
            sign = mix(mix(mix(sums[:, i]) + sums[:, j]) + (3 * place + k).astype(np.uint64))
            found.append(sign[full])
            owners.append(which[of_part[full]])
        again = np.bincount(of_part[hollow], minlength=len(which)) > bands.spare[band]
        which, band = which[again], band[again]
    which = np.unique(which)
    if len(which):  # of sets that share so many shingles, each has one of them among its first ones
        at, entry = gather(offsets, which)
        most = sizes[which] + (-percent * sizes[which] // 100) + 1
        early = at - offsets[which][entry] < most[entry]  # the shingles of a set are in order
        found.append(mix(sets[at[early]]))
        owners.append(which[entry[early]])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def fingerprints(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 for an empty one."""
    full = np.flatnonzero(np.diff(offsets))
    marks = np.zeros(len(offsets) - 1, np.uint64)
    if len(full):
        marks[full] = mix(np.add.reduceat(mix(sets + np.uint64(7)), offsets[full]))
    return marks


def parities(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each set, of which every shingle flips one: two sets differ in at least as many shingles as in bits."""
    bits = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    value = mix(sets + np.uint64(11))
    word = np.repeat(np.arange(len(bits)), np.diff(offsets)) * PARITY_WORDS + (value % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(bits.reshape(-1), word, np.uint64(1) << (value >> np.uint64(58)))
    return bits


def may_be_similar(rows: pa.Table, percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test of which of these sets can be similar enough by their sizes and parity bits. It never rejects a similar pair."""
    n = rows.column("n").to_numpy()
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(-1, PARITY_WORDS)

    def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(n[one], n[other]) >= percent * np.maximum(n[one], n[other])
        differ = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1, dtype=np.int64)
        return near & ((100 + percent) * differ <= (100 - percent) * (n[one] + n[other]))

    return alike


def describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and parity bits of each text's shingle set."""
    for batch in batches:
        for some in slices(batch, "text"):
            sets, offsets = shingles(some.column("text"), size)
            bits = pa.array([x.tobytes() for x in parities(sets, offsets)], pa.binary())
            columns = [some.column("id"), pa.array(np.diff(offsets)), pa.array(fingerprints(sets, offsets).view(np.int64)), bits]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark", "bits"])


def post(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """All signatures of the distinct sets of each load of texts."""
    for batch in batches:
        for some in slices(batch, "text"):
            sets, offsets = shingles(some.column("text"), size)
            marks = fingerprints(sets, offsets)
            marks, first = np.unique(marks, return_index=True)
            at, entry = gather(offsets, first)
            sign, owner = signatures(sets[at], np.searchsorted(entry, np.arange(len(first) + 1)), percent)
            mark = marks[owner]
            for start in range(0, len(sign), 1 << 17):
                part = slice(start, start + (1 << 17))
                yield pa.RecordBatch.from_arrays([pa.array(x[part].view(np.int64)) for x in (sign, mark)], ["sign", "mark"])


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_shingles: int = 1 << 21,
    most_sets: int = 1 << 15,
) -> DataFrame:
    """Link all documents whose sets of word shingles have a Jaccard similarity of at least `percent` in a hundred.

    No link is missed. Sets are posted under signatures of which similar ones share at least one. Of the sets that meet there,
    those whose sizes and parity bits allow a link are gathered in groups, and each group is compared on the shingles of its
    whole texts. So texts that only share some phrases do not chain up to groups that grow with the table. Links within a
    group that join nothing new are not looked for, so a group of any size gives fewer links than it has members. More than
    most_sets sets under one signature, or most_shingles in a group, are compared block by block in many tasks.

    percent must be 50 to 99. Returns id, n_shingles and component (the smallest id that links reach), a row for each row of
    `docs`. Words lie between ASCII white space, with A-Z in lower case; a text with fewer words than a shingle is one
    shingle; null and empty texts have none and stay alone. Rows with a null id are kept and joined with nothing. Ids should
    be unique: rows that share one share its links. An empty table gives no rows, and other columns are ignored.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be 50 to 99")
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n long, mark long, bits binary"
    described = named.mapInArrow(lambda batches: describe(batches, shingle_words), schema).checkpoint()
    classes = (
        described.filter("n > 0 and id is not null")
        .groupBy("mark")
        .agg(F.min(F.struct("id", "n", "bits")).alias("first"))
        .select("mark", "first.*")
        .checkpoint()
    )

    known = named.filter("id is not null").select("text")
    posted = known.mapInArrow(lambda batches: post(batches, shingle_words, percent), "sign long, mark long")
    together = Window.partitionBy("sign")
    shared = posted.withColumns({"first": F.min("mark").over(together), "last": F.max("mark").over(together)}).filter("first < last")
    # Many signatures bring the same sets together: these are compared under one value, made of all that met.
    value = F.bit_xor(F.xxhash64("mark")).over(together)
    met = shared.select("sign", "mark").distinct().select(value.alias("value"), "mark").distinct().join(classes, "mark")
    cells = meeting_cells(met.drop("mark").checkpoint(), ["value"], F.lit(1), most_sets)
    test = lambda rows: may_be_similar(rows, percent)
    alike = cells.repartition("value", "cell").sortWithinPartitions("value", "cell").mapInArrow(
        lambda batches: collisions(batches, test), "a long, b long"
    )

    sized = components(alike).join(classes.select("id", "n"), "id")
    texts = meeting_cells(sized, ["component"], F.col("n"), most_shingles).join(named, "id").select("component", "cell", "id", "text")
    links = texts.groupBy("component", "cell").applyInArrow(lambda some: confirmed(some, shingle_words, percent), "a long, b long")
    joined = classes.select("mark", F.col("id").alias("first")).join(components(links), F.col("first") == F.col("id"), "left")
    reached = joined.select("mark", F.coalesce("component", "first").alias("component"))
    return described.drop("bits").join(reached, "mark", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )
