"""Mine phrases whose words belong together: Misra-Gries summaries find all frequent ones, a second pass counts them exactly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repairlens.llm.textbytes import LOWER_VALUE, mix, prefix_hashes, range_hashes, slices, text_buffers, word_ranges

#: Characters that end a piece of text: . , ; : ! ? line feed, vertical tab, form feed, carriage return.
STOPS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
#: Characters between words: those, space and tab.
BREAKS = STOPS | np.isin(np.arange(256), [0x20, 0x09])
#: Bits of a map of frequent phrases, 8 MiB at any size of the corpus.
MAP_BITS = 26
#: Cells of documents from which phrases are spelt out; at most so many numbers are broadcast.
CELL_BITS = 20
#: Language of documents that name none.
UNKNOWN = "und"


class Phrases:
    """All phrases of some texts: for each length a key at every word, and whether so many words follow within the piece."""

    def __init__(self, texts: pa.Array, languages: pa.Array, longest: int):
        self.data, offsets = text_buffers(texts)
        self.starts, self.ends, self.of_text = word_ranges(self.data, offsets, BREAKS)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.of_text))
        n = len(self.starts)
        stops = np.concatenate([[0], np.cumsum(STOPS[self.data])])
        new = np.ones(n + 1, bool)
        new[1:-1] = (self.text[1:] != self.text[:-1]) | (stops[self.starts[1:]] > stops[self.ends[:-1]])
        begins = np.flatnonzero(new)
        left = np.repeat(begins[1:], np.diff(begins)) - np.arange(n)
        words = range_hashes(prefix_hashes(self.data, LOWER_VALUE), self.starts, self.ends)
        key = mix(languages.to_numpy().view(np.uint64))[self.text]
        self.keys, self.whole = [], []
        for size in range(1, longest + 1):
            key = mix(key * np.uint64(3) + np.concatenate([words[size - 1 :], np.zeros(min(n, size - 1), np.uint64)]))
            self.keys.append(key)
            self.whole.append(left >= size)


def count_words(docs: DataFrame) -> DataFrame:
    """Words of each language: lang, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                _, _, of_text = word_ranges(*text_buffers(some.column("text")), BREAKS)
                yield pa.RecordBatch.from_arrays([some.column("lang"), pa.array(np.diff(of_text))], ["lang", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def map_of(phrases: DataFrame) -> np.ndarray:
    """A map with one bit set for each key, by its leading bits. Its size is fixed, so with very many keys others hit it too."""
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    cells = phrases.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return bits.view(np.uint64)


def on_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set. It is for every key that the map was made of."""
    place = keys >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def summarise(batches: Iterator[pa.RecordBatch], size: int, parts: int, shorter: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count the phrases of `size` words in each load of texts, and send the counts of each part of all keys in one row.

    A phrase is no commoner than the two that lack its last or first word, so it counts only if both are on the map `shorter`.
    With each phrase goes the digest of a document that holds it.
    """
    for batch in batches:
        for some in slices(batch, "text"):
            found = Phrases(some.column("text"), some.column("language"), size)
            wanted = found.whole[-1]
            if shorter is not None:
                often = on_map(shorter, found.keys[-2])
                wanted &= often
                wanted[:-1] &= often[1:]
            keys, text = found.keys[-1][wanted], found.text[wanted]
            order = np.argsort(keys)
            keys, text = keys[order], text[order]
            first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(first, len(keys))).astype(np.uint32)
            digests = some.column("digest").to_numpy().astype(np.uint32)[text[first]]
            keys = keys[first]
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)  # never falls
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else part
            spans = list(zip(edges.tolist(), [*edges[1:].tolist(), len(keys)], strict=False))
            blobs = [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, counts, digests)]
            yield pa.RecordBatch.from_arrays([pa.array(part[edges]), *blobs], ["part", "keys", "counts", "digests"])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A Misra-Gries summary: counters for the commonest keys, each at most `lost` too low. A key without one is no commoner."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counters, then take from all what the first one beyond the capacity has, which leaves it and lesser ones out."""
        keys, counts = add_up(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(keys) > self.capacity:
            at = len(counts) - self.capacity - 1
            beyond = np.partition(counts, at)[at]
            self.lost += int(beyond)
            keys, counts = keys[counts > beyond], counts[counts > beyond] - beyond
        self.keys, self.counts = keys, counts


def frequent(part: pa.Table, least: int) -> pa.Table:
    """The keys of a part that occur at least `least` times, their exact counts and a document for each.

    The first pass merges all counts into a summary with more counters than the part can hold such keys, so none is lost. The
    second one counts what the summary left.
    """
    blobs = [column.to_pylist() for column in part.select(["keys", "counts", "digests"]).columns]
    loads, held, mass = [], [], 0
    for keys, counts, digests in zip(*blobs, strict=True):
        held.append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32), np.frombuffer(digests, np.uint32)))
        mass += int(held[-1][1].sum(dtype=np.int64))
        if sum(len(x[0]) for x in held) >= 1 << 18:
            loads.append(held)
            held = []
    loads.append(held)
    loads = [tuple(map(np.concatenate, zip(*held, strict=True))) for held in loads if held]
    summary = Summary(mass // least + 1)
    for keys, counts, _ in loads:
        summary.merge(keys, counts.astype(np.int64))
    known = summary.keys[summary.counts + summary.lost >= least]
    totals, document = np.zeros(len(known), np.int64), np.full(len(known), 2**32 - 1, np.uint32)
    for keys, counts, digests in loads if len(known) else ():
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        totals += np.bincount(at[hit], counts[hit], len(known)).astype(np.int64)
        np.minimum.at(document, at[hit], digests[hit])
    often = totals >= least
    columns = [known[often].view(np.int64), totals[often], document[often].astype(np.int64)]
    return pa.table(dict(zip(["key", "n", "digest"], columns, strict=True)))


def spell_out(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """The words of the phrases that each document was chosen for."""
    for batch in batches:
        for some in slices(batch, "text"):
            found = Phrases(some.column("text"), some.column("language"), longest)
            wanted = some.column("wanted")
            owner = np.repeat(np.arange(some.num_rows), wanted.value_lengths().to_numpy())
            structs = wanted.flatten()
            known = mix(structs.field("key").to_numpy().view(np.uint64) + mix(owner.astype(np.uint64)))
            order = np.argsort(known)
            known, counts, keys = known[order], structs.field("n").to_numpy()[order], structs.field("key").to_numpy()[order]
            raw = found.data.tobytes().lower()  # A-Z only
            text_of = mix(found.text.astype(np.uint64))
            for size, (key, whole) in enumerate(zip(found.keys, found.whole, strict=True), 1):
                here = mix(key + text_of)
                at = np.minimum(np.searchsorted(known, here), len(known) - 1)
                hit = np.flatnonzero(whole & (known[at] == here))
                at, first = np.unique(at[hit], return_index=True)
                first = hit[first]
                spans = [(found.starts[first + k].tolist(), found.ends[first + k].tolist()) for k in range(size)]
                words = [[raw[a:b].decode() for a, b in zip(*span, strict=True)] for span in spans]
                columns = {
                    "key": pa.array(keys[at]),
                    "lang": some.column("lang").take(pa.array(found.text[first])),
                    "phrase": pa.array(map(" ".join, zip(*words, strict=True)), pa.string()),
                    "size": pa.array(np.full(len(at), size, np.int32)),
                    "n": pa.array(counts[at]),
                }
                yield pa.RecordBatch.from_pydict(columns)


def frequent_keys(docs: DataFrame, size: int, parts: int, least: int, shorter: np.ndarray | None) -> DataFrame:
    """Phrases of `size` words that occur at least `least` times: key, n and digest, that of a document with the phrase."""
    known = docs.sparkSession.sparkContext.broadcast(shorter)
    counted = docs.select("text", "language", "digest").mapInArrow(
        lambda batches: summarise(batches, size, parts, known.value), "part long, keys binary, counts binary, digests binary"
    )
    return counted.groupBy("part").applyInArrow(lambda part: frequent(part, least), "key long, n long, digest long").checkpoint()


def frequent_phrases(docs: DataFrame, words: int, least: int, longest: int, part_phrases: int) -> DataFrame:
    """Every phrase of up to `longest` words that occurs at least `least` times in its language: lang, phrase, size, n.

    Each length is counted in a pass of its own, since the frequent phrases of one length rule out most of the next.
    """
    parts = max(1, -(-words // part_phrases))
    found = last = frequent_keys(docs, 1, parts, least, None)
    for size in range(2, longest + 1):
        last = frequent_keys(docs, size, parts, least, map_of(last))
        found = found.unionByName(last)
    wanted = found.groupBy("digest").agg(F.collect_list(F.struct("key", "n")).alias("wanted"))
    cell = F.shiftright("digest", 32 - CELL_BITS).alias("_cell")
    some = docs.select("*", cell).join(F.broadcast(found.select(cell).distinct()), "_cell", "left_semi")  # before texts are shuffled
    spelt = some.join(wanted, "digest").select("text", "lang", "language", "wanted").mapInArrow(
        lambda batches: spell_out(batches, longest), "key long, lang string, phrase string, size int, n long"
    )
    return spelt.dropDuplicates(["key"]).drop("key")  # two documents may share a digest


def best_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words with the cut at which its parts belong together least: a, l, r and score."""
    words = F.split("phrase", " ")
    cut = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.withColumn("_left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
    cut = cut.withColumn("_right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " "))
    for side, name in (("_left", "l"), ("_right", "r")):  # parts are as frequent as the whole, so each one is there
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")
    return cut.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "least.l", "least.r", "least.score")


def parts_of_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of several words that stand inside a longer one at least `percent` in a hundred times: lang, phrase."""
    words = F.split("phrase", " ")
    longer = phrases.filter("size > 2").withColumn("_size", F.explode(F.expr("sequence(2, size - 1)")))
    longer = longer.withColumn("_at", F.explode(F.expr("sequence(1, size - _size + 1)")))
    inner = longer.select("lang", F.array_join(F.slice(words, F.col("_at"), F.col("_size")), " ").alias("phrase"), "n")
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("_most"))
    mostly = F.expr(f"100 * cast(_most as decimal(20, 0)) >= {percent} * cast(n as decimal(20, 0))")
    return phrases.join(most, ["lang", "phrase"]).filter(mostly).select("lang", "phrase")


def mine_collocations(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    top: int = 2000,
    inside_percent: int = 80,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    language_column: str = "lang",
    part_phrases: int = 1 << 22,
) -> DataFrame:
    """The phrases of each language whose words belong together most, best first.

    A phrase has 2 to `longest` words within a piece of text, occurs at least `least` times (a) and is cut where its parts hold
    together least: with parts that occur l and r times, its score is floor(2,000,000 a / (l + r)). A phrase that mostly stands
    inside a longer one is left out. A-Z count as a-z; pieces end at . , ; : ! ? and line breaks, words at space and tab.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score for the first `top` phrases; ties go to the
    larger a and then to the first in code-point order. Null languages count as "und". Null and empty texts have no phrases,
    repeated rows count as often as they stand there, null ids are allowed, and an empty table gives no rows. Other columns are
    ignored.

    Phrases are dealt to parts by a hash. There are as many parts as keep each below part_phrases phrases, so a task's memory
    stays the same at any size.
    """
    language = F.coalesce(language_column, F.lit(UNKNOWN))
    named = docs.select(
        F.col(text_column).alias("text"),
        language.alias("lang"),
        F.xxhash64(language).alias("language"),
        F.pmod(F.xxhash64(*key_columns, text_column), F.lit(1 << 32)).alias("digest"),
    ).filter("text is not null")
    totals = count_words(named).checkpoint()
    words = totals.agg(F.sum("n")).first()[0] or 0
    phrases = frequent_phrases(named, words, least, longest, part_phrases).checkpoint()
    left = best_cuts(phrases).join(parts_of_longer(phrases, inside_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
