"""Group spelling variants: words one letter apart, found through the rarest letter pairs they share."""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.textbytes import slices
from repairlens.session import ensure_checkpoint_dir

#: Letters that words are made of.
LETTERS = "A-Za-zÀ-ÿ"
#: Cells in which letter pairs are counted, so that the counts stay small whatever the alphabet.
CELLS = 1 << 16
#: Letters of a word that a key leaves open, where the difference may lie. Words beyond 8 times that have longer gaps.
GAP = 3


def count_words(docs: DataFrame, least_letters: int = 7, text_column: str = "text") -> DataFrame:
    """How often each word of at least least_letters letters occurs: word, n.

    Words are maximal runs of letters up to U+00FF, with A-Z in lower case. Null and empty texts have none, repeated rows count
    as often as they stand there, and other columns are ignored.
    """
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for some in slices(batch, "text"):
                for text in some.column("text").drop_null():
                    counts.update(pattern.findall(text.as_py().encode().lower().decode()))  # bytes: A-Z only
                if len(counts) > 1 << 17:
                    yield table_of(counts)
                    counts.clear()
        yield table_of(counts)

    def table_of(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def cell_of(pair: str) -> int:
    return (ord(pair[0]) * 251 + ord(pair[1])) % CELLS


def prefix_and_pivots(word: str, frequency: list[int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's three rarest letter pairs, and of two among them that share no letter.

    Pairs that equal the third one belong to the prefix too. One changed letter spoils at most one of the two pivots. The other
    stands in every word one letter away, and in its prefix if that reaches as far in the order of pairs.
    """
    pairs = [word[i : i + 2] for i in range(len(word) - 1)]
    ranked = sorted([(frequency[cell_of(pair)], pair, i) for i, pair in enumerate(pairs)])
    last = ranked[2][1]
    prefix = [i for _, _, i in ranked[:3]] + [i for _, pair, i in ranked[3:] if pair == last]
    # From left to right, add to each pair the lightest one that ends before it.
    places = sorted([(i, n) for n, _, i in ranked[:3]])
    best = math.inf, (0, 0)
    for k, (place, n) in enumerate(places):
        for i, m in places[:k]:
            if i + 2 <= place and m + n < best[0]:
                best = m + n, (i, place)
    return prefix, best[1]


@functools.lru_cache(maxsize=1 << 14)
def gaps(place: int, letters: int) -> list[tuple[int, int, bool]]:
    """Stretches on either side of the pair at `place` in a word of so many letters; also says whether one lies before it."""
    step = max(GAP, -(-letters // 8))
    sides = (0, place, True), (place + 2, letters, False)
    return [(i, min(i + step, end), before) for start, end, before in sides for i in range(start, max(end, start + 1), step)]


@functools.lru_cache(maxsize=1 << 14)
def near_gaps(place: int, letters: int) -> list[tuple[str, int, int]]:
    """The gaps of words one letter away that keep the pair at `place`, as they lie in a word of so many letters."""
    found = []
    for more in (-1, 0, 1):
        for moved in {0, more}:
            if 0 <= place + moved <= letters + more - 2:
                for a, b, before in gaps(place + moved, letters + more):
                    here = b - more  # where the gap ends in this word
                    if moved == (more if before else 0) and here >= a and max(b, here) > a:
                        found.append((f"{letters + more} {a} ", a, here))
    return found


def index_keys(word: str, places: Sequence[int]) -> set[str]:
    """The word with one gap, for each stretch beside the pairs of its prefix."""
    return {f"{len(word)} {a} {word[:a]} {word[b:]}" for place in places for a, b, _ in gaps(place, len(word))}


def search_keys(word: str, places: Sequence[int]) -> set[str]:
    """The keys that a word one letter away has if it keeps one of these pairs, which then lies at most one letter off."""
    return {f"{name}{word[:a]} {word[b:]}" for place in places for name, a, b in near_gaps(place, len(word))}


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words that differ by one inserted, deleted or replaced letter: word, n, near, near_n."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for word in batch.column("word").to_pylist():
                for i in range(len(word) - 1):
                    counts[cell_of(word[i : i + 2])] += 1
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    frequency = [0] * CELLS
    for cell, n in words.mapInArrow(count_pairs, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        frequency[cell] = n

    def keys(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                some, found, rows = batch.slice(start, 2000), [], []
                for row, word in enumerate(some.column("word").to_pylist()):
                    prefix, pivots = prefix_and_pivots(word, frequency)
                    own = search_keys(word, pivots) if search else index_keys(word, prefix)
                    found += own
                    rows += [row] * len(own)
                taken = some.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *taken.columns], ["key", "word", "n"])

    def keyed(search: bool, word: str, n: str) -> DataFrame:
        found = words.mapInArrow(lambda batches: keys(batches, search), "key string, word string, n long")
        return found.select(F.xxhash64("key").alias("key"), F.col("word").alias(word), F.col("n").alias(n))

    met = keyed(True, "word", "n").join(keyed(False, "near", "near_n"), "key")
    met = met.filter((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
    other_way = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = met.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), other_way)).alias("pair")).select("pair.*")
    return both.repartition("word").dropDuplicates(["word", "near"])


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: word, root. Each step doubles how far a word sees; forms must not lead in circles."""
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = now.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        longer = longer.checkpoint()
        now = longer.drop("_moved")
        if longer.filter("_moved").isEmpty():
            return now


def group_spellings(words: DataFrame, least_count: int = 2, times: int = 10) -> DataFrame:
    """Find for each word the commoner word that it probably misspells.

    words holds word and n, its count; a word's rows are added up. Words with fewer than least_count occurrences, null words and
    words of fewer than four letters are left out. Two words are near if one letter is inserted, deleted or replaced between them.
    A word's form is its near word of the largest n, the first in code-point order if several have it, provided that it occurs
    at least `times` as often as the word. times must be above 1, so that forms lead to ever commoner words.

    Returns word, form, root (where forms lead in the end, or the word itself), n, n_near (number of near words) and form_n. An
    empty table gives no rows, and other columns are ignored.

    Only words that share a rare letter pair at nearly the same place, and all letters beyond a gap of three, are compared. So
    comparisons grow with the words and not with their square.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    ensure_checkpoint_dir(words.sparkSession)
    counted = words.filter(F.length("word") >= 4).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = counted.filter(F.col("n") >= least_count).checkpoint()
    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("most")
    )
    common = -F.col("most.n") >= times * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("most.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("most.n")).alias("form_n"),
    )
    found = found.checkpoint()
    ends = roots(found.filter(F.col("form").isNotNull()))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
