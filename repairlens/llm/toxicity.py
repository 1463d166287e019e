"""A toxicity score by logistic regression over hashed word n-grams, learned with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.labelled import labelled_texts
from repairlens.llm.textbytes import LOWER_VALUE, PUNCTUATION, mix, prefix_hashes, range_hashes, slices, text_buffers, word_ranges

#: Features are hashed to so many bits.
BITS = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts with the text of each: words, their beginnings, pairs, triples and pairs with a gap.

    Beginnings of four and six bytes stand for the stem, which inflected words share.
    """
    data, offsets = text_buffers(texts)
    starts, ends, of_text = word_ranges(data, offsets, PUNCTUATION)
    sums = prefix_hashes(data, LOWER_VALUE)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(of_text))
    word = range_hashes(sums, starts, ends)
    found, texts_of = [word], [text]
    for length in (4, 6):
        long = ends - starts > length
        found.append(~range_hashes(sums, starts[long], starts[long] + length))
        texts_of.append(text[long])
    for kind, gaps in enumerate(((1,), (1, 2), (2,)), 3):
        last = max(gaps)
        same = text[:-last] == text[last:] if last < len(text) else np.zeros(0, bool)
        joined = word[: len(same)]
        for gap in gaps:
            joined = mix(joined * np.uint64(kind) + word[gap : gap + len(same)])
        found.append(joined[same])
        texts_of.append(text[: len(same)][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32), np.concatenate(texts_of)


def distinct(found: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features once, end to end, and the n + 1 offsets."""
    both = np.unique(texts.astype(np.int64) << BITS | found)
    return (both & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(both >> BITS, np.arange(n + 1))


def learn(
    rows: list[np.ndarray], labels: np.ndarray, passes: int = 10, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1
) -> np.ndarray:
    """FTRL-proximal: every coordinate has its own rate, and those with little evidence keep a weight of exactly 0.

    The last weight is the constant's.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        near = np.clip(z[at], -l1, l1)
        return (near - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)).tolist():
            at = np.append(rows[i], 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(slice(None))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    most_rows: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[tuple[int, float]]:
    """Learn weights from labelled documents: (feature, weight) for all weights that are not 0.

    At most most_rows labelled documents are used, chosen by a hash of their ids; they are learned from in one task. Null ids
    and labels are left out. Without labelled documents there are no weights, and every score is a half.
    """
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                found, edges = distinct(*features(some.column("text")), some.num_rows)
                rows = [found[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([some.column("id"), some.column("label"), pa.array(rows, pa.binary())], ["id", "label", "found"])

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        weights = learn([np.frombuffer(x.as_py(), np.int32) for x in rows.column("found")], rows.column("label").to_numpy())
        used = np.flatnonzero(weights)
        return pa.table({"feature": pa.array(used.astype(np.int32)), "weight": pa.array(weights[used])})

    texts = labelled_texts(docs, labels, label_column, most_rows, id_column, text_column)
    prepared = texts.mapInArrow(prepare, "id long, label int, found binary")
    return [tuple(x) for x in prepared.groupBy().applyInArrow(train, "feature int, weight double").collect()]


def score_toxicity(
    docs: DataFrame, weights: list[tuple[int, float]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add the probability that a text is toxic: id and score, one row for each row of `docs`.

    Whole texts are scored, each distinct feature once. Null and empty texts get the score of a text without features.
    Null ids and repeated rows are kept; an empty table gives no rows, and other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)  # at most 2**BITS + 1 pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros((1 << BITS) + 1)
        for feature, value in sent.value:
            weight[feature] = value
        for batch in batches:
            for some in slices(batch, "text"):
                found, texts = features(some.column("text"))
                telling = weight[found] != 0
                found, edges = distinct(found[telling], texts[telling], some.num_rows)
                text = np.repeat(np.arange(some.num_rows), np.diff(edges))
                total = np.bincount(text, weight[found], some.num_rows) + weight[-1]
                score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(score)], ["id", "score"])

    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return named.mapInArrow(run, "id long, score double")
