"""A quality score by attention over passages: the document's label teaches which of its passages tell."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.labelled import labelled_texts
from repairlens.llm.textbytes import LOWER_VALUE, SPACES, prefix_hashes, range_hashes, slices, text_buffers, word_ranges

PASSAGE_WORDS = 64
WIDTH = 256 + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers for each run of 64 words, and the n + 1 offsets of each text's rows; at least one row a text.

    The numbers are the shares of all byte values, of distinct words and of words that repeat the one before, and how full
    the passage is.
    """
    data, offsets = text_buffers(texts)
    starts, ends, of_text = word_ranges(data, offsets, SPACES)
    hashes = range_hashes(prefix_hashes(data, LOWER_VALUE), starts, ends)
    counts = np.diff(of_text)
    parts = np.maximum(1, -(-counts // PASSAGE_WORDS))
    edges = np.concatenate([[0], np.cumsum(parts)])
    passage = np.repeat(edges[:-1], counts)
    passage += (np.arange(len(starts)) - np.repeat(of_text[:-1], counts)) // PASSAGE_WORDS
    n = int(edges[-1])
    out = np.zeros((n, WIDTH), np.float32)
    lengths = ends - starts
    of_byte = np.repeat(passage, lengths)
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    seen = np.bincount(of_byte * 256 + data[at], minlength=n * 256).reshape(n, 256)
    out[:, :256] = np.sqrt(seen / np.maximum(1, seen.sum(axis=1, keepdims=True)))
    words = np.maximum(1, np.bincount(passage, minlength=n))
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    out[:, 256] = np.bincount(passage[order][new], minlength=n) / words
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])) + 1
    out[:, 257] = np.bincount(passage[again], minlength=n) / words
    out[:, 258] = np.bincount(passage, minlength=n) / PASSAGE_WORDS
    return out, edges


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionPool:
    """Encodes passages, weighs them by gated attention and scores their weighted mean."""

    def __init__(self, hidden: int = 32, gate: int = 16):
        rng = np.random.default_rng(0)
        shapes = {"encode": (WIDTH, hidden), "tell": (hidden, gate), "open": (hidden, gate), "weigh": (gate, 1), "judge": (hidden, 1)}
        self.weights = {k: rng.normal(0, (2 / sum(v)) ** 0.5, v).astype(np.float32) for k, v in shapes.items()}
        self.weights |= {"shift": np.zeros(hidden, np.float32), "base": np.zeros(1, np.float32)}

    def score(self, rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return self._forward(rows, edges)[0]

    def _forward(self, rows: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
        w, first, counts = self.weights, edges[:-1], np.diff(edges)
        coded = np.tanh(rows @ w["encode"] + w["shift"])
        told, gate = np.tanh(coded @ w["tell"]), sigmoid(coded @ w["open"])
        drawn = ((told * gate) @ w["weigh"])[:, 0]
        share = np.exp(drawn - np.repeat(np.maximum.reduceat(drawn, first), counts))
        share /= np.repeat(np.add.reduceat(share, first), counts)
        pooled = np.add.reduceat(share[:, None] * coded, first)
        return sigmoid((pooled @ w["judge"])[:, 0] + w["base"]), coded, told, gate, share, pooled

    def _slopes(self, rows: np.ndarray, edges: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, first, counts = self.weights, edges[:-1], np.diff(edges)
        score, coded, told, gate, share, pooled = self._forward(rows, edges)
        off = ((score - labels) / len(labels)).astype(np.float32)[:, None]
        to_pooled = np.repeat(off @ w["judge"].T, counts, axis=0)
        to_share = (coded * to_pooled).sum(axis=1)
        to_drawn = (share * (to_share - np.repeat(np.add.reduceat(share * to_share, first), counts)))[:, None]
        to_product = to_drawn @ w["weigh"].T
        to_told, to_gate = to_product * gate * (1 - told**2), to_product * told * gate * (1 - gate)
        to_coded = share[:, None] * to_pooled + to_told @ w["tell"].T + to_gate @ w["open"].T
        to_encoded = to_coded * (1 - coded**2)
        return {
            "judge": pooled.T @ off,
            "base": off.sum(axis=0),
            "weigh": (told * gate).T @ to_drawn,
            "tell": coded.T @ to_told,
            "open": coded.T @ to_gate,
            "encode": rows.T @ to_encoded,
            "shift": to_encoded.sum(axis=0),
        }

    def learn(self, rows: np.ndarray, edges: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 3e-3) -> None:
        """Minimise the log loss by Adam."""
        rng = np.random.default_rng(1)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(labels), batch)
            sizes = np.diff(edges)[some]
            parts = np.concatenate([[0], np.cumsum(sizes)])
            take = np.repeat(edges[some] - parts[:-1], sizes) + np.arange(parts[-1])
            for k, slope in self._slopes(rows[take].astype(np.float32), parts, labels[some]).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope * slope - square[k])
                root = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / root).astype(np.float32)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    most_rows: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AttentionPool:
    """Learn from the labels of whole documents.

    At most most_rows labelled documents are used, chosen by a hash of their ids; they are learned from in one task. Null ids
    and labels are left out. Without labelled documents the model is untrained.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                rows, edges = passages(some.column("text"))
                rows = [rows[a:b].astype(np.float16).tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([some.column("id"), some.column("label"), pa.array(rows, pa.binary())], ["id", "label", "rows"])

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), np.float16).reshape(-1, WIDTH)
        sizes = np.array([len(x.as_py()) for x in table.column("rows")]) // (2 * WIDTH)
        model = AttentionPool()
        model.learn(rows, np.concatenate([[0], np.cumsum(sizes)]), table.column("label").to_numpy())
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    texts = labelled_texts(docs, labels, label_column, most_rows, id_column, text_column)
    found = texts.mapInArrow(prepare, "id long, label int, rows binary").groupBy().applyInArrow(train, "model binary").collect()
    return pickle.loads(found[0].model) if found else AttentionPool()


def score_quality(docs: DataFrame, model: AttentionPool, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that a text is good: id and score, one row for each row of `docs`.

    All passages of a text count. Null and empty texts are scored as one empty passage. Null ids and repeated rows are
    kept; an empty table gives no rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                score = model.score(*passages(some.column("text"))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(score)], ["id", "score"])

    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return named.mapInArrow(run, "id long, score double")


def keep_good(docs: DataFrame, model: AttentionPool, least: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose text has at least the given score, with all their columns."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, text_column):
                yield some.select(columns).filter(pa.array(model.score(*passages(some.column(text_column))) >= least))

    return docs.mapInArrow(run, docs.schema)
