import random

import numpy as np
import pyarrow as pa

from repairlens.llm.quality import AttentionPool, fit_quality, passages, score_quality
from repairlens.llm.toxicity import fit_toxicity, score_toxicity


def made_up_corpus(spoil, n=600):
    """Invented texts; `spoil` changes every fifth one, and half of all have a label."""
    rng = random.Random(2)
    some = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("na", "re", "sol", "vik", "po")]
    docs, labels = [], []
    for i in range(n):
        text = rng.choices(some, k=rng.randrange(5, 300))
        bad = i % 5 == 0
        docs.append((i, " ".join(spoil(rng, text) if bad else text), "x"))
        labels.append((i, int(bad)))
    return docs, labels


def accuracy(scores, labels, start):
    got = {r.id: r.score for r in scores.collect()}
    return np.mean([(got[i] >= 0.5) == bool(label) for i, label in labels[start:]])


def test_toxicity_learns_words_it_was_not_told(spark):
    docs, labels = made_up_corpus(lambda rng, text: [*text[:2], "blorp" + rng.choice(["", "s", "ing"]), *text[2:]])
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels[:300], (None, 1), (5, None)], "doc_id long, toxic int")
    weights = fit_toxicity(df, known)
    assert 0 < len(weights) < 2000
    assert accuracy(score_toxicity(df, weights), labels, 300) > 0.97


def test_quality_finds_the_bad_passage(spark):
    docs, labels = made_up_corpus(lambda rng, text: [*text, *["###", "$$"] * 40])
    labels = [(i, 1 - bad) for i, bad in labels]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    model = fit_quality(df, spark.createDataFrame(labels[:300], "doc_id long, quality int"))
    assert accuracy(score_quality(df, model), labels, 300) > 0.97


def test_slopes_are_those_of_the_loss():
    rows, edges = passages(pa.array(["a b c " * 60, "x", None, "#! " * 90]))
    assert np.diff(edges).tolist() == [3, 1, 1, 2]
    labels, model = np.array([1, 0, 1, 0]), AttentionPool(5, 4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    slopes = model._slopes(rows, edges, labels)

    def loss():
        score = model.score(rows, edges)
        return -np.mean(np.where(labels == 1, np.log(score), np.log(1 - score)))

    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        before = weights[at]
        weights[at] = before + 1e-5
        high = loss()
        weights[at] = before - 1e-5
        low = loss()
        weights[at] = before
        assert abs(slopes[name][at] - (high - low) / 2e-5) < 1e-6


def test_odd_rows_get_a_score(spark):
    df = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "long " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int").withColumnRenamed("toxic", "quality")
    for scores in (
        score_toxicity(df, fit_toxicity(df, labels.limit(0), "quality")),
        score_quality(df, fit_quality(df, labels.limit(0))),
        score_quality(df, fit_quality(df, labels)),
    ):
        rows = scores.collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(df.limit(0), AttentionPool()).count() == score_toxicity(df.limit(0), []).count() == 0
