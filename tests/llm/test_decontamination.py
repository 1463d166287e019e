import re

import numpy as np
import pytest

from repairlens.llm.decontamination import find_contamination
from repairlens.llm.fmindex import FMIndex, suffix_array

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("letters", [1, 2, 5, 3000])
def test_index_finds_every_occurrence(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(1, letters + 1, 700)
    text[300:600] = text[:300]  # a long repeat
    assert suffix_array(text).tolist() == sorted(range(700), key=lambda i: text[i:].tolist())
    patterns = np.zeros((50, 6), np.int32)
    lengths = rng.integers(1, 7, 50)
    for row, n in zip(patterns, lengths, strict=True):
        at = rng.integers(0, 694)
        row[6 - n :] = text[at : at + n] if rng.random() < 0.7 else rng.integers(1, letters + 3, n)
    index = FMIndex(text)
    low, high = index.search(patterns, lengths)
    for row, n, a, b in zip(patterns, lengths, low, high, strict=True):
        want = [i for i in range(701 - n) if (text[i : i + n] == row[6 - n :]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(docs, items, window):
    """Compare every window with every position."""
    out = []
    for i, text in docs:
        found = list(WORD.finditer(lower(text)))
        said, hit, names = [m[0] for m in found], [False] * len(found), set()
        for name, item in items:
            phrase = WORD.findall(lower(item))
            for a in range(max(1, len(phrase) - window + 1)) if phrase else ():
                part = phrase[a : a + window]
                for at in range(len(said) - len(part) + 1):
                    if said[at : at + len(part)] == part:
                        hit[at : at + len(part)] = [True] * len(part)
                        names |= {name} - {None}
        spans = []
        for k, m in enumerate(found):
            if hit[k]:
                a, b = (len((text or "")[:x].encode()) for x in m.span())
                spans = [*spans[:-1], (spans[-1][0], b)] if k and hit[k - 1] else [*spans, (a, b)]
        out.append((str(i), len(said), sum(hit), sorted(names), spans))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_same_as_brute_force(spark, block_bytes):
    rng = np.random.default_rng(5)
    some = ["Été", "the", "cat", "Sat", "on", "a", "mat", "x1", "zoë"]
    made_up = [(i, " ,\n"[i % 3].join(rng.choice(some[: 3 + i % 7], rng.integers(0, 60)))) for i in range(80)]
    made_up += [(90, None), (90, ""), (None, "!!"), (91, "ABSENT words only"), (92, "the cat " * 300)]
    items = [("10", "The cat, sat on"), ("9", "mat"), (None, "a mat x1 a"), ("7", ""), ("6", None), ("10", "The cat, sat on")]
    items += [(str(k), made_up[k][1][5:60]) for k in range(20, 26)] + [("5", "never seen anywhere")]
    docs = spark.createDataFrame([(*d, 1) for d in made_up], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_contamination(docs, benchmark, window=4, shard_bytes=2000, block_bytes=block_bytes).collect()
    got = sorted((str(r.id), r.n_words, r.n_hit, r["items"], [(s.start, s.end) for s in r.spans]) for r in found)
    assert got == brute_force(made_up, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, benchmark.limit(0)).collect()] == [(2, 0, [])]
