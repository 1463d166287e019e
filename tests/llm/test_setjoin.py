import random

import numpy as np
import pyarrow as pa
import pytest

from repairlens.llm import setjoin
from repairlens.llm.setjoin import may_be_similar, parities, signatures, similar_documents
from tests.llm.test_neardup import brute_force, made_up_documents


@pytest.mark.parametrize(("size", "percent", "limits"), [(4, 85, {}), (2, 60, {}), (2, 80, {"most_shingles": 300}), (2, 60, {"most_sets": 4})])
def test_same_groups_as_all_pairs(spark, size, percent, limits):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component string")
    got = similar_documents(df, size, percent, **limits).collect()
    assert sorted(map(tuple, got)) == [row[:3] for row in brute_force(docs, size, percent)]


@pytest.mark.parametrize("percent", [60, 85, 95])
def test_similar_sets_share_a_signature(percent):
    # Sets of all sizes with a partner that is just similar enough, larger or smaller.
    rng = np.random.default_rng(5)
    pick = random.Random(6)
    sets = []
    for size in [*range(1, 120), 400, 2500, *[10] * 400]:
        one = rng.integers(0, 2**63, size).astype(np.uint64)
        most = size * (100 - percent) // percent  # shingles to add
        few = size * (100 - percent) // 100  # or to leave out
        gone = pick.randrange(few + 1)
        union = 100 * (size - gone) // percent
        sets += [one, np.concatenate([one[gone:], rng.integers(0, 2**63, max(0, union - size)).astype(np.uint64)])]
        sets += [one, np.concatenate([one, rng.integers(0, 2**63, most).astype(np.uint64)]), one, one[few:]]
    sets = [np.sort(x) for x in sets]
    sign, owner = signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
    of = [set() for _ in sets]
    for s, o in zip(sign.tolist(), owner.tolist(), strict=True):
        of[o].add(s)
    for k in range(0, len(sets), 2):
        both = len(np.intersect1d(sets[k], sets[k + 1]))
        assert 100 * both >= percent * (len(sets[k]) + len(sets[k + 1]) - both)
        assert of[k] & of[k + 1] or np.array_equal(sets[k], sets[k + 1]), len(sets[k])


def test_parity_bits_reject_only_what_is_not_similar():
    rng = np.random.default_rng(8)
    for size in (1, 7, 60, 300, 2000):
        one = rng.integers(0, 2**63, size).astype(np.uint64)
        extra = rng.integers(0, 2**63, size * 15 // 85).astype(np.uint64)
        sets = [one, np.concatenate([one, extra]), one[size * 15 // 100 :], rng.integers(0, 2**63, size).astype(np.uint64)]
        bits = parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        rows = pa.table({"n": [len(x) for x in sets], "bits": [x.tobytes() for x in bits]})
        near = may_be_similar(rows, 85)(np.array([0]), np.array([0, 1, 2, 3]))
        assert near[:3].all() and (size == 2000 or not near[3])


def test_texts_that_only_share_phrases_are_not_compared(spark, tmp_path, monkeypatch):
    # Made-up texts: every one has half of its words in common with all others.
    pick = random.Random(4)
    shared = " ".join(f"common{i}" for i in range(60))
    docs = [(k, shared + " " + " ".join(f"w{pick.randrange(10**9)}" for _ in range(60))) for k in range(60)]
    docs.append((60, docs[7][1] + " more"))

    def noted(texts, *rest):
        (tmp_path / f"{min(texts.column('id').to_pylist())}-{texts.num_rows}").touch()
        return confirmed(texts, *rest)

    confirmed = setjoin.confirmed
    monkeypatch.setattr(setjoin, "confirmed", noted)
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), 4, 85).collect()
    assert {r.id: r.component for r in got} == {k: 7 if k == 60 else k for k in range(61)}
    assert [x.name for x in tmp_path.iterdir()] == ["7-2"]


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c"), (3, None), (4, " ")], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(df).collect()), key=str)
    assert got == [(2, 1, 2), (2, 1, 2), (3, 0, 3), (4, 0, 4), (None, 1, None), (None, 1, None)]
    assert similar_documents(df.limit(0)).count() == 0
