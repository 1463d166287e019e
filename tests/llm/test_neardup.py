import random

import pytest

from repairlens.llm.components import components
from repairlens.llm.neardup import near_duplicates


def brute_force(docs, size, percent=80):
    """All pairs of whole shingle sets, joined by a plain union-find."""
    sets = {}
    for i, text in docs:
        w = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def made_up_documents():
    rng = random.Random(4)
    some = [f"w{i}" for i in range(400)]
    docs = []
    for base in range(12):
        text = rng.choices(some, k=rng.choice([5, 30, 60, 200]))
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(text) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(some)
            docs.append(" ".join(copy))
    docs += [docs[3].upper(), docs[3].replace(" ", "\n\t"), "É é\u2003x é", "é É\u2003x é", "one", "ONE", "one two", "", None, "  ", "one two three " * 3000]
    ids = rng.sample(range(10_000), len(docs))
    return list(zip(ids, docs, strict=True))


@pytest.mark.parametrize(("size", "limits"), [(2, {}), (5, {}), (2, {"most_postings": 6, "most_shingles": 300})])
def test_same_groups_as_all_pairs(spark, size, limits):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component string")
    got = near_duplicates(df, size, **limits).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, size)


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == [(2, 1, 2, True), (2, 1, 2, True), (None, 1, None, True), (None, 1, None, True)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(1000, 1300)]
    got = {r.id: r.component for r in components(spark.createDataFrame([*chain, *hub, (7, 7), (9, 5)], "x long, y long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, 9, *range(1000, 1300)]}
