import random

import pyarrow as pa
import pytest

from repairlens.llm.repeats import cover_sample, remove_repeats
from repairlens.llm.textbytes import text_buffers


def brute_force(docs, length):
    """Note the smallest id of every string of that length, then mark what a smaller id has too."""
    first = {}
    for i, text in docs:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1) if i is not None else ():
            first[raw[k : k + length]] = min(i, first.get(raw[k : k + length], i))
    out = []
    for i, text in docs:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - length + 1) if i is not None else ():
            if first[raw[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        edges = [k for k in range(len(raw) + 1) if (k > 0 and gone[k - 1]) != (k < len(raw) and gone[k])]
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out.append((str(i), len(raw), list(zip(edges[::2], edges[1::2], strict=True)), kept))
    return sorted(out)


def made_up_documents():
    rng = random.Random(9)
    some = ["the", "cat", "été", "sat", "zz", "on", "mat."]
    passages = [" ".join(rng.choices(some, k=rng.randrange(2, 60))) for _ in range(30)]
    docs = [" ".join(rng.choices([*passages, *some], k=rng.randrange(0, 12))) for _ in range(150)]
    docs += [None, "", "a" * 500, "a" * 300, "ab" * 200, docs[3], docs[3], "x" + docs[3][1:], passages[0]]
    ids = rng.sample(range(-500, 5000), len(docs))
    return [*zip(ids, docs, strict=True), (None, docs[3])]


@pytest.mark.parametrize(("length", "most"), [(50, 1 << 20), (24, 1 << 20), (50, 4)])
def test_same_as_brute_force(spark, length, most):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, spans int")
    rows = remove_repeats(df, length, most_suffixes=most).collect()
    got = sorted((str(r.id), r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in rows)
    assert got == brute_force(docs, length)


def test_equal_strings_share_a_cover_position():
    rng = random.Random(1)
    same = "".join(rng.choices("abcdefgh ", k=50))
    for _ in range(50):
        text = "".join(rng.choices("abc ", k=rng.randrange(100))) + same + "".join(rng.choices("abc ", k=rng.randrange(100)))
        at = text.index(same)
        positions, *_ = cover_sample(*text_buffers(pa.array([text, text])), 50)
        inside = {int(p) - at for p in positions if at <= p <= at + 34}
        whole, *_ = cover_sample(*text_buffers(pa.array([same])), 50)
        assert {int(p) for p in whole} <= inside


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "abc " * 30), (1, "abc " * 30), (2, "abc " * 30)], "doc_id long, text string")
    assert sorted((r.id, len(r.kept)) for r in remove_repeats(df).collect()) == [(1, 120), (1, 120), (2, 0)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_passages_far_into_a_long_text(spark):
    # An invented text of 17 MiB and two short ones, which repeat passages from its end and from around 16 MiB.
    text = random.Random(4).randbytes(17 << 19).hex()
    far, across = text[-300:-100], text[(1 << 24) - 60 : (1 << 24) + 60]
    df = spark.createDataFrame([(1, f"<{far}>"), (2, text), (3, f"<{across}>")], "doc_id long, text string")
    got = {r.id: [(s.start, s.end) for s in r.spans] for r in remove_repeats(df).collect()}
    assert got == {1: [], 2: [(len(text) - 300, len(text) - 100)], 3: [(1, 121)]}
