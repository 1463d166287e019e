import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from repairlens.llm.packing import OpenWindows, best_fit_decreasing, pack, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tree_finds_the_tightest_window():
    rng, tree, rooms = np.random.default_rng(1), OpenWindows(64), {}
    for i in range(3000):
        if rng.random() < 0.5:
            rooms[i] = int(rng.integers(1, 65))
            tree.add(i, rooms[i])
        else:
            need = int(rng.integers(1, 65))
            found, fits = tree.take(need), [r for r in rooms.values() if r >= need]
            assert (found is None) == (not fits)
            if found:
                assert found[1] == min(fits) == rooms.pop(found[0])


def test_best_fit_decreasing_small_case():
    where, offsets, windows = best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert windows == 2
    assert where.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


@pytest.mark.parametrize("seed", range(5))
def test_pieces_cover_documents_and_windows(seed):
    rng = np.random.default_rng(seed)
    lengths = np.concatenate([rng.integers(1, 300, 400), rng.integers(1, 30, 400), [64, 65, 1, 5000]])
    doc, start, length, where, offset = pack(lengths, 64)
    for order, edges, total in ((np.lexsort((start, doc)), (doc, start), lengths), (np.lexsort((offset, where)), (where, offset), None)):
        key, at, n = edges[0][order], edges[1][order], length[order]
        first = np.r_[True, key[1:] != key[:-1]]
        assert (at == np.where(first, 0, np.r_[0, (at + n)[:-1]])).all()  # no gap, no overlap
        if total is not None:
            assert (np.bincount(key, n) == total).all()
    fill = np.bincount(where, length)
    fill = fill[fill > 0].astype(int)
    assert fill.max() <= 64
    assert (64 - fill)[fill & (fill - 1) != 0].sum() < 0.01 * lengths.sum()


def test_documents_round_trip(spark):
    made_up = [(1, "Hello, WORLD! it's fine", "x"), (2, None, "x"), (3, "", "x"), (4, "word " * 9000, "x"), (4, "é###idiot 12", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, length string")
    rows = pack_documents(docs, PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted((str(i), *tokenizer.encode(text or "", add_special_tokens=False).ids, 2) for i, text, _ in made_up)
    got: dict[tuple, list] = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        got.setdefault((str(r.id), r.doc_tokens), []).append((r.start, ids.tolist()))
    assert sorted((k[0], *(i for _, ids in sorted(v) for i in ids)) for k, v in got.items()) == want
    assert pack_documents(docs.limit(0), PATH).count() == 0
