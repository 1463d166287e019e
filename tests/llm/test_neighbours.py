import numpy as np

from repairlens.llm.neighbours import Quantised, bounds, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows if i != q)
        out += [(q, r + 1, i, round(-s, 9)) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_bounds_hold():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(40, 48)), rng.normal(size=(60, 48)) * rng.lognormal(size=(60, 1))
    low, high = bounds(Quantised(a), Quantised(b))
    assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
    assert (high - low).max() < 0.1 * np.abs(a @ b.T).max()


def test_same_as_brute_force_with_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(i, np.float32(rng.normal(size=8)).tolist()) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 420)]  # a large group of equal vectors
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = nearest_neighbours(df.filter("vec_id % 20 = 0"), df, k=20, query_block=8, vector_block=100).collect()
    want = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 20)
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in got) == want


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], 0), (1, [nan, 1.0], 0), (2, [0.0, 0.0], 0), (3, None, 0), (4, [inf, 1.0], 0), (5, [None, 1.0], 0)]
    rows += [(6, [3.0, 1.0], 0), (7, [1.0, 1.0, 1.0], 0), (0, [9.0, 9.0], 0), (8, [], 0), (None, [1.0, 1.0], 0), (6, [3.0, 1.0], 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(df.filter("vec_id = 6"), df, k=3).collect()
    assert {(r["rank"], r.vec_id, r.score) for r in got} == {(1, 0, 36.0), (2, 0, 5.0)}
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0
