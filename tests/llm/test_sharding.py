import numpy as np
from pyspark.sql import functions as F

from repairlens.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    for good, bad, draws in ((30, 50, 20), (3, 100, 10), (1000, 10, 900), (5, 0, 3), (0, 5, 3), (4, 4, 8)):
        ours = np.array([hypergeometric(rng, good, bad, draws) for _ in range(4000)])
        theirs = rng.hypergeometric(good, bad, draws, 4000)
        assert max(0, draws - bad) <= ours.min() and ours.max() <= min(draws, good)
        spread = theirs.std() / 4000**0.5
        assert abs(ours.mean() - theirs.mean()) <= 6 * spread
        assert abs(ours.std() - theirs.std()) <= 8 * spread
    assert abs(hypergeometric(rng, 10**10, 2 * 10**10, 90_000) - 30_000) < 1500


def test_matrix_keeps_both_margins():
    blocks, shards = [10, 0, 7, 100, 3], [40, 40, 40]
    matrix = communication_matrix(blocks, shards, 1)
    assert matrix.sum(1).tolist() == blocks and matrix.sum(0).tolist() == shards and matrix.min() >= 0


def test_every_row_gets_one_slot_of_an_exact_shard(spark):
    docs = spark.range(1003).select(
        F.when(F.col("id") > 990, None).otherwise(F.col("id") % 900).alias("doc_id"), F.lit("old").alias("slot"), F.lit(1).alias("x")
    )
    rows = shuffle_into_shards(docs, ["doc_id"], 24).collect()
    assert len(rows) == 1003
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(x) == list(range(len(x))) and len(x) in (41, 42) for x in slots.values())
    again = shuffle_into_shards(docs, ["doc_id"], 24).filter("doc_id between 95 and 890")
    want = {r.doc_id: (r.shard, r.slot) for r in rows if r.doc_id is not None and 95 <= r.doc_id <= 890}
    assert {r.doc_id: (r.shard, r.slot) for r in again.collect()} == want


def test_order_is_random_and_small_tables_work(spark):
    rows = shuffle_into_shards(spark.range(20_000), ["id"], 2).collect()
    for column in ("shard", "slot"):
        assert abs(np.corrcoef([r.id for r in rows], [r[column] for r in rows])[0, 1]) < 0.03
    assert shuffle_into_shards(spark.range(0), ["id"], 5).count() == 0
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(spark.range(2), ["id"], 5).collect()) == [(0, 0), (1, 0)]
