"""Shuffle a table uniformly into shards of exact size, with DataFrame operations only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` balls taken without return from good + bad balls are good.

    Weights are built from the mode outwards by their ratios, so they stay exact for counts of any size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    reach = 40 + 12 * int(np.sqrt(draws * (good / (good + bad)) * (bad / (good + bad)))) if good and bad else 0
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    rising = np.cumprod((good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)))
    falling = np.cumprod(down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)))
    total = np.cumsum(np.concatenate([falling[::-1], [1.0], rising]))
    return mode - len(falling) + int(np.searchsorted(total, rng.random() * total[-1], "right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each block sends to each shard when all rows are shuffled uniformly: margins hold exactly."""
    rng, left = np.random.default_rng(seed), list(shards)
    matrix = np.zeros((len(blocks), len(shards)), np.int64)
    for b, size in enumerate(blocks):
        rest = sum(left)
        for s, room in enumerate(left):
            rest -= room
            matrix[b, s] = taken = hypergeometric(rng, room, rest, size)
            left[s] -= taken
            size -= taken
    return matrix


def permuted(position: Column, size: Column, seed: int, rounds: int = 24) -> Column:
    """A pseudo-random permutation of 0 to size - 1: in each round, random pairs of positions swap or stay."""

    def swap(x: Column, k: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit("pair"), k), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), k) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(seed * rounds), F.lit(seed * rounds + rounds - 1)), position, swap)


def shuffle_into_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 7, block_rows: int = 1 << 16) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard): a uniform shuffle of all rows.

    Shard sizes differ by one row at most. Rows are hashed by `keys` into blocks of about block_rows rows (at least 256
    blocks, for parallel work). The exact number of rows that each block sends to each shard is drawn from the
    hypergeometric law; only these counts pass through the driver, a few numbers for each block. Each block is permuted
    by itself, cut at those counts and exchanged, and each shard is permuted again. The result is laid out by shard and
    slot, and the same seed gives the same shuffle.

    keys should identify rows. Null keys are allowed; repeated rows are placed like any others, each once. An empty table
    gives an empty result. Columns of `df` called shard or slot are replaced.
    """
    df = df.drop("shard", "slot")
    block = lambda n: F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n))
    blocks = max(256, -(-df.count() // block_rows))
    counted = {r["b"]: r["n"] for r in df.groupBy(block(blocks).alias("b")).agg(F.count("*").alias("n")).collect()}
    sizes = [counted.get(b, 0) for b in range(blocks)]
    rows = sum(sizes)
    targets = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = communication_matrix(sizes, targets, seed)
    ends, before = np.cumsum(matrix, axis=1), np.cumsum(matrix, axis=0) - matrix
    plan = df.sparkSession.createDataFrame(
        [(b, ends[b].tolist(), (before[b] - ends[b] + matrix[b]).tolist()) for b in range(blocks)],
        "_block long, _ends array<long>, _shift array<long>",
    )
    inside = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 1), *keys), *keys)
    placed = (
        df.withColumn("_block", block(blocks))
        .withColumn("_rank", F.row_number().over(inside).cast("long") - 1)
        .join(plan, "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
        .withColumn("_slot", F.col("_rank") + F.get("_shift", F.col("shard")))
        .withColumn("_size", F.lit(rows // shards) + (F.col("shard") < rows % shards).cast("long"))
        .withColumn("slot", permuted(F.col("_slot"), F.col("_size"), seed))
    )
    return (
        placed.drop("_block", "_rank", "_ends", "_shift", "_slot", "_size")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
