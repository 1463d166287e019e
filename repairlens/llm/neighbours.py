"""Nearest neighbours of many query vectors by a block matrix join with int8 product tiles."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCHEMA = "query_id long, vec_id long, score double"


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix."""
    column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


class Quantised:
    """Vectors as int8 codes times one scale each, with the length of what the codes miss."""

    def __init__(self, rows: np.ndarray):
        largest = np.abs(rows).max(axis=1, keepdims=True)
        self.codes = np.rint(rows / largest * 127).astype(np.int8)
        self.scale = largest[:, 0] / 127
        near = self.codes * self.scale[:, None]
        self.missed = np.linalg.norm(rows - near, axis=1)
        self.near, self.length = np.linalg.norm(near, axis=1), np.linalg.norm(rows, axis=1)


def bounds(queries: Quantised, others: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of every pair, from the product of the codes.

    Products of int8 codes are whole numbers, which float32 adds exactly for vectors of up to 1,000 components; the slack
    covers rounding in longer ones.
    """
    tile = (queries.codes.astype(np.float32) @ others.codes.astype(np.float32).T).astype(np.float64)
    tile *= queries.scale[:, None] * others.scale[None, :]
    error = queries.missed[:, None] * others.near[None, :] + queries.length[:, None] * others.missed[None, :]
    error += 1e-6 * queries.length[:, None] * others.length[None, :]
    return tile - error, tile + error


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, tile: int = 2048) -> list[list]:
    """For each query the k best (score, -id) of the given rows, but not itself.

    Tiles of rows are met in turn. A pair survives a tile if its highest possible product reaches the query's k-th best
    so far and the k-th highest lower bound in the tile. Survivors are computed in double precision and pushed on the
    query's heap.
    """
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    quantised = Quantised(queries)
    for a in range(0, len(ids), tile):
        some, some_ids = rows[a : a + tile], ids[a : a + tile]
        low, high = bounds(quantised, Quantised(some))
        own = query_ids[:, None] == some_ids[None, :]
        low[own] = high[own] = -np.inf
        reached = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        if len(some_ids) > k:
            reached = np.maximum(reached, np.partition(low, len(some_ids) - k, axis=1)[:, -k])
        q, r = np.nonzero((high >= reached[:, None]) & ~own)
        for b in range(0, len(q), 1 << 16):
            qs, rs = q[b : b + (1 << 16)], r[b : b + (1 << 16)]
            scores = (queries[qs] * some[rs]).sum(axis=1)
            for at, score, i in zip(qs.tolist(), scores.tolist(), some_ids[rs].tolist(), strict=True):
                heap = heaps[at]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -i))
                elif (score, -i) > heap[0]:
                    heapq.heapreplace(heap, (score, -i))
    return heaps


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_block: int = 4096,
    vector_block: int = 1 << 14,
) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each row of `queries`, exactly.

    Both sides are hashed into blocks of bounded size and every query block meets every vector block in a task of its own;
    a query's lists from all blocks are then merged. int8 product tiles with error bounds leave few pairs to compute in
    double precision, and no neighbour is missed.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. Vectors that are null, zero or hold null
    or non-finite components take no part, and only vectors of equal length are compared. Rows that share the query's
    id are not its neighbours; apart from that repeated ids count as separate rows. Of queries with one id the smallest
    vector is taken. Null ids are left out. Fewer candidates than k give fewer rows; an empty table gives none.
    """

    def side(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        return named.filter(F.col("id").isNotNull() & usable("vector"))

    queries = side(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))
    vectors = side(vectors).withColumn("width", F.size("vector"))
    query_blocks = max(1, -(-queries.count() // query_block))
    vector_blocks = max(1, -(-vectors.count() // vector_block))
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))
    right = vectors.withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            query_ids = left.column("id").to_numpy()
            heaps = nearest(query_ids, matrix(left.column("vector")), right.column("id").to_numpy(), matrix(right.column("vector")), k)
            found = [(q, -i, score) for q, heap in zip(query_ids.tolist(), heaps, strict=True) for score, i in heap]
        q, i, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(score, pa.float64())})

    keys = ["width", "q", "v"]
    lists = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(meet, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
