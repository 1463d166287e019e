"""Groups of ids joined by links, found by Spark in few rounds, and cells in which all pairs of a group can meet."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component. links has two columns of ids.

    Each round first links every larger neighbour of an id to its smallest neighbour, and then all smaller neighbours and
    the id itself, until every id is linked to the smallest of its group and nothing else. Rounds grow with the
    logarithm of the ids; each is written to the checkpoint folder, as are the links, so that they are found only once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one, other = links.columns
    now = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.filter("b > a").join(smallest, "a")
        large = larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        down = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        now = down.unionByName(smallest.withColumnRenamed("least", "b")).distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def meeting_cells(df: DataFrame, keys: list[str], weight: Column, most: int, name: str = "cell") -> DataFrame:
    """Add `name`, so that any two rows of a group share one and each holds about `most` of the weight.

    Small groups have one cell. A larger group is cut into blocks by id, every two blocks have a cell, and rows are
    repeated for each cell of their block. df needs a column `id`.
    """
    large = df.groupBy(*keys).agg(F.ceil(2 * F.sum(weight) / most).alias("_blocks")).filter("_blocks > 2")
    own = F.pmod(F.xxhash64("id", F.lit(11)), "_blocks")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other: other != F.col("_own")),
        lambda other: F.least(F.col("_own"), other) * F.col("_blocks") + F.greatest(F.col("_own"), other),
    )
    cells = F.when(F.col("_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)
    return df.join(large, keys, "left").withColumn("_own", own).withColumn(name, F.explode(cells)).drop("_blocks", "_own")


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same of n things as all their links do, at most n - 1.

    linked tells which of the others a thing is linked with. What is joined already is not compared again.
    """
    rest, found = np.arange(n), []
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            hit = linked(one, rest)
            new = rest[hit].tolist()
            found += [(one, other) for other in new]
            reached += new
            rest = rest[~hit]
    return found
