"""Numbering and dense ranks that stay balanced when one key holds a large share of the rows.

Rows are numbered 1..N in the global order ``(key, order)``:

1. range-partition and sort on ``(key, order)``, which splits a hot key over many tasks, and pin that layout with a
   reliable ``checkpoint()`` (range bounds come from sampling, so every later read must see the same layout);
2. a row's number is its position inside its partition plus the row count of all earlier partitions; the count table has
   one row per partition.

A row's position within its key subtracts the key's first number.  That number is joined per key and partition, so the
rows of a hot key stay where they are.  Keys with few rows each, like orders, are better served by a plain window.

Spark removes the checkpoints once they are unreferenced if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.session import ensure_checkpoint_dir

KEY = "_seq_key"
NUM = "_seq_num"
_PID = "_seq_pid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_struct(keys: Sequence[str]) -> Column:
    # A struct key is never null and compares nested nulls as equal, so null
    # keys form their own group and joins on it are null-safe.
    return F.struct(*[F.col(k) for k in keys])


def _as_sort(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = NUM,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``order`` over the whole frame, without gaps.

    Rows that tie on every order column get distinct numbers in an
    unspecified order.  Runs a sampling job and a checkpoint job eagerly.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort = _as_sort(order)
    pinned = (
        df.repartitionByRange(_partitions(df, partitions), *sort)
        .sortWithinPartitions(*sort)
        .checkpoint(eager=True)
    )
    # Row position inside the partition: the low 33 bits of the increasing id.
    tagged = pinned.withColumn(_PID, F.spark_partition_id()).withColumn(
        "_seq_pos", F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_seq_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_seq_off"),
    )  # one row per partition
    return (
        tagged.join(F.broadcast(offsets), _PID)  # bounded by the partition count
        .withColumn(name, F.col("_seq_off") + F.col("_seq_pos") + F.lit(1))
        .drop(_PID, "_seq_pos", "_seq_off")
    )


def number_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..k, the row's position within its key in ``order`` (with no keys, within the whole frame)."""
    if not keys:
        return number_rows(df, order, name, partitions)
    sort = [F.col(k).asc() for k in keys] + _as_sort(order)
    numbered = number_rows(df.withColumn(KEY, _key_struct(keys)), sort, NUM, partitions).withColumn(
        _PID, F.spark_partition_id())
    parts = numbered.groupBy(KEY, _PID).agg(F.min(NUM).alias("_seq_first"))  # a few rows per key
    firsts = parts.withColumn("_seq_first", F.min("_seq_first").over(Window.partitionBy(KEY)))
    joined = numbered.join(firsts, [KEY, _PID])
    return joined.withColumn(name, F.col(NUM) - F.col("_seq_first") + 1).drop(KEY, NUM, _PID, "_seq_first")


def dense_rank_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                          name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = dense rank within the key, nulls last on every order column.

    ``order`` lists ``(column, descending)`` pairs; equal tuples share a rank.
    The distinct tuples are numbered within the key and joined back.
    """
    value_cols = [c for c, _ in order]
    sort = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
    # The input is read three times (sampling, numbering, join back); pin it
    # once so an expensive upstream plan runs a single time.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    distinct = df.select(*keys, *value_cols).distinct()
    ranked = number_within_key(distinct, keys, sort, name, partitions).withColumn(name, F.col(name).cast("int"))
    link = "_seq_rank_link"
    ranked = ranked.select(F.struct(*[F.col(c) for c in [*keys, *value_cols]]).alias(link), name)
    return (
        df.withColumn(link, F.struct(*[F.col(c) for c in [*keys, *value_cols]]))
        .join(ranked, link, "left")
        .drop(link)
    )
