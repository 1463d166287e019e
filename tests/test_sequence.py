"""Skew-safe ordering operators against plain window functions on a hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from repairlens.operators.sequence import (
    dense_rank_within_key,
    number_rows,
    number_within_key,
)


def rows_of(df, cols):
    return sorted(tuple("" if v is None else v for v in r) for r in df.select(*cols).collect())


def frame(spark):
    # Made-up rows: one key holds most rows, some keys are null, values repeat.
    rows = [("hot", i, i % 7) for i in range(400)]
    rows += [(f"k{i % 13}", i, i % 3) for i in range(200)]
    rows += [(None, i, 1) for i in range(20)]
    return spark.createDataFrame(rows, "k string, t int, v int")


def test_number_rows_is_gap_free(spark):
    df = frame(spark)
    got = sorted(r[0] for r in number_rows(df, ["k", "t"], "n", partitions=7).select("n").collect())
    assert got == list(range(1, df.count() + 1))


def test_number_within_key_matches_row_number(spark):
    df = frame(spark)
    got = number_within_key(df, ["k"], ["t"], name="seq", partitions=5)
    w = Window.partitionBy("k").orderBy("t")
    exp = df.withColumn("seq", F.row_number().over(w))
    assert rows_of(got, got.columns) == rows_of(exp, got.columns)


def test_dense_rank_matches_builtin(spark):
    df = frame(spark).withColumn("v", F.when(F.col("t") % 11 == 0, None).otherwise(F.col("v")))
    got = dense_rank_within_key(df, ["k"], [("v", True)], name="r", partitions=3)
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())
    exp = df.withColumn("r", F.dense_rank().over(w))
    assert rows_of(got, got.columns) == rows_of(exp, got.columns)
