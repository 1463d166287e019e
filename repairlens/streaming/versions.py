"""Tables kept current by micro-batches, with exactly-once results after a replay or restart.

Batch N writes its own folder ``batch_id=N``, which a replay of the batch writes again with the same rows.  In a table
with keys, rows are further split into a fixed number of buckets by key, so that a batch reads only the buckets it
touches, and every few batches the whole table is written as a snapshot, so that older batches need not be read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
DELETED = "_deleted"
BUCKET = "_bucket"
BUCKETS = 16


def write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows that batch ``batch_id`` appended to the table at ``path``."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files or folders that fit a path pattern; other trouble with the file system is an error."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getName() for status in found or ()]


class KeyedTable:
    """A table with one row per key, to which each batch writes the rows it changes.

    A row with a true ``_deleted`` removes its key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], snapshot_every: int = 10):
        self.spark, self.path, self.keys, self.snapshot_every = spark, path.rstrip("/"), list(keys), snapshot_every

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS)).cast("int")

    def _part(self, name: str) -> DataFrame | None:
        folder = f"{self.path}/{name}"
        return self.spark.read.parquet(folder) if _matches(self.spark, f"{folder}/{BATCH}=*/{BUCKET}=*") else None

    def read(self, before: int | None = None, touched: DataFrame | None = None,
             columns: Sequence[str] | None = None) -> DataFrame | None:
        """The current row of each key (None if there never was one), as of the start of batch ``before``.

        With ``touched``, only the buckets that hold its keys are read; with ``columns``, only these besides the keys.
        """
        snapshots = [int(name.split("=")[1]) for name in _matches(self.spark, f"{self.path}/snapshots/{BATCH}=*")
                     if _matches(self.spark, f"{self.path}/snapshots/{name}/_SUCCESS")]
        newest = max((n for n in snapshots if before is None or n < before), default=-1)
        parts = [(self._part("snapshots"), F.col(BATCH) == newest), (self._part("changes"), F.col(BATCH) > newest)]
        found = [rows.filter(wanted) for rows, wanted in parts if rows is not None]
        if not found:
            return None
        rows = found[0] if len(found) == 1 else found[0].unionByName(found[1], allowMissingColumns=True)
        if before is not None:
            rows = rows.filter(F.col(BATCH) < before)
        if touched is not None:
            buckets = [row[0] for row in touched.select(self._bucket()).distinct().collect()]  # at most BUCKETS
            rows = rows.filter(F.col(BUCKET).isin(buckets))
        payload = [c for c in rows.columns if c not in (*self.keys, BATCH, BUCKET)
                   and (columns is None or c in (*columns, DELETED))]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*payload), F.col(BATCH)).alias("_v")).select(*self.keys, "_v.*")
        if DELETED in latest.columns:
            latest = latest.filter(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
        return latest

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        # Rebalancing brings a bucket's rows together, but lets several tasks write a large bucket.
        rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
            f"{self.path}/{name}/{BATCH}={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that batch ``batch_id`` changes, and a snapshot when one is due."""
        self._write(rows, "changes", batch_id)
        if batch_id % self.snapshot_every == self.snapshot_every - 1:
            whole = self.read(before=batch_id + 1)
            if whole is not None:
                self._write(whole, "snapshots", batch_id)

    def merge(self, updates: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame | None], DataFrame]) -> None:
        """Store ``combine(updates, current rows of the touched buckets)``."""
        self.write(combine(updates, self.read(before=batch_id, touched=updates)), batch_id)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    Progress is recorded in ``checkpoint``; a later call resumes after the
    last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
